"""Forecourt: Apache Spark data jobs for a used-car pricing service."""

__version__ = "0.1.0"
