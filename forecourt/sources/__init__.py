"""Readers for input tables and file formats, and storage for job outputs."""
