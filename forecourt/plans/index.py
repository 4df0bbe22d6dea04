"""Discover the jobs in this package by their function signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from forecourt import plans

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    spec = inspect.getfullargspec(function)
    has_job_args = spec.args in (
        ["spark", "data_dir"],
        ["spark", "data_dir", "out_dir"],
    )
    return has_job_args and spec.annotations.get("return") is DataFrame


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public jobs defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all public jobs, keyed and sorted by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))
