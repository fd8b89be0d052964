"""Registry of built-in jobs that the CLI can run by name.

A job is a function that takes a SparkSession and a directory of input tables and returns a
DataFrame. Jobs that publish also take a lakehouse, defaulting to a new scratch lakehouse in the
shared directory.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "sources",
    "models",
    "quality",
    "plans",
    "monitoring",
    "analytics",
    "streaming",
)
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def fails_where(condition: str) -> Callable[[Job], Job]:
    """Make the CLI command fail if any row of the job's result matches a SQL condition."""

    def decorator(function: Job) -> Job:
        function.failure = condition
        return function

    return decorator


def all_jobs() -> dict[str, Job]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
