"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadmart.jobs import (
    audits,
    files,
    learning,
    loads,
    merges,
    models,
    refreshes,
    reports,
    streams,
    traffic,
    validation,
)

JOB_MODULES = (
    files,
    validation,
    loads,
    merges,
    models,
    refreshes,
    reports,
    audits,
    traffic,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
