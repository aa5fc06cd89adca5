"""Registry of built-in jobs by name, for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_FAMILIES = (
    "core",
    "feed",
    "streams",
    "dashboard",
    "maintenance",
    "reports",
    "graph",
    "models",
)


def get_family_jobs(family: str) -> dict[str, Job]:
    """Return the public functions of a job family's ``queries`` module in definition order."""
    module = importlib.import_module(f"{__package__}.{family}.queries")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all families, keyed by name."""
    return {
        name: job
        for family in JOB_FAMILIES
        for name, job in get_family_jobs(family).items()
    }
