"""Catalog of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "raw",
    "curated",
    "marts",
    "cohort",
    "reports",
    "roster",
    "quality",
    "clinical",
    "engagement",
    "responses",
    "alerts",
    "privacy",
    "live",
)


def discover_jobs(*subjects: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subject's ``queries`` module, keyed by name. Defaults to all subjects."""
    modules = (
        import_module(f"caretrail.plans.{subject}.queries")
        for subject in subjects or SUBJECTS
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
