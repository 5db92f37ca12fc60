"""Registry of the jobs that can be run from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in ("tallyfold.plans", "tallyfold.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
