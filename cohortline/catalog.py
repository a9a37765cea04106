"""Discovery of the library's Spark jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cohortline import models, plans, streaming

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "snapshot_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return the job packages' public ``(spark, snapshot_dir, ...)`` functions, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(info.name)).items()
            jobs |= {
                name: job
                for name, job in members
                if _is_job(job) and job.__module__ == info.name
            }
    return jobs
