"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "reports",
    "ondemand",
    "repairs",
    "telemetry",
    "users",
    "audits",
    "insights",
    "models",
    "streaming",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name.

    A job is a public function in a job package whose first two parameters are ``spark`` and ``data_dir``.
    """
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
