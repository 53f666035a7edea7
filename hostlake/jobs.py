"""Discover built-in jobs: the package's public functions whose first parameters are ``(spark, tables_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from hostlake import plans, streaming

Job = Callable[..., DataFrame]


@cache
def ready_made_jobs() -> dict[str, Job]:
    """Return the built-in jobs keyed by name and ordered by defining module."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "tables_dir"]:
                    jobs[name] = member
    return jobs
