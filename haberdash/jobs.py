"""Job discovery. A job is a public function whose first parameters are (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "accounts",
    "catalog",
    "inventory",
    "maintenance",
    "models",
    "orders",
    "payments",
    "plans",
    "provider",
    "reports",
    "streaming",
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a shop's tables, keyed by name and ordered by package."""
    return {
        name: function
        for module in _iter_job_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"haberdash.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
