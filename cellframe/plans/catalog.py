"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from cellframe import plans

JobRegistry = dict[str, Callable[..., DataFrame]]


def jobs() -> JobRegistry:
    """Return the jobs from all modules in this package, keyed by name."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def discover_jobs(module: ModuleType) -> JobRegistry:
    """Return a module's public functions whose positional parameters are ``(spark, tables_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "tables_dir"]
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB reference query for each job that can be expressed in SQL.

    The queries are kept as simple as possible and expect the input tables to be registered as
    views. The shared CTEs in ``sql/common.sql`` are prepended to each query.
    """
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in (resources.files(plans) / "sql").iterdir()
    }
    common_ctes = queries.pop("common")
    return {
        name: f"{common_ctes}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
