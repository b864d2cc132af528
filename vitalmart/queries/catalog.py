"""Discovery and lookup of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import vitalmart.queries


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        vitalmart.queries.__path__, "vitalmart.queries."
    ):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                param_names = list(inspect.signature(member).parameters)
                if not name.startswith("_") and param_names[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = member
    return queries


def get_sql_statement(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL from the query's module, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
