"""Registry of named queries: functions that take a session and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "measures",
    "reports",
    "plans",
    "synthetic",
    "quality",
    "analytics",
    "models",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def plain_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL from its package's ``sql`` directory, if present."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
