"""Look up queries and their equivalent SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

from meterlab.queries import (
    consumption,
    dashboard,
    learning,
    live,
    loading,
    network,
    quality,
    reports,
    tariffs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    quality,
    consumption,
    tariffs,
    reports,
    dashboard,
    network,
    learning,
    live,
)
_SQL_DIR = resources.files("meterlab.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the names of queries that have an exact SQL equivalent."""
    file_names = (
        entry.name for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )
    return sorted(name.removesuffix(".sql") for name in file_names)


def get_equivalent_sql(query_name: str) -> str:
    """Return a DuckDB statement that computes a query's result from views of the input tables."""
    return _expand_sql_template(_SQL_DIR / f"{query_name}.sql")


def _expand_sql_template(sql_file: Traversable) -> str:
    """Read a SQL file, recursively replacing each ``$name`` with ``shared/name.sql``."""
    template = Template(sql_file.read_text("utf-8").rstrip())
    fragments = {
        name: _expand_sql_template(_SQL_DIR / "shared" / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.substitute(fragments)
