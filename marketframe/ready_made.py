"""Discovery of the predefined queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

AREAS = [
    "plans",
    "sources",
    "store",
    "quality",
    "dashboard",
    "analytics",
    "models",
    "streaming",
]

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    modules = (import_module(f"marketframe.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def reference_sql() -> dict[str, str]:
    """Return the reference DuckDB statements over the input tables, keyed by query name.

    They define the expected results and favor clarity over scalability. The tests compare the
    output of the Spark jobs against them.
    """
    return {
        name: with_shared_ctes(statement)
        for name, statement in _load_sql_statements("sql").items()
    }


def partial_reference_sql() -> dict[str, str]:
    """Return SQL for the exact parts of results that also have estimates, free text or new IDs."""
    return _load_sql_statements("sql/parts")


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from `shared_terms.sql` so that `statement` can reference them."""
    ctes = (files("marketframe") / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def _load_sql_statements(subfolder: str) -> dict[str, str]:
    folders = (files("marketframe") / area / subfolder for area in AREAS)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }
