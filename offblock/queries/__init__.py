"""Predefined queries, each a function of a SparkSession and a directory of input tables.

Queries that write tables or models do so in a new scratch directory; call the underlying job to
choose the location. Where a query can be expressed in plain SQL, ``sql/<name>.sql`` holds a DuckDB
reference implementation that the tests compare its result against.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame, SparkSession

from offblock.queries import (
    audits,
    evaluation,
    exploration,
    features,
    models,
    patterns,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (
            exploration,
            patterns,
            audits,
            features,
            models,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the SQL statements by name, expanding each ``$fragment`` from ``sql/fragments``."""
    fragments = _read_sql(_SQL_DIR / "fragments")

    def expand(sql: str) -> str:
        template = Template(sql)
        fragment_names = template.get_identifiers()
        return template.substitute(
            {name: f"(\n{expand(fragments[name])})" for name in fragment_names}
        )

    return {name: expand(sql) for name, sql in sorted(_read_sql(_SQL_DIR).items())}


def _read_sql(directory: Traversable) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    }
