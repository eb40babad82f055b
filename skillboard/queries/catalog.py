"""Registry of the built-in queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skillboard.queries import (
    loading,
    months,
    players,
    quality,
    ranking,
    sketches,
    streams,
    tournaments,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    upkeep,
    ranking,
    months,
    players,
    quality,
    streams,
    sketches,
    tournaments,
)
QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

_SQL_DIR = Path(__file__).with_name("sql")


def has_reference_sql(name: str) -> bool:
    """Return whether `sql/` contains a reference query with this name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a reference query as one DuckDB statement over views named after the input tables.

    Each `{{other}}` placeholder is expanded recursively into a subquery. Reference queries are
    written for readability rather than performance.
    """
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
