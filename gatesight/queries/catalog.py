"""Look up the queries and their SQL statements by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gatesight.queries import (
    backtest,
    behaviour,
    dashboard,
    detection,
    evaluation,
    features,
    ingest,
    live,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        features,
        behaviour,
        detection,
        evaluation,
        dashboard,
        backtest,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SQL_FOLDER = resources.files(__package__) / "sql"


def load_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively expanding each `{{other}}` placeholder as a subquery."""
    text = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql(match[1])})", text)


def load_all_sql() -> dict[str, str]:
    """Load the DuckDB statement for every query that has one, keyed by query name."""
    return {
        name: load_sql(name)
        for name in QUERIES
        if (_SQL_FOLDER / f"{name}.sql").is_file()
    }
