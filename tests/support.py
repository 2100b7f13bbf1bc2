"""Test helpers for building small tables and comparing results regardless of row order."""

import datetime as dt
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from gatesight.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from gatesight.operators.slicing import MIN_ROWS_TO_SPLIT_SETTING
from gatesight.queries.catalog import load_sql
from gatesight.schema import Schema
from gatesight.sources.tables import STANDARD_TABLES, table_path

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(**offset: float) -> dt.datetime:
    """Return `START` (midnight on a Monday) plus the given offset."""
    return START + dt.timedelta(**offset)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def force_skew_handling(spark: SparkSession) -> AbstractContextManager:
    """Lower the size thresholds to force group slicing and salted joins on small tables."""
    return configured(
        spark, {MIN_ROWS_TO_SPLIT_SETTING: "8", MAX_BROADCAST_BYTES_SETTING: "0"}
    )


@contextmanager
def scans_of(spark: SparkSession, path: str) -> Iterator[list[str]]:
    """Capture the plan nodes that scan `path` in the block. The yielded list is filled on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(200).toList()
        return [executions.apply(i) for i in range(executions.size())]

    scans = []
    seen_ids = {execution.executionId() for execution in get_recent_executions()}
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield scans
    for plan in (
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() not in seen_ids
    ):
        # Deduplicate nodes: one that changes during execution is listed again under a new ID.
        nodes = dict.fromkeys(
            node.strip().partition("\n")[2] for node in plan.split("\n\n")
        )
        scans += [node for node in nodes if "ReadSchema" in node and f"{path}]" in node]


@contextmanager
def unreadable(folders: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the Parquet files under `folders` with zeros so that reads fail."""
    contents = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.rglob("*.parquet")
    }
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a crash at the first `owner.name` call matching `when` and assert the job fails."""
    original = getattr(owner, name)

    def inject_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def create_arrow_table(records: Iterable[Mapping], schema: Schema) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with nulls."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def create_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema))


def write_table(path: Path, records: Iterable[Mapping], schema: Schema) -> str:
    pq.write_table(create_arrow_table(records, schema), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all standard tables to `folder`, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in STANDARD_TABLES.items():
        write_table(Path(table_path(str(folder), name)), tables.get(name, ()), schema)
    return str(folder)


def collect_records(table: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    rows = _as_arrow(table).to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in order_by])


def column(table: DataFrame | pa.Table, name: str, *order_by: str) -> list:
    return [row[name] for row in collect_records(table, *order_by)]


def run_duckdb_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query's SQL in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in STANDARD_TABLES:
            connection.read_parquet(table_path(str(data_dir), table)).create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows (including duplicates) in any order, with float tolerance."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("<")[0].split(", tz")[0])
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
