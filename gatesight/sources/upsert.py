"""Upsert into a plain, date-partitioned Parquet table, rewriting only the affected partitions.

Partition overwrites are not atomic, so the new contents are first written in full to a journal in
the table's folder. If a job fails midway, the next upsert completes the pending overwrite first.
A table must have only one writer at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.parallel import get_sort_task_count
from gatesight.sources import files

_JOURNAL = "_journal"
_READY_MARKER = "_READY"
_APPLIED_MARKER = "_APPLIED"


def upsert(changes: DataFrame, table_path: str, key: str, date_column: str) -> None:
    """Insert `changes`, replacing existing rows with the same key. A key's date must not change."""
    spark = changes.sparkSession
    _recover(spark, table_path, date_column)
    if not files.has_partitions(spark, table_path, date_column):
        raise ValueError(
            f"there is no table partitioned by {date_column} at {table_path}"
        )
    affected_dates = [
        row[0] for row in changes.select(date_column).distinct().collect()
    ]
    if not affected_dates:
        return
    existing_df = spark.read.schema(changes.schema).parquet(table_path)
    unchanged_df = _get_unchanged_rows(
        existing_df.filter(F.col(date_column).isin(affected_dates)), changes, key
    )

    entry = files.join(table_path, _JOURNAL, uuid.uuid4().hex)
    changes.unionByName(unchanged_df).write.parquet(entry)
    files.write_note(spark, files.join(entry, _READY_MARKER), "")
    _apply(spark, entry, table_path, date_column)
    file_system, hadoop_path = files.resolve_path(spark, entry)
    file_system.delete(hadoop_path, True)


def _get_unchanged_rows(
    existing_df: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return existing rows whose key is not in `changes`, limiting the rows per join task."""
    num_partitions = get_sort_task_count(existing_df.sparkSession, existing_df.count())
    if num_partitions is None:
        return existing_df.join(changes, key, "left_anti")
    changed_keys = (
        changes.select(key, F.lit(True).alias("_changed"))
        .repartition(num_partitions, key)
        .distinct()
    )
    # Spark would push an anti join below the repartition and use the session's partition count.
    joined_df = existing_df.repartition(num_partitions, key).join(
        changed_keys, key, "left"
    )
    return joined_df.filter(F.isnull("_changed")).drop("_changed")


def _recover(spark: SparkSession, table_path: str, date_column: str) -> None:
    """Complete any upsert that was interrupted after its journal entry was written."""
    journal_dir = files.join(table_path, _JOURNAL)
    ready_entries = files.folders_with(spark, journal_dir, _READY_MARKER)
    for name in ready_entries - files.folders_with(spark, journal_dir, _APPLIED_MARKER):
        _apply(spark, files.join(journal_dir, name), table_path, date_column)


def _apply(spark: SparkSession, entry: str, table_path: str, date_column: str) -> None:
    writer = spark.read.parquet(entry).write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path, mode="overwrite", partitionBy=date_column)
    files.write_note(spark, files.join(entry, _APPLIED_MARKER), "")
