"""Readers for the standard Parquet tables in a data folder."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gatesight import schema
from gatesight.sources import files, scratch
from gatesight.sources.feeds import FEEDS, RawFeeds, write_csv

STANDARD_TABLES = {
    **{feed.table: feed.columns for feed in FEEDS},
    "feed_lines": schema.FEED_LINE,
    "access_events": schema.STORED_EVENT,
    "feature_rows": schema.FEATURIZED_EVENT,
    "scored_archive": schema.SCORED_EVENT,
    "forest_nodes": schema.FOREST_NODE,
    "user_directory": schema.ACCOUNT,
    "attack_schedule": schema.SCHEDULED_ATTACK,
    "watched_resources": schema.WATCHED_RESOURCE,
    "analyst_views": schema.SAVED_VIEW,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a standard table's path under `data_dir`, which may be a single file or a folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(schema.to_ddl(STANDARD_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables."""
    return [read_table(spark, data_dir, name) for name in names]


def read_feeds(spark: SparkSession, data_dir: str) -> RawFeeds:
    """Read the three feed tables from `data_dir`."""
    return {feed: read_table(spark, data_dir, feed.table) for feed in FEEDS}


@contextmanager
def feeds_as_csv(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Stage the three feed tables as CSV and yield their folder, which is deleted on exit.

    String values may contain line breaks, so the files must be read with `multiline`.
    """
    with scratch.scope():
        raw_dir = scratch.create_temp_folder(spark, "raw")
        write_csv(read_feeds(spark, data_dir), raw_dir)
        yield raw_dir
