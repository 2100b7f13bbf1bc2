"""Queries for feed ingestion and the event store."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.jobs import ingest as jobs
from gatesight.operators.multisets import union_all
from gatesight.plans import activity, feed_lines, ingest
from gatesight.schema import LABELS, STORED_EVENT, to_ddl
from gatesight.sources import feeds
from gatesight.sources.output import overwrite_table
from gatesight.sources.scratch import create_temp_folder, scope
from gatesight.sources.tables import feeds_as_csv, read_feeds, read_table, table_path

RUN_DATE = dt.date(2025, 6, 30)


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feeds as CSV and ingest them as validated events, numbered in time order."""
    out_dir = create_temp_folder(spark, "ingest")
    with feeds_as_csv(spark, data_dir) as raw_dir:
        outputs = jobs.ingest_feeds(
            spark, raw_dir, out_dir, jobs.IngestOptions(multiline=True)
        )
    return outputs["events"].drop("event_date")


def ingest_site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and ingest the branch site files, returning numbered events and rejected lines."""
    out_dir = create_temp_folder(spark, "sites")
    with scope():
        raw_dir = create_temp_folder(spark, "raw")
        feeds.write_lines(read_table(spark, data_dir, "feed_lines"), raw_dir)
        outputs = jobs.ingest_site_files(spark, raw_dir, out_dir)
    event_columns = outputs["events"].drop("source", "event_date").columns
    lines = union_all([outputs["events"], outputs["quarantine"]])
    return lines.select("source", "reject_reason", "rejected_line", *event_columns)


def merge_new_feeds(
    spark: SparkSession, data_dir: str, load_date: dt.date = RUN_DATE
) -> DataFrame:
    """Merge the feeds into a copy of the event store and return it with inserted rows flagged."""
    store_path = create_temp_folder(spark, "store")
    out_dir = create_temp_folder(spark, "merge")
    overwrite_table(
        read_table(spark, data_dir, "access_events"), store_path, "load_date"
    )
    raw_feeds = read_feeds(spark, data_dir)
    outputs = jobs.merge_delivery(spark, raw_feeds, store_path, out_dir, load_date)
    is_new = F.col("event_id") >= outputs["merge_report"].first().first_added_id
    return (
        spark.read.schema(to_ddl(STORED_EVENT))
        .parquet(store_path)
        .withColumn("is_new", is_new)
    )


def scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines with their feed schemas and flag the malformed ones."""
    outputs = jobs.scan_lines(
        spark, table_path(data_dir, "feed_lines"), create_temp_folder(spark, "lines")
    )
    return outputs["parsed_lines"].drop("raw_line")


def feed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed and malformed lines in each raw file."""
    return feed_lines.count_lines_per_file(
        feed_lines.parse(read_table(spark, data_dir, "feed_lines"))
    )


def normalize_vpn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid VPN logins to the event schema."""
    return _normalize(spark, data_dir, feeds.VPN)


def normalize_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid application sign-ins to the event schema."""
    return _normalize(spark, data_dir, feeds.APP)


def normalize_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid file accesses to the event schema."""
    return _normalize(spark, data_dir, feeds.FILE)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the feed rows that lack a user or a valid timestamp."""
    rejects = ingest.get_rejected_rows(
        ingest.normalize_and_validate(read_feeds(spark, data_dir))
    )
    return overwrite_table(rejects, create_temp_folder(spark, "quarantine")).drop(
        "raw_row"
    )


def export_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event store as the three CSV feeds and read their data fields back as strings."""
    table_paths = (
        table_path(data_dir, name) for name in ("access_events", "user_directory")
    )
    exported = jobs.export_feeds(
        spark, *table_paths, create_temp_folder(spark, "export")
    )
    aliases = ("user_text", "time_text", "field_3", "field_4", "field_5")
    return union_all(
        exported[feed.table].select(
            F.lit(feed.source).alias("feed"),
            *(
                F.col(column).cast("string").alias(alias)
                for column, alias in zip(feed.columns, aliases)
            ),
            *LABELS,
        )
        for feed in feeds.FEEDS
    )


def resequence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the stored events consecutively in event time order."""
    return ingest.resequence(read_table(spark, data_dir, "access_events"))


def feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and labelled fraction per raw feed and overall."""
    return activity.feed_sizes(read_feeds(spark, data_dir))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event store's row count, labelled fraction, date range and user count."""
    return activity.summary(read_table(spark, data_dir, "access_events"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by source and day."""
    return activity.daily_activity(read_table(spark, data_dir, "access_events"))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of users and resources."""
    return activity.estimated_daily_distincts(
        read_table(spark, data_dir, "access_events")
    )


def _normalize(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return ingest.get_accepted_rows(
        ingest.normalize_and_validate({feed: read_table(spark, data_dir, feed.table)})
    )
