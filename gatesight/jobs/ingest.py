"""Jobs that ingest raw feeds into event tables and export events back to feeds."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gatesight.functions.events import event_date
from gatesight.parallel import run_concurrently
from gatesight.plans import activity, feed_lines, ingest
from gatesight.schema import STORED_EVENT, to_ddl
from gatesight.sources import feeds, files, scratch
from gatesight.sources.output import OutputDirectory, Tables


class MalformedTimestampError(ValueError):
    """Raised in strict mode when a timestamp does not match its feed's format."""


@dataclass(frozen=True)
class IngestOptions:
    """Options for ingesting feeds.

    With `strict`, a malformed timestamp fails the job before any output is written. `multiline` is
    passed to `feeds.read_csv`. Values in `missing_words` become null, as do empty strings.
    """

    strict: bool = False
    multiline: bool = False
    missing_words: Sequence[str] = ()


@scratch.scope()
def ingest_feeds(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    intake: IngestOptions = IngestOptions(),
) -> Tables:
    """Ingest the three CSV feeds into one event table, with sequence numbers in timestamp order.

    Writes `events` (partitioned by event date), `quarantine`, and a report on each.
    """
    out = OutputDirectory(spark, out_dir)
    validated = _validate_feed(feeds.read_csv(spark, raw_dir, intake.multiline), intake)
    sequenced = ingest.assign_event_sequence(ingest.get_accepted_rows(validated))
    events = out.write("events", sequenced.select("*", event_date()), "event_date")
    out.write_all(
        quarantine=ingest.get_rejected_rows(validated),
        quarantine_report=ingest.rejection_counts(validated),
        ingest_report=activity.summary(events),
    )
    return out.tables


@scratch.scope()
def ingest_site_files(spark: SparkSession, raw_dir: str, out_dir: str) -> Tables:
    """Ingest CSV files containing corrupt records as sequenced events, accounting for every line.

    Unlike `ingest_feeds`, this strictly validates each line against RFC 4180. Writes `events`
    (partitioned by event date), `quarantine` (each rejected line's file, text and reason) and
    `line_report`.
    """
    out = OutputDirectory(spark, out_dir)
    lines = ingest.stage_site_lines(feeds.read_lines(spark, raw_dir))

    def write_events() -> None:
        sequenced = ingest.assign_event_sequence(lines.filter("reject_reason IS NULL"))
        out.write("events", sequenced.select("*", event_date()), "event_date")

    def write_audit_tables() -> None:
        out.write_all(
            quarantine=ingest.get_rejected_lines(lines),
            line_report=ingest.count_line_outcomes(lines),
        )

    run_concurrently(spark, [write_events, write_audit_tables])
    return out.tables


def merge_feeds(
    spark: SparkSession,
    raw_dir: str,
    store_path: str,
    out_dir: str,
    load_date: dt.date,
    intake: IngestOptions = IngestOptions(),
) -> Tables:
    """Idempotently merge newly delivered CSV feeds into the event store."""
    raw = feeds.read_csv(spark, raw_dir, intake.multiline)
    return merge_delivery(spark, raw, store_path, out_dir, load_date, intake)


@scratch.scope()
def merge_delivery(
    spark: SparkSession,
    raw: feeds.RawFeeds,
    store_path: str,
    out_dir: str,
    load_date: dt.date,
    intake: IngestOptions = IngestOptions(),
) -> Tables:
    """Append new feed rows to an event store partitioned by `load_date`, creating it if needed.

    Existing files are never modified, and new rows are found by comparing against the store itself,
    so rerunning a partially committed merge appends only the missing rows. Also writes
    `quarantine` and `merge_report`.
    """
    validated = _validate_feed(raw, intake)
    files.make_folder(spark, store_path)
    event_store = spark.read.schema(to_ddl(STORED_EVENT)).parquet(store_path)
    if (
        not files.has_partitions(spark, store_path, "load_date")
        and not event_store.isEmpty()
    ):
        raise ValueError(f"the store at {store_path} is not partitioned by load_date")

    new_events = ingest.stage(
        ingest.find_new_events(ingest.get_accepted_rows(validated), event_store)
    )
    first_id = ingest.next_event_id(event_store)
    ingest.build_load(new_events, first_id, load_date).write.parquet(
        store_path, "append", "load_date"
    )

    out = OutputDirectory(spark, out_dir)
    report = ingest.summarize_merge(validated, new_events, first_id)
    out.write_all(quarantine=ingest.get_rejected_rows(validated), merge_report=report)
    return out.tables


def scan_lines(spark: SparkSession, lines_path: str, out_dir: str) -> Tables:
    """Parse a table of raw CSV lines.

    Writes `parsed_lines`, `malformed_lines` (including the raw text) and `per_file` line counts.
    """
    out = OutputDirectory(spark, out_dir)
    parsed = out.write("parsed_lines", feed_lines.parse(spark.read.parquet(lines_path)))
    out.write_all(
        malformed_lines=feed_lines.malformed_lines(parsed),
        per_file=feed_lines.count_lines_per_file(parsed),
    )
    return out.tables


def export_feeds(
    spark: SparkSession, events_path: str, directory_path: str, raw_dir: str
) -> Tables:
    """Export events as the three raw CSV feeds. `raw_dir` must not already contain feeds."""
    raw_feeds = ingest.to_raw_feeds(
        spark.read.parquet(events_path), spark.read.parquet(directory_path)
    )
    feeds.write_csv(raw_feeds, raw_dir)
    exported = feeds.read_csv(spark, raw_dir, multiline=True)
    return {feed.table: df for feed, df in exported.items()}


def _validate_feed(raw: feeds.RawFeeds, intake: IngestOptions) -> DataFrame:
    validated = ingest.stage(ingest.normalize_and_validate(raw, intake.missing_words))
    if intake.strict and (row := ingest.get_invalid_timestamp_rows(validated).first()):
        raise MalformedTimestampError(
            f"the {row.source} feed holds the malformed time {row.raw_time!r}"
        )
    return validated
