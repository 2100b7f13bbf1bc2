"""Summary statistics for the raw feeds and the event store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.functions.events import (
    event_date,
    is_failed_sign_in,
    is_labelled_anomaly,
)
from gatesight.functions.numbers import null_as_zero, percentage
from gatesight.functions.times import SECONDS_PER_HOUR, period_index, utc_date
from gatesight.operators.multisets import union_all
from gatesight.sources.feeds import RawFeeds

# Each HyperLogLog sketch has 2^14 registers: 8 KB, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def feed_sizes(raw_feeds: RawFeeds) -> DataFrame:
    """Return the row count and labelled percentage of each raw feed, plus a 'total' row."""
    per_feed = union_all(
        df.agg(
            *alias_columns(
                source=F.lit(feed.source),
                row_count=F.count("*"),
                labelled_count=F.count_if(is_labelled_anomaly()),
            )
        )
        for feed, df in raw_feeds.items()
    )
    rollup_rows = per_feed.select(
        "*", explode_records([{"feed": F.col("source")}, {"feed": "total"}])
    )
    totals = rollup_rows.groupBy("feed").agg(
        *alias_columns(
            row_count=F.sum("row_count"), labelled_count=F.sum("labelled_count")
        )
    )
    return totals.withColumn("labelled_pct", percentage("labelled_count", "row_count"))


def summary(events: DataFrame) -> DataFrame:
    """Return one row with the event count, labelled percentage, date range and user count."""
    event_count = F.count("*")
    labelled_count = F.count_if(is_labelled_anomaly())
    return events.agg(
        *alias_columns(
            event_count=event_count,
            labelled_count=labelled_count,
            labelled_pct=percentage(labelled_count, event_count),
            first_date=utc_date(F.min("event_ts")),
            last_date=utc_date(F.max("event_ts")),
            user_count=F.count_distinct("user_id"),
        )
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Count events, users, failures, bytes and labelled anomalies by source and event date."""
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(event_date(), "source")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            *_failure_and_byte_aggregates(),
            F.count_if(is_labelled_anomaly()).alias("labelled_count"),
        )
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events, failures, bytes and late arrivals by source and hour. Supports streaming."""
    hour_start = F.timestamp_seconds(
        period_index("event_ts", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    is_late = F.datediff("load_date", utc_date("event_ts")) > 1
    return (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(hour_start.alias("hour_start"), "source")
        .agg(
            F.count("*").alias("event_count"),
            *_failure_and_byte_aggregates(),
            F.count_if(is_late).alias("late_count"),
        )
    )


def estimated_daily_distincts(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users and resources from two HLL sketches per day."""

    def build_sketch(name: str) -> Column:
        # Hash the values first, because sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )

    daily_sketches = (
        events.filter(F.isnotnull("event_ts"))
        .groupBy(event_date())
        .agg(
            *alias_columns(
                event_count=F.count("*"),
                users=build_sketch("user_id"),
                resources=build_sketch("resource"),
            )
        )
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = Window.orderBy("event_date")
    sketches = {
        "users_today": F.col("users"),
        "resources_today": F.col("resources"),
        "users_to_date": F.hll_union_agg("users").over(date_window),
        "resources_to_date": F.hll_union_agg("resources").over(date_window),
    }
    estimates = (
        F.hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return daily_sketches.select("event_date", "event_count", *estimates)


def _failure_and_byte_aggregates() -> list[Column]:
    return alias_columns(
        failed_count=F.count_if(is_failed_sign_in()),
        total_bytes=null_as_zero(F.sum("bytes")),
    )
