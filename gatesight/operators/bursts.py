"""Sessionize each user's events into bursts, split wherever inactivity exceeds a given gap."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.times import (
    MICROS_PER_MINUTE,
    SECONDS_PER_MINUTE,
    period_index,
)
from gatesight.operators.slicing import cumulative_frame

# An aggregate function that can also merge its own partial results, and its input expression.
Aggregation = tuple[Callable[[Column | str], Column], Column]


def aggregate_bursts(
    events: DataFrame, gap_minutes: int, aggs: Mapping[str, Aggregation]
) -> DataFrame:
    """Return one row per burst with `first_event_id`, `user_id`, `start_ts`, `end_ts` and `aggs`.

    Time is divided into buckets as wide as the gap, so a bucket never contains two bursts. Events
    are pre-aggregated per bucket before any shuffle, and each user's window runs over buckets, so
    its size is bounded by the time range rather than the user's event volume.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    all_aggs = {
        "first_event": (F.min, F.struct("event_ts", "event_id")),
        "end_ts": (F.max, F.col("event_ts")),
        **aggs,
    }
    bucket = period_index("event_ts", gap_minutes * SECONDS_PER_MINUTE).alias("cell")
    buckets_df = events.groupBy("user_id", bucket).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in all_aggs.items())
    )

    window = Window.partitionBy("user_id").orderBy("cell")
    idle_time = F.unix_micros("first_event.event_ts") - F.unix_micros(
        F.lag("end_ts").over(window)
    )
    flagged_df = buckets_df.withColumn(
        "breaks", idle_time > gap_minutes * MICROS_PER_MINUTE
    )
    numbered_df = flagged_df.withColumn(
        "burst_no", F.count_if("breaks").over(cumulative_frame(window))
    )
    bursts_df = numbered_df.groupBy("user_id", "burst_no").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in all_aggs.items())
    )
    return bursts_df.select(
        F.col("first_event.event_id").alias("first_event_id"),
        "user_id",
        F.col("first_event.event_ts").alias("start_ts"),
        "end_ts",
        *aggs,
    )
