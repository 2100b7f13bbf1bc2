"""Per-user behavioural baselines: hours, event rate, transfer sizes, resources and countries.

All aggregates use map-side partial aggregation, so a high-volume account adds little data to a
shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions import features as formula
from gatesight.functions.columns import alias_columns
from gatesight.functions.events import (
    event_date,
    has_user_and_timestamp,
    is_login,
    is_transfer,
    transferred_bytes,
)
from gatesight.functions.numbers import (
    clip_lower,
    mean_from_sum,
    null_as_zero,
    sample_stddev_from_sums,
)
from gatesight.functions.times import MICROS_PER_DAY, start_of_week, utc_hour
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n_per_group
from gatesight.operators.slicing import preceding_frame, cumulative_frame
from gatesight.sources.scratch import materialize

# The sums that profiles are derived from. Unlike means, they can be updated incrementally.
SUM_COLUMNS = ("event_count", "hours", "squared_hours", "transfers", "transferred")

_RESOURCES_PER_PAGE = 1_000


def aggregate_usage(events: DataFrame) -> DataFrame:
    """Aggregate the sums and time span of events by user, resource and login country."""
    country = F.when(is_login(), F.col("country")).alias("country")
    return (
        events.filter(has_user_and_timestamp())
        .groupBy("user_id", "resource", country)
        .agg(
            *_sum_aggregates(),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def compute_user_stats(events: DataFrame) -> DataFrame:
    """Compute each user's `mean_hour`, `std_hour` and `mean_bytes`."""
    per_user = (
        events.filter(has_user_and_timestamp())
        .groupBy("user_id")
        .agg(*_sum_aggregates())
    )
    return per_user.select("user_id", *alias_columns(**_stats_from_sums()))


def build_user_profiles(usage: DataFrame) -> DataFrame:
    """Build one behavioural profile per user from the output of `aggregate_usage`."""
    per_user = usage.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct("resource").alias("resource_count"),
        F.sort_array(F.collect_set("country")).alias("seen_countries"),
    )
    days = clip_lower(
        1.0, (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / MICROS_PER_DAY
    )
    return per_user.withColumns(
        _stats_from_sums() | {"daily_average": F.col("event_count") / days}
    ).select(
        "user_id",
        "event_count",
        "first_ts",
        "last_ts",
        "mean_hour",
        "std_hour",
        "daily_average",
        "mean_bytes",
        "resource_count",
        "seen_countries",
    )


def seen_resources(events: DataFrame) -> DataFrame:
    """Return each user's resources with their first and last access. Supports streaming."""
    first_access = F.min(F.struct("event_ts", "event_id"))
    return (
        events.filter(has_user_and_timestamp() & F.isnotnull("resource"))
        .groupBy("user_id", "resource")
        .agg(
            first_access["event_id"].alias("first_event_id"),
            first_access["event_ts"].alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("access_count"),
        )
    )


def find_new_resources(
    events: DataFrame, known_pairs: DataFrame | None = None
) -> DataFrame:
    """Return the user-resource pairs not in `known_pairs`, each with its first `load_week`."""
    pairs = (
        events.filter(has_user_and_timestamp() & F.isnotnull("resource"))
        .groupBy("user_id", "resource")
        .agg(start_of_week(F.min("load_date")).alias("load_week"))
    )
    return (
        pairs
        if known_pairs is None
        else pairs.join(known_pairs, ["user_id", "resource"], "left_anti")
    )


def build_weekly_baselines(
    events: DataFrame,
    new_resources: DataFrame,
    current_baselines: DataFrame | None = None,
) -> DataFrame:
    """Build each user's cumulative baseline per load week, starting from `current_baselines`.

    The output retains `SUM_COLUMNS`, so each user's latest row can be passed as
    `current_baselines` for the next incremental load.
    """
    cumulative_columns = (*SUM_COLUMNS, "resource_count")
    weekly_sums = (
        events.filter(has_user_and_timestamp())
        .groupBy("user_id", start_of_week("load_date").alias("load_week"))
        .agg(
            *_sum_aggregates(),
            *alias_columns(new_events=F.count("*"), is_loaded=F.lit(True)),
        )
    )
    increments = [weekly_sums, new_resources.withColumn("resource_count", F.lit(1))]
    per_week = (
        union_all(
            increments
            if current_baselines is None
            else [*increments, current_baselines]
        )
        .groupBy("user_id", "load_week")
        .agg(
            F.bool_or("is_loaded").alias("is_loaded"),
            *(
                null_as_zero(F.sum(name)).alias(name)
                for name in ("new_events", *cumulative_columns)
            ),
        )
    )
    window = cumulative_frame(Window.partitionBy("user_id").orderBy("load_week"))
    versions = per_week.withColumns(
        {name: F.sum(name).over(window) for name in cumulative_columns}
    )
    return (
        versions.filter("is_loaded").drop("is_loaded").withColumns(_stats_from_sums())
    )


def last_versions(versions: DataFrame) -> DataFrame:
    """Return each user's latest `build_weekly_baselines` row, the one with the most events."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("event_count"))
    )
    return versions.withColumn("age", row_number).filter("age = 1").drop("age")


def hour_profile(events: DataFrame) -> DataFrame:
    """Compute each user's share of activity per hour of the day, and flag the peak hour."""
    hourly_counts = (
        events.filter(has_user_and_timestamp())
        .groupBy("user_id", utc_hour("event_ts").alias("event_hour"))
        .agg(F.count("*").alias("event_count"))
    )
    user_window = Window.partitionBy("user_id")
    return hourly_counts.withColumns(
        {
            "hour_share": F.col("event_count") / F.sum("event_count").over(user_window),
            "is_peak": F.row_number().over(
                user_window.orderBy(F.desc("event_count"), "event_hour")
            )
            == 1,
        }
    )


def compute_cold_start_features(events: DataFrame) -> DataFrame:
    """Compare each user's first events with a global baseline of all preceding days."""
    events = events.filter(has_user_and_timestamp()).withColumn(
        "event_date", event_date()
    )
    # An unpartitioned window is safe here: there is only one row per day.
    prior_days = preceding_frame(Window.orderBy("event_date"))
    prior_sums = {
        f"prior_{name}": null_as_zero(F.sum(name).over(prior_days))
        for name in SUM_COLUMNS
    }
    per_day = (
        events.groupBy("event_date")
        .agg(*_sum_aggregates())
        .select("event_date", *alias_columns(**prior_sums))
    )
    global_baseline = materialize(
        per_day.withColumnRenamed("prior_event_count", "prior_count"), "days"
    )

    sort_keys = ["event_ts", "event_id"]
    first_events = top_n_per_group(
        events, "position", sort_keys, ["user_id"], formula.MIN_HISTORY_EVENTS
    )
    first_events = first_events.withColumn("event_hour", utc_hour("event_ts"))
    return lookup(first_events, global_baseline, ["event_date"]).select(
        "event_id",
        "user_id",
        "event_ts",
        (F.col("position") - 1).alias("prior_count"),
        F.col("prior_count").alias("baseline_count"),
        formula.hour_deviation().alias("global_hour_deviation"),
        formula.bytes_ratio().alias("global_bytes_ratio"),
    )


def unused_resources(
    events: DataFrame, catalogue: DataFrame, page_size: int = _RESOURCES_PER_PAGE
) -> DataFrame:
    """For each user, return the catalogue rows whose resource that user has never accessed.

    The catalogue is hash-bucketed into pages and the array difference is taken per user and page,
    so only the result is exploded and no array is larger than a page.
    """
    page_count = max(1, math.ceil(catalogue.count() / page_size))
    paged_catalogue = catalogue.select(
        "resource",
        F.pmod(F.hash("resource"), F.lit(page_count)).alias("page"),
        F.struct(*catalogue.columns).alias("entry"),
    )
    pages = paged_catalogue.groupBy("page").agg(F.collect_list("entry").alias("listed"))

    user_events = events.filter(F.isnotnull("user_id"))
    used_entries = (
        lookup(user_events, paged_catalogue, ["resource"])
        .groupBy("user_id", "page")
        .agg(F.collect_set("entry").alias("used"))
    )
    page_ids = F.explode(F.sequence(F.lit(0), F.lit(page_count - 1)))
    user_pages = user_events.select("user_id").distinct().withColumn("page", page_ids)
    joined = lookup(
        user_pages.join(used_entries, ["user_id", "page"], "left"),
        pages,
        ["page"],
        spread_by="user_id",
    )
    return joined.select(
        "user_id", F.inline(F.coalesce(F.array_except("listed", "used"), "listed"))
    )


def _sum_aggregates() -> list[Column]:
    hour = utc_hour("event_ts")
    return alias_columns(
        event_count=F.count("*"),
        hours=F.sum(hour),
        squared_hours=F.sum(hour * hour),
        transfers=F.count_if(is_transfer()),
        transferred=F.sum(transferred_bytes()),
    )


def _stats_from_sums() -> dict[str, Column]:
    return {
        "mean_hour": mean_from_sum("hours", "event_count"),
        "std_hour": sample_stddev_from_sums("hours", "squared_hours", "event_count"),
        "mean_bytes": mean_from_sum("transferred", "transfers"),
    }
