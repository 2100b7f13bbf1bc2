"""Threat-hunting queries that search the event store for known attack patterns without a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions import features as formula
from gatesight.functions.columns import alias_columns
from gatesight.functions.events import (
    event_date,
    has_user_and_timestamp,
    is_failed_sign_in,
    is_login,
)
from gatesight.functions.rules import FAILED_ATTEMPTS_THRESHOLD
from gatesight.operators.bursts import aggregate_bursts
from gatesight.operators.running import (
    DistinctCounts,
    RunningAggregates,
    with_running_measures,
)
from gatesight.plans import history


def find_new_country_logins(events: DataFrame) -> DataFrame:
    """Find logins from a country that is new for the user, excluding their first login."""
    output_cols = ["event_id", "user_id", "event_ts", "country", "ip"]
    logins = events.filter(
        has_user_and_timestamp() & is_login() & F.isnotnull("country")
    )
    enriched = with_running_measures(
        logins.select(*output_cols, event_date()),
        ["user_id"],
        ["event_ts", "event_id"],
        RunningAggregates({"prior_logins": F.lit(1)}),
        DistinctCounts(
            "country", "event_date", "known_countries", "countries_today", "is_new"
        ),
    )
    return enriched.filter("is_new AND prior_logins > 0").select(
        *output_cols, "prior_logins", "known_countries"
    )


def check_impossible_travel(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compare each login with the user's previous login and flag impossible travel."""
    return history.with_history(events.filter(is_login()), [history.last_login]).select(
        "event_id",
        "user_id",
        "event_ts",
        "country",
        F.col("previous_login.key").alias("previous_event_id"),
        formula.previous_country().alias("previous_country"),
        formula.gap_seconds().alias("gap_seconds"),
        (formula.geo_change_score() == 2).alias("impossible"),
        *passthrough_cols,
    )


def find_brute_force_logins(
    events: DataFrame, min_failures: int = FAILED_ATTEMPTS_THRESHOLD
) -> DataFrame:
    """Find successful sign-ins after consecutive failures within 24 hours (likely password guessing).

    Each user's attempts are scanned in reverse order to link every failure to the next success.
    """
    attempts = events.filter(
        has_user_and_timestamp()
        & (F.col("source") == "app")
        & F.col("status").isin("fail", "success")
    )
    success = F.when(~is_failed_sign_in(), F.struct("event_ts", "event_id", "resource"))
    desc_sort_keys = [
        F.bitwise_not(F.unix_micros("event_ts")),
        F.bitwise_not("event_id"),
    ]
    with_next_success = with_running_measures(
        attempts,
        ["user_id"],
        desc_sort_keys,
        RunningAggregates(least={"success": success}),
    )
    micros_to_success = F.unix_micros("success.event_ts") - F.unix_micros("event_ts")
    return (
        with_next_success.filter(
            is_failed_sign_in() & (micros_to_success <= formula.RECENT_WINDOW_MICROS)
        )
        .select(
            "user_id",
            "success.*",
            *alias_columns(fail_ts=F.col("event_ts"), app=F.col("resource")),
        )
        .groupBy("event_id", "user_id", "event_ts", "resource")
        .agg(
            F.count("*").alias("fail_count"),
            F.min("fail_ts").alias("first_fail_ts"),
            F.count_distinct("app").alias("app_count"),
        )
        .filter(F.col("fail_count") >= min_failures)
    )


def find_failure_windows(
    events: DataFrame, min_failures: int = FAILED_ATTEMPTS_THRESHOLD
) -> DataFrame:
    """Find 24-hour windows, sliding hourly, with many failed sign-ins per user. Supports streaming."""
    agg_exprs = alias_columns(
        fail_count=F.count("*"),
        first_fail_ts=F.min("event_ts"),
        last_fail_ts=F.max("event_ts"),
    )
    windows = (
        events.filter(has_user_and_timestamp() & is_failed_sign_in())
        .groupBy("user_id", F.window("event_ts", "24 hours", "1 hour"))
        .agg(*agg_exprs)
    )
    return windows.filter(F.col("fail_count") >= min_failures).select(
        "user_id",
        *alias_columns(
            window_start=F.col("window.start"), window_end=F.col("window.end")
        ),
        "fail_count",
        "first_fail_ts",
        "last_fail_ts",
    )


def find_delete_bursts(
    events: DataFrame, gap_minutes: int = 10, min_deletes: int = 5
) -> DataFrame:
    """Find bursts of deletes on resources that are new to the user (likely privilege escalation)."""
    is_delete = (F.col("source") == "file") & (F.col("action") == "delete")
    access = F.struct("event_ts", "event_id", is_delete.alias("is_delete"))
    first_access_deletes = (
        events.filter(has_user_and_timestamp() & F.isnotnull("resource"))
        .groupBy("user_id", "resource")
        .agg(F.min(access).alias("first_touch"))
        .filter("first_touch.is_delete")
        .select("user_id", "first_touch.*")
    )
    bursts = aggregate_bursts(
        first_access_deletes, gap_minutes, {"delete_count": (F.sum, F.lit(1))}
    )
    return bursts.filter(F.col("delete_count") >= min_deletes)
