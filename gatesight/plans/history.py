"""Compute running aggregates over each user's prior events.

Prior events can be pre-aggregated. `compact_baselines` reduces them to a *baseline*, in which each
row holds the summed weights of many events. Later events get the same results from the baseline as
from the raw events, so the daily and live jobs do not have to reprocess the full history.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.functions.events import (
    event_date,
    has_user_and_timestamp,
    is_failed_sign_in,
    is_login,
    is_transfer,
    transferred_bytes,
)
from gatesight.functions.features import RECENT_WINDOW_MICROS
from gatesight.functions.times import utc_hour
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.operators.running import (
    DistinctCounts,
    Measure,
    RunningAggregates,
    TrailingSums,
    with_running_measures,
)

Weights = Mapping[str, Column]

_SUM_COLUMNS = (
    "events",
    "hours",
    "squared_hours",
    "transfers",
    "transferred",
    "failures",
)


def totals(weight: Weights) -> Measure:
    """Define running totals of events, hours and transfers, plus the earliest event time."""
    return RunningAggregates(
        sums={
            "prior_count": weight["events"],
            "prior_hours": weight["hours"],
            "prior_squared_hours": weight["squared_hours"],
            "prior_transfers": weight["transfers"],
            "prior_transferred": weight["transferred"],
        },
        least={"history_start": weight["first_micros"]},
    )


def last_login(weight: Weights) -> Measure:
    """Define a measure for the timestamp, key and country of the previous VPN login."""
    return RunningAggregates(greatest={"previous_login": weight["login"]})


def recent(weight: Weights) -> Measure:
    """Define event and failed sign-in counts over a trailing 24-hour window, boundary inclusive."""
    sum_inputs = {
        "recent_count": weight["events"],
        "recent_failures": weight["failures"],
    }
    return TrailingSums(RECENT_WINDOW_MICROS, sum_inputs)


def same_action(weight: Weights) -> Measure:
    """Define a running count of prior events with the same action."""
    return RunningAggregates(
        sums={"same_action_count": weight["events"]}, per=["action"]
    )


def resources(_: Weights) -> Measure:
    """Define all-time and same-day distinct resource counts, plus a first-access flag."""
    return DistinctCounts(
        "resource", "day", "distinct_ever", "distinct_today", "is_new_resource"
    )


ALL_MEASURES = (totals, last_login, recent, same_action, resources)


def with_history(
    events: DataFrame,
    measures: Sequence[Callable[[Weights], Measure]],
    key: str = "event_id",
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Add measures over each user's prior events, dropping rows missing a user or a timestamp.

    `key` is a unique numeric column that breaks timestamp ties. All events summarized in
    `baseline` must precede `events`.
    """
    timeline, weights = _prepare_timeline(events), _event_weights(key)
    if baseline is not None:
        timeline = union_all([timeline.withColumns(weights), baseline])
        weights = {name: F.col(name) for name in weights}
    enriched = with_running_measures(
        timeline, ["user_id"], ["micros", key], *(m(weights) for m in measures)
    )
    # Drop the baseline rows, which have a null `event_ts`.
    return enriched if baseline is None else enriched.filter(F.isnotnull("event_ts"))


def build_baseline(
    events: DataFrame,
    key: str = "event_id",
    next_ts: str | None = None,
    distant_past: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `events` with the historical baseline `distant_past`; see `compact_baselines`."""
    timeline = _prepare_timeline(events).withColumns(_event_weights(key))
    if distant_past is not None:
        timeline = union_all([timeline, distant_past])
    return compact_baselines(timeline, key, next_ts)


def build_historical_baseline(
    events: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a baseline from events more than 24 hours older than any event still to be processed."""
    return merge_historical_baselines(
        _prepare_timeline(events).withColumns(_event_weights("event_id")),
        extra_group_cols,
    )


def merge_historical_baselines(
    baselines: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge historical baselines by user, action, resource, login country and `extra_group_cols`."""
    return _aggregate_baselines(
        baselines, "event_id", F.lit(None).cast("bigint"), extra_group_cols
    )


def compact_baselines(
    baselines: DataFrame, key: str = "event_id", next_ts: str | None = None
) -> DataFrame:
    """Compact baselines to one row per user, action, resource, login country and recent timestamp.

    The recent window ends at `next_ts`, the column holding the timestamp of the next event to
    process. If it is omitted, the window ends at the user's latest row.
    """
    if next_ts is None:
        latest_by_user = baselines.groupBy("user_id").agg(F.max("micros").alias("now"))
        baselines = lookup(baselines, latest_by_user, ["user_id"], spread_by=key)
    window_end = F.col("now") if next_ts is None else F.unix_micros(next_ts)
    return _aggregate_baselines(
        baselines,
        key,
        F.when(F.col("micros") >= window_end - RECENT_WINDOW_MICROS, F.col("micros")),
    )


def _aggregate_baselines(
    baselines: DataFrame,
    key: str,
    recent_micros: Column,
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate baseline rows on numeric values, since `max` on a struct forces a sort aggregate.

    The login country becomes a grouping key, and its timestamp and key are packed into one number.
    """
    login = F.col("login")
    login_micros = F.col("login_micros")
    merged = (
        baselines.withColumns(
            {"recent_at": recent_micros, "login_country": login["country"]}
        )
        .groupBy(
            "user_id",
            "action",
            "resource",
            "login_country",
            "recent_at",
            *extra_group_cols,
        )
        .agg(
            F.min("first_micros").alias("first_micros"),
            *(F.max(name).alias(name) for name in ("micros", key, "day")),
            F.max(login["micros"]).alias("login_micros"),
            F.max(_shift_to_high_bits(login["micros"]) + login["key"]).alias("login"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    login_key = (login - _shift_to_high_bits(login_micros)).try_cast("bigint")
    latest_login = F.struct(
        *alias_columns(
            micros=login_micros, key=login_key, country=F.col("login_country")
        )
    )
    merged = merged.withColumn("login", F.when(login_micros.isNotNull(), latest_login))
    return merged.drop("recent_at", "login_country", "login_micros")


def _shift_to_high_bits(micros: Column) -> Column:
    return F.try_multiply(micros.cast("decimal(19,0)"), F.lit(Decimal(2**64)))


def _prepare_timeline(events: DataFrame) -> DataFrame:
    return events.filter(has_user_and_timestamp()).withColumns(
        {
            "micros": F.unix_micros("event_ts"),
            "day": event_date(),
            "event_hour": utc_hour("event_ts"),
        }
    )


def _event_weights(key: str) -> dict[str, Column]:
    hour = F.col("event_hour")
    return {
        "events": F.lit(1),
        "hours": hour,
        "squared_hours": hour * hour,
        "transfers": is_transfer().cast("int"),
        "transferred": transferred_bytes(),
        "failures": is_failed_sign_in().cast("int"),
        "first_micros": F.col("micros"),
        "login": F.when(
            is_login(), F.struct("micros", F.col(key).alias("key"), "country")
        ),
    }
