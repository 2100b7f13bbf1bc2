"""Compute point-in-time features for each event from the same user's prior events.

Features use only prior history, so an attack cannot leak into its own baseline and later events
never change a row. `build_feature_table` computes all eight features with one shuffle of the
events. The single-feature functions are cheaper and also return the supporting values.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions import features as formula
from gatesight.functions.columns import alias_columns
from gatesight.functions.events import event_date, has_user_and_timestamp, is_login
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.plans import history
from gatesight.plans.history import with_history
from gatesight.schema import CONTEXT, FEATURES, LABELS
from gatesight.sources.scratch import materialize


def build_feature_table(
    events: DataFrame, key: str = "event_id", passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the context, eight features and labels of each event with a user and a timestamp.

    `key` is a unique numeric column that breaks timestamp ties. `passthrough_cols` lists extra
    columns to include in the output.
    """
    return with_features(events, key).select(
        key, *passthrough_cols, *CONTEXT, *FEATURES, *LABELS
    )


def get_unattributed_events(events: DataFrame) -> DataFrame:
    """Return rows missing a user or a timestamp, for which features cannot be computed."""
    return events.filter(~has_user_and_timestamp())


def with_features(
    events: DataFrame, key: str, baseline: DataFrame | None = None
) -> DataFrame:
    """Add the eight features and their underlying measures; see `history.with_history`."""
    return with_history(events, history.ALL_MEASURES, key, baseline).withColumns(
        {
            "hour_deviation": formula.hour_deviation(),
            "access_count_ratio": formula.access_count_ratio(),
            "distinct_resources_ratio": formula.distinct_resources_ratio(),
            "bytes_ratio": formula.bytes_ratio(),
            "geo_change_score": formula.geo_change_score(),
            "failed_attempt_count": formula.failed_attempt_count(),
            "is_first_time_resource": formula.is_first_time_resource(),
            "is_rare_action": formula.is_rare_action(),
        }
    )


def get_lookback_start_date(new_events: DataFrame) -> dt.date | None:
    """Return the UTC date one day before the earliest event; older history can be pre-aggregated.

    Return None if there are no events or that date falls before 1970.
    """
    start_date = F.date_sub(F.min(event_date()), 1)
    return (
        new_events.filter(has_user_and_timestamp())
        .agg(F.when(F.unix_date(start_date) >= 0, start_date))
        .first()[0]
    )


def compute_incremental_features(
    events: DataFrame, is_new: Column, historical_baseline: DataFrame | None
) -> DataFrame:
    """Compute features for each user's events from their first new event onwards.

    `historical_baseline` summarizes all history not in `events`. Events before a user's first new
    event are merged into it instead of being recomputed. Users without new events are skipped.
    """
    events = events.filter(has_user_and_timestamp())
    sort_key = F.struct("event_ts", "event_id")
    first_new_by_user = (
        events.filter(is_new).groupBy("user_id").agg(F.min(sort_key).alias("first_new"))
    )
    first_new_by_user = materialize(first_new_by_user, "arrivals")
    affected_user_events = materialize(
        lookup(events, first_new_by_user, ["user_id"]), "open-events"
    )

    is_before_first_new = sort_key < F.col("first_new")
    if historical_baseline is not None:
        historical_baseline = lookup(
            historical_baseline,
            first_new_by_user.select("user_id"),
            ["user_id"],
            "left_semi",
        )
    merged_baseline = history.build_baseline(
        affected_user_events.filter(is_before_first_new),
        next_ts="first_new.event_ts",
        distant_past=historical_baseline,
    )
    baseline = materialize(merged_baseline, "baseline")
    return with_features(
        affected_user_events.filter(~is_before_first_new).drop("first_new"),
        "event_id",
        baseline,
    )


def history_depth(events: DataFrame) -> DataFrame:
    """Return how much history precedes each event, flagging too little as low confidence."""
    return _select_event_columns(
        with_history(events, [history.totals]),
        "prior_count",
        history_days=formula.history_days(),
        low_confidence=~formula.has_baseline(),
    )


def hour_deviation(events: DataFrame) -> DataFrame:
    """Compute how far each event's hour deviates from the hours of the user's prior events."""
    enriched = with_history(events, [history.totals])
    return _select_event_columns(
        enriched, "event_hour", hour_deviation=formula.hour_deviation()
    )


def access_count_ratio(events: DataFrame) -> DataFrame:
    """Compare the user's activity in the 24 hours before each event with their prior daily average."""
    enriched = with_history(events, [history.totals, history.recent])
    return _select_event_columns(
        enriched, "recent_count", access_count_ratio=formula.access_count_ratio()
    )


def distinct_resources_ratio(events: DataFrame) -> DataFrame:
    """Compare the distinct resources accessed earlier on each event's day with the usual count."""
    return _select_event_columns(
        with_history(events, [history.resources, history.totals]),
        "distinct_today",
        "distinct_ever",
        distinct_resources_ratio=formula.distinct_resources_ratio(),
    )


def bytes_ratio(events: DataFrame) -> DataFrame:
    """Compute the ratio of each transfer's size to the mean of the user's prior transfers."""
    enriched = with_history(events, [history.totals])
    return _select_event_columns(
        enriched, "prior_transfers", bytes_ratio=formula.bytes_ratio()
    )


def geo_change_score(events: DataFrame) -> DataFrame:
    """Score country changes between consecutive logins. Only login events are shuffled."""
    logins = with_history(events.filter(is_login()), [history.last_login])
    return _select_event_columns(
        union_all([logins, events.filter(has_user_and_timestamp() & ~is_login())]),
        previous_country=formula.previous_country(),
        gap_seconds=formula.gap_seconds(),
        geo_change_score=formula.geo_change_score(),
    )


def failed_attempt_count(events: DataFrame) -> DataFrame:
    """Count the user's failed sign-ins in the 24 hours before each event."""
    enriched = with_history(events, [history.recent])
    return _select_event_columns(
        enriched, failed_attempt_count=formula.failed_attempt_count()
    )


def is_first_time_resource(events: DataFrame) -> DataFrame:
    """Flag each user's first access to a resource."""
    enriched = with_history(events, [history.resources])
    return _select_event_columns(
        enriched, "resource", is_first_time_resource=formula.is_first_time_resource()
    )


def is_rare_action(events: DataFrame) -> DataFrame:
    """Compute how rare each event's action is in the user's prior history."""
    enriched = with_history(events, [history.same_action, history.totals])
    return _select_event_columns(
        enriched, "action", is_rare_action=formula.is_rare_action()
    )


def _select_event_columns(
    df: DataFrame, *passthrough_cols: str, **derived_cols: Column
) -> DataFrame:
    return df.select(
        "event_id",
        "user_id",
        "event_ts",
        *passthrough_cols,
        *alias_columns(**derived_cols)
    )
