"""Triage queries on the scored table: filtering, ranking, timelines and summary metrics."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.functions.events import event_date, is_labelled_anomaly, ranking_order
from gatesight.functions.numbers import null_as_zero, percentage
from gatesight.functions.times import start_of_week, utc_date, within_dates
from gatesight.operators.bursts import aggregate_bursts
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n, with_rank
from gatesight.operators.summaries import with_summary
from gatesight.schema import identity_columns
from gatesight.sources.feeds import SOURCES
from gatesight.sources.scratch import materialize

HEADLINE_TOP_K = 100

_EVENT_COLUMNS = ("event_id", "user_id", "event_ts", "source")
_PREDICTION_COLUMNS = ("anomaly_score", "predicted_anomaly")


@dataclass(frozen=True)
class Investigation:
    """Optional filters on the scored table. The date range applies only if both bounds are set.

    `selected_rank` is the rank, among the matching events, of the event the analyst has selected.
    """

    user_id: str | None = None
    source: str | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    min_score: float | None = None
    flagged_only: bool = False
    show_labels: bool = True
    selected_rank: int | None = 1

    def condition(self, scored: DataFrame) -> Column:
        """Combine the filters into one predicate that can prune week partitions and row groups."""
        predicate = F.col("predicted_anomaly") if self.flagged_only else F.lit(True)
        if self.user_id is not None:
            predicate &= F.col("user_id") == self.user_id
        if self.source is not None:
            predicate &= F.col("source") == self.source
        if self.date_from is not None and self.date_to is not None:
            predicate &= within_dates("event_ts", self.date_from, self.date_to)
            if "event_week" in scored.columns:
                first_week = start_of_week(F.lit(self.date_from))
                predicate &= F.col("event_week").between(first_week, self.date_to)
        if self.min_score is not None:
            predicate &= F.col("anomaly_score") >= self.min_score
        return predicate


def investigate(scored: DataFrame, investigation: Investigation) -> DataFrame:
    """Return the events that match the filters, with their `view_rank` among the matches."""
    label_cols = ["anomaly_type"] if investigation.show_labels else []
    columns = [
        *_EVENT_COLUMNS,
        "resource",
        "action",
        "bytes",
        *_PREDICTION_COLUMNS,
        *label_cols,
    ]
    filtered = _select_with_identity(
        scored.filter(investigation.condition(scored)), columns
    )
    return with_rank(filtered, "view_rank", ranking_order(scored)).select(
        *columns, "view_rank"
    )


def rank_events(scored: DataFrame) -> DataFrame:
    """Rank events per user and then globally. Each ranking requires one shuffle."""
    columns = [*_EVENT_COLUMNS, *_PREDICTION_COLUMNS]
    order = ranking_order(scored)
    user_ranked = with_rank(
        _select_with_identity(scored, columns), "user_rank", order, by=["user_id"]
    )
    ranked = with_rank(materialize(user_ranked, "user-ranks"), "score_rank", order)
    return ranked.select(*columns, "score_rank", "user_rank")


def get_top_anomalies(scored: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` highest-scoring events for the dashboard.

    Results are mergeable: the top N of a union of top-N lists equals the top N of all their inputs.
    """
    columns = [*_EVENT_COLUMNS, "resource", "action", "anomaly_score"]
    top_events = top_n(
        _select_with_identity(scored, columns),
        "score_rank",
        ranking_order(scored),
        limit,
    )
    return top_events.select("score_rank", *columns)


def user_totals(scored: DataFrame) -> DataFrame:
    """Aggregate counts and min/max dates and scores per user and source.

    The result is materialized for reuse by the headline metrics and the filter options.
    """
    bounds = {
        f"{prefix}_{name}": agg_func(value)
        for name, value in (
            ("date", utc_date("event_ts")),
            ("score", F.col("anomaly_score")),
        )
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    }
    totals = scored.groupBy("user_id", "source").agg(
        *alias_columns(**_count_aggregates(), **bounds)
    )
    return materialize(totals, "user-totals")


def compute_headline_metrics(
    scored: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Return one row of event counts: total, flagged, labelled, and labelled in the top 100.

    Passing precomputed `user_totals` as `totals` avoids one of the two table scans.
    """
    top_events = top_n(scored, "rank", ranking_order(scored), HEADLINE_TOP_K)
    if totals is None:
        counts = scored.agg(*alias_columns(**_count_aggregates()))
    else:
        counts = totals.agg(
            *(null_as_zero(F.sum(name)).alias(name) for name in _count_aggregates())
        )
    metrics = with_summary(
        counts,
        top_events.agg(F.count_if(is_labelled_anomaly()).alias("caught_top_100")),
    )
    return metrics.withColumn(
        "caught_pct", percentage("caught_top_100", "labelled_count")
    )


def filter_choices(totals: DataFrame) -> DataFrame:
    """Return ordered distinct users and sources, and date and score bounds, from `user_totals`."""
    text_options = explode_records(
        {"filter_name": name, "text_value": F.col(column)}
        for name, column in (("user", "user_id"), ("source", "source"))
    )

    def get_bounds(name: str) -> DataFrame:
        bounds = explode_records(
            {"filter_name": name, "choice_no": choice_no, f"{name}_value": bound}
            for choice_no, bound in (
                (1, F.min(f"least_{name}")),
                (2, F.max(f"greatest_{name}")),
            )
        )
        return totals.agg(bounds).dropna()

    distinct_options = materialize(totals.select(text_options).distinct(), "choices")
    ordered = with_rank(
        distinct_options, "choice_no", ["text_value"], by=["filter_name"]
    )
    value_cols = ("text_value", "date_value", "score_value")
    options = union_all([ordered, get_bounds("date"), get_bounds("score")])
    return options.select("filter_name", "choice_no", *value_cols)


def user_timeline(scored: DataFrame) -> DataFrame:
    """Aggregate per user and active day: counts by source, top event, daily and 7-day flags."""
    daily = scored.groupBy("user_id", event_date()).agg(
        F.count("*").alias("event_count"),
        *(
            F.count_if(F.col("source") == source).alias(f"{source}_count")
            for source in SOURCES
        ),
        F.count_if("predicted_anomaly").alias("flagged_count"),
        *_top_event_columns(F.min(_anomaly_sort_key(scored))),
    )
    window_7d = (
        Window.partitionBy("user_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("flagged_7_days", F.sum("flagged_count").over(window_7d))


def group_into_incidents(scored: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each user's flagged events by `gap_minutes`, returning one row per incident."""
    source_flags = {
        source: (F.max, (F.col("source") == source).cast("int")) for source in SOURCES
    }
    aggregates = {
        "event_count": (F.sum, F.lit(1)),
        "worst": (F.min, _anomaly_sort_key(scored)),
        "labelled_count": (F.sum, is_labelled_anomaly().cast("int")),
    }
    return aggregate_bursts(
        scored.filter("predicted_anomaly"), gap_minutes, aggregates | source_flags
    ).select(
        "first_event_id",
        "user_id",
        "start_ts",
        "end_ts",
        "event_count",
        sum(F.col(source) for source in source_flags).alias("source_count"),
        *_top_event_columns(F.col("worst")),
        "labelled_count",
    )


def _count_aggregates() -> dict[str, Column]:
    return {
        "event_count": F.count("*"),
        "flagged_count": F.count_if("predicted_anomaly"),
        "labelled_count": F.count_if(is_labelled_anomaly()),
    }


def _select_with_identity(scored: DataFrame, columns: list[str]) -> DataFrame:
    return scored.select(*dict.fromkeys([*columns, *identity_columns(scored.columns)]))


def _anomaly_sort_key(scored: DataFrame) -> Column:
    """Build a struct sort key whose minimum identifies the most anomalous event."""
    negated_score, tiebreaker = ranking_order(scored)
    return F.struct(
        *alias_columns(descending=negated_score, number=F.col(tiebreaker)), "event_id"
    )


def _top_event_columns(min_key: Column) -> list[Column]:
    return alias_columns(
        max_score=-min_key["descending"], top_event_id=min_key["event_id"]
    )
