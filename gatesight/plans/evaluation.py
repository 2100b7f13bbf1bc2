"""Evaluate scores and predictions against the ground-truth labels, which the model never sees."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.functions.events import is_labelled_anomaly, score_desc_sort_keys
from gatesight.functions.numbers import integer_divide, divide_or_zero, round_half_up
from gatesight.functions.rules import RULES
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n
from gatesight.operators.running import RunningAggregates, with_running_measures
from gatesight.operators.summaries import with_summary
from gatesight.plans.distributions import standardize_features
from gatesight.schema import FEATURES

# Top-k cutoffs, sized to the number of alerts an analyst might review.
TOP_K_VALUES = (50, 100, 200)
MAX_TOP_K = max(TOP_K_VALUES)

# Sort position of a row among rows with the same score; see `_compute_rank_bounds`.
_BEFORE_TIES, _NEGATIVE, _AFTER_TIES = range(3)


def compute_validation_metrics(scored: DataFrame, key: str = "event_id") -> DataFrame:
    """Compute confusion counts, precision and recall at each top-k cutoff and for flagged events."""
    top_events = top_n(scored, "rank", score_desc_sort_keys(key), MAX_TOP_K)
    top_k_counts = top_events.agg(
        *(
            _count_events_and_labels(F.col("rank") <= k).alias(f"top_{k}")
            for k in TOP_K_VALUES
        )
    )
    overall_counts = scored.agg(
        *alias_columns(
            everything=_count_events_and_labels(F.lit(True)),
            flagged=_count_events_and_labels(F.col("predicted_anomaly")),
        )
    )
    event_count = F.col("everything.events")
    labelled_count = F.col("everything.labelled")

    def build_metrics(selection: str, precision_denominator: Column) -> dict:
        selected_count = F.col(selection)["events"]
        true_positives = F.col(selection)["labelled"]
        return {
            "selection": selection,
            "selected_count": selected_count,
            "labelled_count": labelled_count,
            "tp": true_positives,
            "fp": selected_count - true_positives,
            "fn": labelled_count - true_positives,
            "tn": event_count - selected_count - labelled_count + true_positives,
            "precision_rate": divide_or_zero(true_positives, precision_denominator),
            "recall_rate": divide_or_zero(true_positives, labelled_count),
        }

    metrics = [build_metrics(f"top_{k}", F.lit(k)) for k in TOP_K_VALUES]
    metrics.append(build_metrics("flagged", F.col("flagged.events")))
    return with_summary(overall_counts, top_k_counts).select(explode_records(metrics))


def pattern_detection(scored: DataFrame, key: str = "event_id") -> DataFrame:
    """Compute the top-200 detection rate per attack pattern, including patterns with no hits."""
    top_events = top_n(scored, "rank", score_desc_sort_keys(key), MAX_TOP_K)
    # Union the top events with the full table so that one aggregation computes both counts.
    detected_count = F.count("rank")
    total_count = F.count_if(F.isnull("rank"))
    # Use integer arithmetic so that exact halves always round up.
    detection_pct = integer_divide(200 * detected_count + total_count, 2 * total_count)
    return (
        union_all([scored, top_events])
        .filter(is_labelled_anomaly() & F.isnotnull("anomaly_type"))
        .groupBy("anomaly_type")
        .agg(
            *alias_columns(
                caught_count=detected_count,
                total_count=total_count,
                detection_rate=detection_pct / 100,
            )
        )
    )


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC per group, counting tied positive-negative pairs as half."""
    rank_bounds = _compute_rank_bounds(
        scored.withColumn("anomaly_type", F.lit("any")), group_cols
    )
    mean_negatives_ahead = rank_bounds.groupBy(*group_cols).agg(
        F.avg("negatives").alias("negatives_ahead")
    )
    return mean_negatives_ahead.join(
        scored.groupBy(*group_cols).agg(_negative_count()), group_cols
    ).select(*group_cols, _roc_auc())


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Compute exact ROC AUC and average precision over the full ranking, per attack pattern."""
    is_after_ties = F.col("place") == _AFTER_TIES
    running_positives = RunningAggregates(
        {"positives": _position_indicator(_BEFORE_TIES)}, per=["anomaly_type"]
    )
    precision = F.col("positives") / (F.col("positives") + F.col("negatives"))
    pattern_metrics = (
        _compute_rank_bounds(scored, [], running_positives)
        .groupBy("anomaly_type")
        .agg(
            F.count_if(is_after_ties).alias("positive_count"),
            F.avg("negatives").alias("negatives_ahead"),
            F.avg(F.when(is_after_ties, precision)).alias("average_precision"),
        )
    )
    return with_summary(pattern_metrics, scored.agg(_negative_count())).select(
        "anomaly_type",
        "positive_count",
        "negative_count",
        _roc_auc(),
        "average_precision",
    )


def rule_coverage(scored: DataFrame) -> DataFrame:
    """Compute each rule's hit rate per anomaly type and count the hits that the model missed."""
    coverage = explode_records(
        {
            "rule_name": rule.name,
            "event_count": F.count("*"),
            "hit_count": F.count_if(rule.fires()),
            "hit_rate": F.count_if(rule.fires()) / F.count("*"),
            "missed_by_model": F.count_if(rule.fires() & ~F.col("predicted_anomaly")),
        }
        for rule in RULES
    )
    return (
        scored.filter(F.isnotnull("anomaly_type")).groupBy("anomaly_type").agg(coverage)
    )


def zscore_comparison(scored: DataFrame) -> DataFrame:
    """Compare the forest's top-k events with a ranking by maximum absolute feature z-score."""
    standardized = standardize_features(scored, "is_anomaly")
    max_abs_zscore = round_half_up(F.greatest(*(F.abs(name) for name in FEATURES)), 6)
    rankings = [
        top_n(scored, "forest_rank", score_desc_sort_keys(), MAX_TOP_K),
        top_n(
            standardized,
            "zscore_rank",
            score_desc_sort_keys(score=max_abs_zscore),
            MAX_TOP_K,
        ),
    ]
    event_ranks = (
        union_all(rankings)
        .groupBy("event_id", "is_anomaly")
        .agg(
            *alias_columns(
                forest_rank=F.min("forest_rank"), zscore_rank=F.min("zscore_rank")
            )
        )
    )

    def compare_at_k(k: int) -> dict:
        in_forest_top_k = F.col("forest_rank") <= k
        in_zscore_top_k = F.col("zscore_rank") <= k
        return {
            "top_n": k,
            "forest_caught": F.count_if(in_forest_top_k & is_labelled_anomaly()),
            "zscore_caught": F.count_if(in_zscore_top_k & is_labelled_anomaly()),
            "overlap_count": F.count_if(in_forest_top_k & in_zscore_top_k),
        }

    labelled_total = scored.agg(
        F.count_if(is_labelled_anomaly()).alias("labelled_count")
    )
    return with_summary(
        event_ranks.agg(explode_records(map(compare_at_k, TOP_K_VALUES))),
        labelled_total,
    ).select(
        "top_n", "labelled_count", "forest_caught", "zscore_caught", "overlap_count"
    )


def alerts_by_persona(scored: DataFrame, user_directory: DataFrame) -> DataFrame:
    """Count alerts and false positives per persona, pre-aggregating by user before the join."""
    count_exprs = {
        "event_count": F.count("*"),
        "flagged_count": F.count_if("predicted_anomaly"),
        "labelled_count": F.count_if(is_labelled_anomaly()),
        "false_alarms": F.count_if(F.col("predicted_anomaly") & ~is_labelled_anomaly()),
    }
    user_totals = scored.groupBy("user_id").agg(
        *alias_columns(**count_exprs, score_total=F.sum("anomaly_score"))
    )
    negative_count = F.sum("event_count") - F.sum("labelled_count")
    return (
        user_totals.join(user_directory, "user_id", "left")
        .groupBy(F.coalesce("persona", F.lit("unknown")).alias("persona"))
        .agg(
            F.count("*").alias("user_count"),
            *(F.sum(name).alias(name) for name in count_exprs),
            divide_or_zero(F.sum("false_alarms"), negative_count).alias(
                "false_alarm_rate"
            ),
            (F.sum("score_total") / F.sum("event_count")).alias("mean_score"),
        )
    )


def _count_events_and_labels(condition: Column) -> Column:
    return F.struct(
        *alias_columns(
            events=F.count_if(condition),
            labelled=F.count_if(condition & is_labelled_anomaly()),
        )
    )


def _compute_rank_bounds(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggregates: RunningAggregates
) -> DataFrame:
    """Return two rows per labelled anomaly, each with the count of `negatives` ranked above it.

    One row sorts before the events with the same score and one after, so averaging the two counts
    gives ties half weight. Running counts avoid a pairwise comparison.
    """
    tie_positions = F.when(
        is_labelled_anomaly(), F.lit([_BEFORE_TIES, _AFTER_TIES])
    ).otherwise(F.lit([_NEGATIVE]))
    ranking = scored.filter(
        ~is_labelled_anomaly() | F.isnotnull("anomaly_type")
    ).select(
        *group_cols,
        "event_id",
        "anomaly_score",
        "anomaly_type",
        F.explode(tie_positions).alias("place"),
    )
    sort_keys = [F.negative("anomaly_score"), "place", "event_id"]
    running_counts = with_running_measures(
        ranking,
        group_cols,
        sort_keys,
        RunningAggregates({"negatives": _position_indicator(_NEGATIVE)}),
        *extra_aggregates,
    )
    return running_counts.filter(F.col("place") != _NEGATIVE)


def _position_indicator(position: int) -> Column:
    return (F.col("place") == position).cast("int")


def _negative_count() -> Column:
    return F.count_if(~is_labelled_anomaly()).alias("negative_count")


def _roc_auc() -> Column:
    return (1 - F.try_divide("negatives_ahead", "negative_count")).alias("roc_auc")
