"""Explain anomalies by comparing features with normal ranges and generating readable reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, null_as_false, alias_columns
from gatesight.functions.events import unpivot_features
from gatesight.functions.features import MIN_HISTORY_EVENTS
from gatesight.functions.numbers import null_as_zero, integer_divide
from gatesight.functions.rules import (
    NORMAL_BOUNDS,
    RULES,
    build_explanation,
    count_fired_rules,
)
from gatesight.operators.lookup import lookup
from gatesight.operators.quantiles import VALUE_COUNT, get_order_statistics
from gatesight.sources.scratch import materialize

# The score that maps to 100 percent, and the percentages above which severity is medium and high.
FULL_SEVERITY_SCORE = 0.9
MEDIUM_ABOVE = 33
HIGH_ABOVE = 66


def rule_flags(scored: DataFrame) -> DataFrame:
    """Return one flag per rule and the number of rules fired for each event."""
    flags = (rule.fires().alias(rule.name) for rule in RULES)
    return scored.select("event_id", *flags, count_fired_rules().alias("flag_count"))


def explanations(scored: DataFrame) -> DataFrame:
    """Return a human-readable explanation for each event."""
    return scored.select(
        "event_id",
        *alias_columns(
            reason_count=count_fired_rules(), explanation=build_explanation()
        ),
    )


def severity_bands(scored: DataFrame) -> DataFrame:
    """Convert each score to a percentage and a low, medium or high severity band."""
    percent = F.least(
        F.lit(100), F.floor(F.col("anomaly_score") / FULL_SEVERITY_SCORE * 100)
    )
    band = F.when(percent > HIGH_ABOVE, "high").when(percent > MEDIUM_ABOVE, "medium")
    severity_cols = alias_columns(
        severity_pct=percent.cast("int"), severity=band.otherwise("low")
    )
    return scored.select("event_id", "anomaly_score", *severity_cols)


def compare_to_normal_bounds(
    scored: DataFrame, passthrough_cols: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Compare each feature with its normal upper bound, returning eight rows per event."""
    comparisons = explode_records(
        {
            "feature": name,
            "feature_label": label,
            "feature_value": F.col(name).cast("double"),
            "normal_bound": bound,
            "above_normal": null_as_false(F.col(name) > bound),
        }
        for name, (label, bound) in NORMAL_BOUNDS.items()
    )
    return scored.select(*passthrough_cols, comparisons)


def top_deviations(scored: DataFrame, limit: int = 3) -> DataFrame:
    """Return the features furthest above their bounds for each flagged event, without a shuffle."""
    deviations = []
    for position, (name, (_, bound)) in enumerate(NORMAL_BOUNDS.items()):
        value = F.col(name).cast("double")
        fields = alias_columns(
            excess=(value - bound) / bound if bound else value,
            precedence=F.lit(-position),
            feature=F.lit(name),
            feature_value=value,
            normal_bound=F.lit(bound),
        )
        deviations.append(F.when(value > bound, F.struct(*fields)))
    largest_deviations = F.slice(
        F.sort_array(F.array(*deviations), asc=False), 1, limit
    )
    return (
        scored.filter("predicted_anomaly")
        .select(
            "event_id", F.posexplode(largest_deviations).alias("position", "deviation")
        )
        .filter(F.isnotnull("deviation"))
        .select(
            "event_id",
            (F.col("position") + 1).alias("deviation_rank"),
            *(
                f"deviation.{name}"
                for name in ("feature", "feature_value", "normal_bound", "excess")
            ),
        )
    )


def compare_to_user_ranges(scored: DataFrame) -> DataFrame:
    """Compare each flagged event's features with the p5-p95 range of its user's unflagged events."""
    feature_values = scored.select(
        "event_id", "user_id", "predicted_anomaly", unpivot_features()
    )
    count = F.col(VALUE_COUNT)
    # Zero-based nearest-rank indices of the 5th and 95th percentiles.
    percentile_ranks = {
        "low": integer_divide(count - 1, 20),
        "high": integer_divide(19 * count - 1, 20),
    }
    group_cols = ["user_id", "feature"]
    unflagged = feature_values.filter(~F.col("predicted_anomaly"))
    ranges = get_order_statistics(
        unflagged,
        "feature_value",
        "event_id",
        percentile_ranks,
        group_cols,
        cell_bits=2,
    )
    flagged = feature_values.filter("predicted_anomaly")
    low, high = (
        F.when(count >= MIN_HISTORY_EVENTS, F.col(name)) for name in percentile_ranks
    )
    return lookup(flagged, materialize(ranges, "ranges"), group_cols, "left").select(
        "event_id",
        "feature",
        "user_id",
        "feature_value",
        null_as_zero(count).alias("normal_count"),
        low.alias("normal_low"),
        high.alias("normal_high"),
        null_as_false(~F.col("feature_value").between(low, high)).alias(
            "outside_range"
        ),
    )
