"""Train an anomaly detector, choose its threshold and inspect how events are scored."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.functions.events import is_labelled_anomaly
from gatesight.functions.numbers import divide_or_zero
from gatesight.model.forest import Forest, ForestSettings
from gatesight.model.scoring import (
    NEUTRAL_SCORE,
    count_events_per_leaf,
    path_savings,
    path_length_to_score,
    with_scores,
)
from gatesight.model.store import Model
from gatesight.model.training import fit
from gatesight.operators import sketches
from gatesight.operators.quantiles import compute_quantiles
from gatesight.schema import FEATURES
from gatesight.sources import scratch

# The fraction of events expected to be anomalous, and therefore flagged.
CONTAMINATION = Fraction(1, 100)

# Feature contributions are compared at this precision so floating-point noise cannot break a tie.
_COMPARED_DECIMALS = 9


@scratch.scope()
def train(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction | float = CONTAMINATION,
    key: str = "event_id",
) -> Model:
    """Fit an isolation forest and set its threshold to the exact quantile of the training scores."""
    return train_and_score(features, settings, contamination, key, keep=[key])[0]


def train_and_score(
    features: DataFrame,
    settings: ForestSettings = ForestSettings(),
    contamination: Fraction | float = CONTAMINATION,
    key: str = "event_id",
    keep: Sequence[str] | None = None,
) -> tuple[Model, DataFrame]:
    """Return the results of `train` and `detect` on the same rows, using a single scoring pass.

    `keep` lists the input columns to retain, and defaults to all of them.
    """
    if not 0 <= contamination <= 1:
        raise ValueError("contamination is a share, from 0 to 1")
    forest = fit(features, settings, key)
    scores = with_scores(features, forest).select(
        *(keep or features.columns), "anomaly_score"
    )
    scores = scratch.materialize(scores, "scores")
    probabilities = {"cutoff": 1 - Fraction(str(contamination))}
    quantiles = compute_quantiles(scores, "anomaly_score", key, probabilities).first()
    model = Model(
        forest,
        quantiles.cutoff if quantiles.value_count else NEUTRAL_SCORE,
        settings.seed,
    )
    return model, scores.withColumn(
        "predicted_anomaly", F.col("anomaly_score") > model.cutoff
    )


def detect(features: DataFrame, model: Model) -> DataFrame:
    """Add `anomaly_score` and `predicted_anomaly`. Supports streaming."""
    return with_scores(features, model.forest, model.cutoff).drop("mean_path_length")


def compute_feature_contributions(features: DataFrame, forest: Forest) -> DataFrame:
    """Return each event's score, per-feature contributions and top contributing feature.

    This also explains alerts on which no rule fires. See `Forest.savings` for the metric.
    """
    path_stats = F.col("walk")
    rounded = F.array(
        *(F.round(path_stats[name], _COMPARED_DECIMALS) for name in FEATURES)
    )
    top_position = F.array_position("rounded", F.array_max("rounded")).cast("int")
    contributions = features.withColumn("walk", path_savings(forest)).withColumn(
        "rounded", rounded
    )
    return contributions.select(
        "event_id",
        path_length_to_score(path_stats["path_length"], forest).alias("anomaly_score"),
        F.element_at(F.lit(list(FEATURES)), top_position).alias("top_feature"),
        *(path_stats[name].alias(f"{name}_saving") for name in FEATURES),
    )


def compute_leaf_distribution(features: DataFrame, forest: Forest) -> DataFrame:
    """Compare each leaf's share of the given events with its share of the training rows."""
    leaves = features.sparkSession.createDataFrame(forest.leaf_table())
    leaf_counts = leaves.join(
        count_events_per_leaf(features, forest), ["tree_no", "node_no"], "left"
    )
    event_share = divide_or_zero("event_count", F.lit(features.count()))
    training_share = F.col("sample_count") / forest.sample_size
    return leaf_counts.fillna(0, "event_count").withColumn(
        "load_ratio", event_share / training_share
    )


def evaluate_thresholds(
    scored: DataFrame, per_milles: tuple[int, ...] = (10, 15, 20)
) -> DataFrame:
    """Compute the exact threshold, precision and recall for each contamination rate (per mille)."""
    probabilities = {f"cutoff_{n}": 1 - Fraction(n, 1000) for n in per_milles}
    thresholds = compute_quantiles(
        scored, "anomaly_score", "event_id", probabilities
    ).first()

    def build_metrics(per_mille: int) -> dict:
        threshold = F.lit(thresholds[f"cutoff_{per_mille}"]).cast("double")
        is_flagged = F.col("anomaly_score") > threshold
        flagged_count = F.count_if(is_flagged)
        true_positives = F.count_if(is_flagged & is_labelled_anomaly())
        return {
            "per_mille": per_mille,
            "threshold": threshold,
            "flagged_count": flagged_count,
            "caught_count": true_positives,
            "precision_rate": divide_or_zero(true_positives, flagged_count),
            "recall_rate": divide_or_zero(
                true_positives, F.count_if(is_labelled_anomaly())
            ),
        }

    return scored.agg(explode_records(map(build_metrics, per_milles)))


def estimate_threshold(
    scored: DataFrame,
    contamination: Fraction = CONTAMINATION,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the threshold from a fixed-size sketch, with an exact count of scores above it."""
    score_sketch = sketches.build_quantile_sketches(
        scored, ["anomaly_score"], rank_error
    )
    estimate = sketches.estimate("anomaly_score", float(1 - contamination))
    threshold = F.lit(score_sketch.select(estimate).first()[0]).cast("double")
    flagged_count = F.count_if(F.col("anomaly_score") > threshold)
    return scored.agg(
        *alias_columns(
            event_count=F.count("*"), threshold=threshold, flagged_count=flagged_count
        )
    )
