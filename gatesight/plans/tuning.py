"""Compare isolation forest variants by how well they rank the labelled anomalies.

All variants are trained on one shared sample of bags and scored in a single pass over the table.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.functions.events import is_labelled_anomaly, score_desc_sort_keys
from gatesight.model.forest import ForestSettings
from gatesight.model.scoring import mean_path_lengths, path_length_to_score
from gatesight.model.training import fit_many
from gatesight.operators.multisets import union_all
from gatesight.operators.ranking import top_n
from gatesight.operators.summaries import with_summary
from gatesight.plans.evaluation import MAX_TOP_K, roc_auc
from gatesight.sources.scratch import materialize

_METRIC_COLUMNS = ("event_count", "labelled_count", "roc_auc", "caught_top_200")


def compare_forest_sizes(
    features: DataFrame,
    tree_counts: Sequence[int] = (50, 100, 200),
    sample_sizes: Sequence[int] = (128, 256, 512),
) -> DataFrame:
    """Run a grid search over tree count and sample size, returning one row per combination.

    `is_best` marks the highest ROC AUC. Ties are broken by fewest trees, then smallest sample.
    """
    variants = [
        ForestSettings(trees, sample)
        for trees in tree_counts
        for sample in sample_sizes
    ]
    metrics = compare_variants(features, variants).select(
        _lookup_by_variant([variant.tree_count for variant in variants]).alias(
            "tree_count"
        ),
        _lookup_by_variant([variant.sample_size for variant in variants]).alias(
            "sample_size"
        ),
        *_METRIC_COLUMNS,
    )
    rank_window = Window.orderBy(
        F.desc_nulls_last("roc_auc"), "tree_count", "sample_size"
    )
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)


def ablate_features(
    features: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Measure the drop in ROC AUC when the forest is refitted without each feature in turn."""
    omitted_features = ["nothing", *settings.features]
    variants = [
        replace(
            settings,
            features=tuple(name for name in settings.features if name != omitted),
        )
        for omitted in omitted_features
    ]
    baseline_auc = F.first("roc_auc").over(Window.orderBy("variant"))
    return compare_variants(features, variants).select(
        _lookup_by_variant(omitted_features).alias("left_out"),
        *_METRIC_COLUMNS,
        (baseline_auc - F.col("roc_auc")).alias("auc_loss"),
    )


def compare_variants(
    features: DataFrame, variants: Sequence[ForestSettings]
) -> DataFrame:
    """Return the ROC AUC and top-200 true positive count for each `variant`, numbered from 0."""
    forests = fit_many(features, variants)
    with_path_lengths = features.withColumn("paths", mean_path_lengths(forests))
    scores = {
        f"score_{n}": path_length_to_score(F.col("paths")[n], forest)
        for n, forest in enumerate(forests)
    }
    scored = materialize(
        with_path_lengths.select("event_id", "is_anomaly", *alias_columns(**scores)),
        "variant-scores",
    )

    def count_top_k_hits(variant: int, score_col: str) -> DataFrame:
        top_events = top_n(
            scored, "rank", score_desc_sort_keys(score=F.col(score_col)), MAX_TOP_K
        )
        return top_events.agg(
            *alias_columns(
                variant=F.lit(variant), caught_top_200=F.count_if(is_labelled_anomaly())
            )
        )

    hits = union_all(
        count_top_k_hits(variant, score_col) for variant, score_col in enumerate(scores)
    )
    exploded_scores = F.posexplode(F.array(*scores)).alias("variant", "anomaly_score")
    unpivoted = scored.select("event_id", "is_anomaly", exploded_scores)
    counts = scored.agg(
        *alias_columns(
            event_count=F.count("*"), labelled_count=F.count_if(is_labelled_anomaly())
        )
    )
    metrics = hits.join(roc_auc(unpivoted, ["variant"]), "variant", "left")
    return with_summary(metrics, counts).select("variant", *_METRIC_COLUMNS)


def _lookup_by_variant(values: list) -> Column:
    return F.lit(values)[F.col("variant")]
