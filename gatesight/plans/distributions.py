"""Distribution statistics for the features and labels of a feature table."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.functions.events import unpivot_features, model_inputs
from gatesight.functions.numbers import divide_or_zero, round_half_up
from gatesight.operators import sketches
from gatesight.operators.multisets import union_all
from gatesight.operators.quantiles import compute_quantiles
from gatesight.operators.ranking import with_rank
from gatesight.operators.running import RunningAggregates, with_running_measures
from gatesight.operators.summaries import with_summary
from gatesight.schema import FEATURES
from gatesight.sources.scratch import materialize

QUARTILES = {"q25": Fraction(1, 4), "q50": Fraction(1, 2), "q75": Fraction(3, 4)}


def feature_summary(features: DataFrame, key: str = "event_id") -> DataFrame:
    """Compute each feature's count, mean, stddev, min, max and exact quartiles to three decimals."""
    stats = _aggregate_per_feature(
        features,
        value_count=F.count,
        mean_value=F.avg,
        std_value=F.stddev_samp,
        min_value=F.min,
        max_value=F.max,
    )
    # Comparing feature indices is cheaper than comparing feature names.
    values = features.select(
        key, F.posexplode(F.array(*FEATURES)).alias("feature_no", "value")
    )
    quartiles = compute_quantiles(
        values, "value", key, QUARTILES, by=["feature_no"]
    ).select(F.lit(list(FEATURES))[F.col("feature_no")].alias("feature"), *QUARTILES)
    stat_columns = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
    rounded = (round_half_up(F.col(name), 3).alias(name) for name in stat_columns)
    return stats.join(quartiles, "feature", "left").select(
        "feature", "value_count", *rounded
    )


def estimate_percentiles(
    features: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each feature's percentiles from fixed-size sketches, in one pass without a sort."""
    per_feature = explode_records(
        {"feature": F.lit(name), "sketch": F.col(name)} for name in FEATURES
    )
    feature_sketches = sketches.build_quantile_sketches(
        features, list(FEATURES), rank_error
    ).select(per_feature)
    count = sketches.value_count("sketch")
    estimates = explode_records(
        {
            "pct": pct,
            "value_count": count,
            "estimate": sketches.estimate("sketch", pct / 100),
        }
        for pct in percentiles
    )
    return feature_sketches.select("feature", estimates)


def label_breakdown(features: DataFrame) -> DataFrame:
    """Count events per anomaly type and rank the types by descending count."""
    counts = (
        features.groupBy("anomaly_type").agg(F.count("*").alias("event_count")).dropna()
    )
    sort_keys = [F.negative("event_count"), "anomaly_type"]
    ranked = with_rank(materialize(counts, "label-counts"), "size_rank", sort_keys)
    return ranked.withColumn("size_rank", F.col("size_rank").cast("int"))


def standardize_features(features: DataFrame, *keep: str) -> DataFrame:
    """Fill nulls with 0, then scale to zero mean and unit variance. Constant features become 0."""
    filled = features.select("event_id", *keep, *model_inputs())
    aggregates = []
    for name in FEATURES:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        aggregates += [
            F.avg(name).alias(f"{name}_mean"),
            stddev.alias(f"{name}_spread"),
        ]
    scaled = (
        divide_or_zero(F.col(n) - F.col(f"{n}_mean"), f"{n}_spread").alias(n)
        for n in FEATURES
    )
    return with_summary(filled, filled.agg(*aggregates)).select(
        "event_id", *keep, *scaled
    )


def compute_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two periods by each feature's means and exact Kolmogorov-Smirnov distance."""
    old_df, new_df = old_df.select(*model_inputs()), new_df.select(*model_inputs())
    totals = _aggregate_per_feature(old_df, old_count=F.count, old_mean=F.avg).join(
        _aggregate_per_feature(new_df, new_count=F.count, new_mean=F.avg), "feature"
    )
    totals = materialize(totals, "drift-totals")

    values = union_all(
        df.select(unpivot_features(), F.lit(is_old).alias("is_old"))
        for df, is_old in ((old_df, True), (new_df, False))
    )
    value_counts = values.groupBy("feature", "feature_value").agg(
        *alias_columns(
            old_here=F.count_if("is_old"), new_here=F.count_if(~F.col("is_old"))
        )
    )
    prefix_sums = RunningAggregates(
        {"old_below": F.col("old_here"), "new_below": F.col("new_here")}
    )
    running_counts = with_running_measures(
        materialize(value_counts, "drift-steps"),
        ["feature"],
        ["feature_value"],
        prefix_sums,
    )
    old_cdf, new_cdf = (
        F.try_divide(
            F.col(f"{period}_below") + F.col(f"{period}_here"), f"{period}_count"
        )
        for period in ("old", "new")
    )
    # Broadcast the totals, which have only eight rows, one per feature.
    distances = (
        running_counts.join(F.broadcast(totals), "feature")
        .groupBy("feature")
        .agg(F.max(F.abs(old_cdf - new_cdf)).alias("ks_distance"))
    )
    return totals.join(distances, "feature", "left").select(
        "feature", "old_count", "new_count", "old_mean", "new_mean", "ks_distance"
    )


def _aggregate_per_feature(features: DataFrame, **aggregates) -> DataFrame:
    """Compute the named aggregates of each feature in a single pass. Always returns eight rows."""
    records = (
        F.struct(
            F.lit(feature).alias("feature"),
            *(
                agg_func(F.col(feature).cast("double")).alias(name)
                for name, agg_func in aggregates.items()
            ),
        )
        for feature in FEATURES
    )
    return features.agg(F.array(*records).alias("records")).select(F.inline("records"))
