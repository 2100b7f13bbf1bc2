"""Bounded, deterministic sampling for model training."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.sources.scratch import materialize

MAX_CLASSES = 1_000

_HASH_RANGE = 2**53
_OVERSAMPLE_ROWS = 100


def sample_per_class(
    df: DataFrame, label_col: str, rows_per_class: int
) -> tuple[DataFrame, dict]:
    """Return a materialized stratified sample and the sampling fraction of each class.

    Each class contributes up to about `rows_per_class` distinct rows. Rows are sampled by content
    hash, so reruns and task retries select the same rows. Smaller classes are kept in full, and
    rows with a null label are dropped. A class that yields too few rows because it consists mostly
    of duplicates is resampled with a larger fraction.
    """
    labelled_df = df.filter(F.isnotnull(label_col))
    class_sizes = (
        labelled_df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has over {MAX_CLASSES} values, so it cannot be a class label"
        )
    normalized_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sample_df, fractions, num_cores = (
        labelled_df,
        {},
        df.sparkSession.sparkContext.defaultParallelism,
    )
    pending_fractions = {
        label: min(1.0, rows_per_class / size) for label, size in class_sizes
    }
    while pending_fractions:
        fractions |= pending_fractions
        fraction_map = F.create_map(
            *(F.lit(part) for entry in fractions.items() for part in entry)
        )
        selected_df = labelled_df.filter(
            normalized_hash < fraction_map[F.col(label_col)]
        ).distinct()
        sample_df = materialize(selected_df.coalesce(num_cores), "sample")
        sample_counts = Counter(dict(sample_df.groupBy(label_col).count().collect()))
        pending_fractions = {
            label: min(
                1.0,
                fraction
                * max(2, rows_per_class / (sample_counts[label] + _OVERSAMPLE_ROWS)),
            )
            for label, fraction in fractions.items()
            if fraction < 1 and sample_counts[label] < rows_per_class / 2
        }
    return sample_df, fractions


def sample_at_most(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows, sampled by content hash."""
    single_class_df = df.withColumn("_all", F.lit(True))
    sample_df, _ = sample_per_class(
        single_class_df, "_all", max_rows + _OVERSAMPLE_ROWS
    )
    return (
        sample_df.drop("_all").orderBy(F.hash(*df.columns), *df.columns).limit(max_rows)
    )
