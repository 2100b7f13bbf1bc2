"""Approximate quantiles from mergeable KLL sketches, in one pass and without a sort."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The final task merges at most this many sketches, regardless of the number of input splits.
MERGE_GROUPS = 512

# A sketch of size k has a normalized rank error below 3/k with 99% confidence. Tripling that gives
# a margin of over seven standard deviations.
_SKETCH_SIZE_FACTOR = 9


def build_quantile_sketches(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Return one row with a KLL sketch per column, each with a rank error below `rank_error`.

    Each partition builds its own sketches, so the scan stays fully parallel. They are then merged
    in two stages. Compaction is randomized, so runs may differ within the error bound.
    """
    k = math.ceil(_SKETCH_SIZE_FACTOR / rank_error)
    partial_df = df.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("_group")
    ).agg(
        *(
            F.kll_sketch_agg_double(F.col(name).cast("double"), k).alias(name)
            for name in columns
        )
    )
    return partial_df.agg(
        *(F.kll_merge_agg_double(name, k).alias(name) for name in columns)
    )


def value_count(sketch: Column | str) -> Column:
    """Return the exact number of non-null values added to a sketch."""
    return F.coalesce(F.kll_sketch_get_n_double(sketch), F.lit(0))


def estimate(sketch: Column | str, probability: float) -> Column:
    """Return an input value approximating the `probability` quantile; null for an empty sketch."""
    return F.when(
        value_count(sketch) > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(probability)),
    )
