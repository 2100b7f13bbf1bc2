"""Exact order statistics and quantiles using histogram-based selection.

Spark's `percentile` collects all of a group's distinct values in one task. Here, a first scan
counts the values per narrow bucket (the `cell` column) to find the buckets containing the requested
positions. A second scan fetches only those buckets, so the rest is never sorted.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.numbers import null_as_zero, integer_divide
from gatesight.operators.lookup import lookup
from gatesight.operators.running import RunningAggregates, with_running_measures
from gatesight.operators.slicing import preceding_frame
from gatesight.sources.scratch import materialize

VALUE_COUNT = "value_count"

# Larger magnitudes are clamped to the outermost buckets, since scaling them would overflow.
_MAX_BUCKET_VALUE = 1e280


def get_order_statistics(
    df: DataFrame,
    value_col: str,
    key: str,
    positions: Mapping[str, Column],
    by: Sequence[str] = (),
    cell_bits: int = 9,
) -> DataFrame:
    """Return each group's `value_count` and its sorted non-null values at the named positions.

    Positions are zero-based expressions over `value_count`. `key` must be unique within a group,
    and the `by` columns must not be null. Values share a bucket if they match to `cell_bits`
    significant bits; use fewer bits when there are many small groups.
    """
    values_df = df.filter(F.isnotnull(value_col)).select(
        *by, value_col, key, _bucket_value(value_col, cell_bits)
    )
    bucket_keys, count = [*by, "cell"], F.col("count")

    window = Window.partitionBy(*by)
    bucket_start = null_as_zero(
        F.sum(count).over(preceding_frame(window.orderBy("cell")))
    )
    offsets_df = (
        values_df.groupBy(*bucket_keys)
        .count()
        .withColumns({VALUE_COUNT: F.sum(count).over(window), "start": bucket_start})
        .withColumns(
            {name: position - F.col("start") for name, position in positions.items()}
        )
    )
    is_target = reduce(or_, (F.col(name).between(0, count - 1) for name in positions))
    targets_df = materialize(
        offsets_df.filter(is_target).drop("count", "start"), "wanted-cells"
    )

    counts_df = (
        lookup(values_df, targets_df, bucket_keys, spread_by=key)
        .groupBy(*targets_df.columns, value_col)
        .count()
    )
    ranked_df = with_running_measures(
        materialize(counts_df, "cell-values"),
        bucket_keys,
        [value_col],
        RunningAggregates({"below": count}),
    )

    def get_value_at(name: str) -> Column:
        contains_position = (F.col(name) - F.col("below")).between(0, count - 1)
        return F.max(F.when(contains_position, F.col(value_col))).alias(name)

    value_count = null_as_zero(F.max(VALUE_COUNT)).alias(VALUE_COUNT)
    return ranked_df.groupBy(*by).agg(value_count, *map(get_value_at, positions))


def compute_quantiles(
    df: DataFrame,
    value_col: str,
    key: str,
    probabilities: Mapping[str, Fraction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `value_count` and quantiles per group, interpolated at probability * (count - 1)."""
    last_index = F.col(VALUE_COUNT) - 1
    positions, quantiles = {}, []
    for name, probability in probabilities.items():
        scaled = last_index.cast("decimal(19,0)") * probability.numerator
        index = integer_divide(scaled, probability.denominator)
        positions[f"{name}_below"] = index
        positions[f"{name}_above"] = F.least(index + 1, last_index)
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        weight = (scaled % probability.denominator).cast(
            "double"
        ) / probability.denominator
        quantiles.append((lower + (upper - lower) * weight).alias(name))
    return get_order_statistics(df, value_col, key, positions, by).select(
        *by, VALUE_COUNT, *quantiles
    )


def _bucket_value(value_col: str, bits: int) -> Column:
    """Round the value to `bits` significant bits with Veltkamp splitting, which preserves order."""
    clamped = F.greatest(
        F.lit(-_MAX_BUCKET_VALUE), F.least(F.lit(_MAX_BUCKET_VALUE), F.col(value_col))
    )
    scaled = clamped * (2.0 ** (53 - bits) + 1)
    return (scaled - (scaled - clamped)).alias("cell")
