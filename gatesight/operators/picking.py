"""Sample a value from a pool for each row, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.draws import uniform_to_index
from gatesight.operators.ranking import with_rank
from gatesight.operators.summaries import with_summary
from gatesight.sources.scratch import materialize


def with_sampled_value(
    df: DataFrame,
    pool_df: DataFrame,
    value_col: str,
    draw: Column,
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `value_col` from a random pool row in the same group, or null if there is none.

    Pool rows are indexed by their unique `key`, and the uniform `draw` selects the index to join.
    """
    pool_df = materialize(pool_df.select(*dict.fromkeys([*by, key, value_col])), "pool")
    indexed_df = with_rank(pool_df, "member_no", [key], by, start=0).select(
        *by, "member_no", value_col
    )
    sizes_df = pool_df.groupBy(*by).agg(F.count("*").alias("pool_size"))
    joined_df = (
        df.join(sizes_df, list(by), "left") if by else with_summary(df, sizes_df)
    )
    sampled_df = joined_df.withColumn(
        "member_no", uniform_to_index(draw, F.col("pool_size"))
    )
    return sampled_df.join(indexed_df, [*by, "member_no"], "left").select(
        *df.columns, value_col
    )
