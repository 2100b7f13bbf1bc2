"""Multiset operations on DataFrames, which preserve duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def except_all(
    df: DataFrame, other_df: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Return the multiset difference: each row of `other_df` removes one matching row from `df`.

    Equivalent to `exceptAll`, but a row's duplicates are generated across many tasks instead of
    in a single task's memory.
    """
    columns = df.columns
    signed_df = df.withColumn("_copies", F.lit(1)).unionByName(
        other_df.select(*columns, F.lit(-1).alias("_copies"))
    )
    surplus_df = (
        signed_df.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    remaining_counts = F.sequence("_copies", F.lit(1), F.lit(-copies_per_task))
    batches_df = surplus_df.select(*columns, F.explode(remaining_counts).alias("_left"))
    batch_size = F.least("_left", F.lit(copies_per_task)).cast("int")
    copies = F.explode(F.array_repeat(F.lit(True), batch_size))
    return (
        batches_df.repartition(*columns, "_left")
        .withColumn("_copy", copies)
        .select(*columns)
    )
