"""Binary search as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import eval_once


def with_binary_search(
    df: DataFrame,
    output_col: str,
    size: int,
    is_past_boundary: Callable[[Column], Column],
) -> DataFrame:
    """Add each row's insertion index among `size` sorted boundaries, in log2(size) unrolled steps.

    `is_past_boundary` tests whether a row is past the boundary at a given zero-based index.
    """
    position = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for stride in (2**bit for bit in reversed(range(size.bit_length()))):
        index = position + (stride - 1)
        increment = F.when((index < size) & is_past_boundary(index), stride).otherwise(
            0
        )
        df = df.withColumn(output_col, position + increment)
    return df.withColumn(output_col, eval_once(position))
