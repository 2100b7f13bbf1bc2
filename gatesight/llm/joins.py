"""Join results back to a corpus that may be skewed by duplicate texts or rows."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.operators.lookup import lookup


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name to avoid collisions with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Run a `lookup` salted by input partition ID, since duplicate rows are otherwise identical."""
    salt_col = temp_column_name("origin")
    salted_df = df.withColumn(salt_col, F.spark_partition_id())
    return lookup(salted_df, lookup_df, [join_key], how, salt_col).drop(salt_col)
