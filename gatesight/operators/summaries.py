"""Attach table-level aggregates to every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row, using a scalar subquery."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")
