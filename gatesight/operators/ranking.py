"""Row numbering and top-N. `order_by` sorts ascending, nulls first, and must break all ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.operators.running import RunningAggregates, with_running_measures
from gatesight.parallel import limit_partitions

# Up to this rank, Spark pushes a ranking window's limit down to each task before the shuffle.
_MAX_PUSHDOWN_LIMIT = 1_000

# Number of tasks that merge one group's partial top-N results.
_MERGE_FAN_IN = 256

# Number of partial top-N rows that one task can stream through its heap in a few seconds.
_MAX_MERGE_ROWS = 5_000_000


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from `start`, per group or across the whole DataFrame."""
    counted_df = with_running_measures(
        df, by, order_by, RunningAggregates({rank_col: F.lit(1)})
    )
    return counted_df.withColumn(rank_col, F.col(rank_col) + start)


def top_n(
    df: DataFrame, rank_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows, ranked from 1, without a full sort.

    Each partition is reduced to its own top N. Partitions are coalesced only if there are so many
    that their partial results would overload the merge task.
    """
    top_df = (
        limit_partitions(df, _MAX_MERGE_ROWS // max(limit, 1))
        .orderBy(*order_by)
        .limit(limit)
    )
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Each input task emits only its local top N per group. These partial results are merged in two
    stages, so no single task receives one from every input task.
    """
    within_limit = F.col(rank_col) <= limit
    if limit >= _MAX_PUSHDOWN_LIMIT:
        ranked_df = with_rank(df, rank_col, order_by, by).filter(within_limit)
        return ranked_df.withColumn(rank_col, F.col(rank_col).cast("int"))
    df = df.withColumn("_salt", F.spark_partition_id() % _MERGE_FAN_IN)
    for partition_cols in ([*by, "_salt"], by):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(rank_col, rank).filter(within_limit)
    return df.drop("_salt")
