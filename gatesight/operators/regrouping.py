"""Repartition a DataFrame for a partitioned write, bounding the number of rows per task.

Each write task sorts its rows by partition. Adaptive query execution sizes tasks by compressed
bytes, which is a poor estimate of the memory this sort needs. Instead, rows are counted per
partition, large partitions are split into equal chunks, and chunks are assigned to tasks by
cumulative row offset.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.operators.bisection import with_binary_search
from gatesight.operators.slicing import as_array
from gatesight.parallel import rows_per_task, get_sort_task_count


def repartition_for_write(
    df: DataFrame, partition_col: str, keys_df: DataFrame
) -> DataFrame:
    """Repartition `df` for a write partitioned by `partition_col`, which must not be null.

    `keys_df` has that column for the same rows but is cheaper to count; it only affects balancing.
    Partitions of up to `rows_per_task` rows are not split, and a task gets at most about twice that
    many. Larger partitions are split by input task, which preserves compressibility, so the Spark
    partitions of `df` should already be bounded in size.
    """
    spark = df.sparkSession
    sizes = (
        keys_df.groupBy(partition_col)
        .agg(F.count("*").alias("_size"))
        .toArrow()
        .sort_by(partition_col)
    )
    *offsets, row_count = accumulate(sizes["_size"].to_pylist(), initial=0)
    if not row_count:
        return df
    partitions = as_array(spark, sizes.append_column("_start", pa.array(offsets)))
    task_count = get_sort_task_count(spark, row_count)
    # Input that fits in one wave of tasks may be coalesced into too few partitions to salt by ID.
    salt = F.spark_partition_id() if task_count else F.xxhash64(*df.columns)
    task_count = task_count or spark.sparkContext.defaultParallelism

    def is_past_boundary(index: Column) -> Column:
        return F.get(partitions, index)[partition_col] <= F.col(partition_col)

    indexed_df = with_binary_search(df, "_passed", len(offsets), is_past_boundary)
    indexed_df = indexed_df.withColumn(
        "_partition", F.get(partitions, F.col("_passed") - 1)
    )
    offset = F.col("_partition._start")
    size = F.col("_partition._size")
    chunk_count = F.ceil(size / rows_per_task(spark))
    chunk_offset = offset + F.pmod(salt, chunk_count) * size / chunk_count
    task_id = (chunk_offset * task_count / row_count).cast("int").alias("_task")
    return (
        indexed_df.select(*df.columns, task_id)
        .repartitionById(task_count, "_task")
        .drop("_task")
    )
