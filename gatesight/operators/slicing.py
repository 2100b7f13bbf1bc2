"""Split skewed groups into contiguous slices that separate tasks can process.

A window sends a whole group to one task, which stalls a job when a service account holds a third of
the events or when the group is the entire table. This module samples rows to estimate range
boundaries within each skewed group, then assigns each row to a slice by binary search. Other groups
are not split. The boundaries only affect load balancing, not results, and they are computed up
front so that a retried task sees the same ones.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gatesight.operators.bisection import with_binary_search
from gatesight.parallel import rows_per_task, get_sort_task_count, task_count

SLICE = "_slice"

# Below this group size, a single task is faster than the extra stages needed for slicing.
MIN_ROWS_TO_SPLIT_SETTING = "spark.gatesight.minRowsToCut"
DEFAULT_MIN_ROWS_TO_SPLIT = 32_000

# Slices are hash-partitioned; having many per task evens out the collisions.
SLICES_PER_TASK = 16

# A group counts as skewed once it fills this many slices, a quarter of one task's share.
MIN_SLICES_TO_SPLIT = 4

# Limits on the sample sorted in a single task and on the boundaries sent to every task.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 24
MAX_CUT_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that split the `by` groups along `order` (ascending, nulls first).

    `cuts` is the sorted array of the `cut_count` boundaries. `in_cut_group` is a predicate that
    matches at least the rows of every split group, and can be pushed down to a scan. `tasks` is the
    number of tasks across which a large table's slices are distributed.
    """

    by: Sequence[str]
    order: Sequence[str]
    tasks: int | None = None
    cuts: Column | None = None
    cut_count: int = 0
    in_cut_group: Column | None = None

    @classmethod
    def plan(cls, df: DataFrame, by: Sequence[str], order: Sequence[str]) -> "Slicing":
        """Compute the boundaries, using one count and one scan of the `by` and `order` columns.

        Rows that tie in `order` are never separated, so it should end in a unique column.
        """
        spark = df.sparkSession
        min_rows = int(
            spark.conf.get(MIN_ROWS_TO_SPLIT_SETTING, str(DEFAULT_MIN_ROWS_TO_SPLIT))
        )
        min_rows = min(min_rows, rows_per_task(spark))
        row_count = df.count()
        if row_count < min_rows:
            return cls(by, order)
        tasks = get_sort_task_count(spark, row_count)
        slice_count = min(
            max(tasks or 0, task_count(spark)) * SLICES_PER_TASK, MAX_SLICES
        )
        rows_per_slice = max(row_count // slice_count, min_rows // SLICES_PER_TASK, 1)
        candidates = _estimate_range_boundaries(df.select(*by, *order), rows_per_slice)

        group_keys = [tuple(row.values()) for row in candidates.select(by).to_pylist()]
        min_slices = max(MIN_SLICES_TO_SPLIT, min_rows / rows_per_slice)
        skewed_keys = {
            key for key, count in Counter(group_keys).items() if count >= min_slices
        }
        if not skewed_keys:
            return cls(by, order, tasks)
        boundaries = candidates.filter([key in skewed_keys for key in group_keys])
        predicates = (
            _isin_null_safe(name, set(values))
            for name, values in zip(by, zip(*skewed_keys))
        )
        skew_filter = reduce(and_, predicates, F.lit(True))
        return cls(
            by,
            order,
            tasks,
            as_array(spark, boundaries),
            boundaries.num_rows,
            skew_filter,
        )

    def assign(
        self, df: DataFrame, sort_keys: Sequence[Column] | None = None
    ) -> DataFrame:
        """Add the `SLICE` column, which is non-decreasing in each group's sort order.

        Pass `sort_keys` to look up the slice of those values instead of the `order` columns.
        """
        sort_keys = sort_keys or [F.col(name) for name in self.order]
        search_key = F.struct(
            *self.by, *(col.alias(name) for col, name in zip(sort_keys, self.order))
        )

        def is_at_or_after_boundary(index: Column) -> Column:
            return F.get(self.cuts, index) <= F.col("_point")

        keyed_df = df.withColumn("_point", search_key)
        return with_binary_search(
            keyed_df, SLICE, self.cut_count, is_at_or_after_boundary
        ).drop("_point")

    def share_out(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by group and assigned `SLICE`, so that each slice is in one partition."""
        if self.tasks is None:
            return sliced_df.repartition(*self.by, SLICE)
        return sliced_df.repartition(self.tasks, *self.by, SLICE)

    def within_slice(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by group, slice and `extra_keys`."""
        return Window.partitionBy(*self.by, SLICE, *extra_keys).orderBy(*self.order)

    def along_clock(self) -> WindowSpec:
        """Return a per-slice window sorted by the first `order` column, as range frames require."""
        return self.within_slice().orderBy(self.order[0])

    def across_slices(self, *extra_keys: str) -> WindowSpec:
        """Return a per-group window ordered by slice; only for summaries with few rows per slice."""
        return Window.partitionBy(*self.by, *extra_keys).orderBy(SLICE)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _estimate_range_boundaries(df: DataFrame, rows_per_slice: int) -> pa.Table:
    """Estimate boundaries about `rows_per_slice` apart in sort order, using a sorted sample.

    Sorting the sample can spill. The spacing grows if the boundaries would exceed `MAX_CUT_BYTES`.
    """
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    position = F.col("_position")
    window = Window.orderBy(*df.columns)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_bytes = F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).over(
        full_frame
    )
    return (
        df.sample(stride / rows_per_slice, seed=0)
        .withColumn("_position", F.row_number().over(window) - 1)
        .filter(position % stride == 0)
        .withColumn("_thinning", F.ceil(total_bytes / MAX_CUT_BYTES))
        .filter(position % (stride * F.col("_thinning")) == 0)
        .select(*df.columns)
        .toArrow()
    )


def as_array(spark: SparkSession, table: pa.Table) -> Column:
    """Return the table as a constant array. Unlike a literal, a subquery keeps plan text short."""
    array = pa.ListArray.from_arrays(
        [0, table.num_rows], table.to_struct_array().combine_chunks()
    )
    return spark.createDataFrame(pa.table({"cuts": array})).scalar()


def _isin_null_safe(name: str, values: set) -> Column:
    predicate = F.col(name).isin(sorted(values - {None}))
    return predicate | F.col(name).isNull() if None in values else predicate
