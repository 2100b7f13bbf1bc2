"""Exact running aggregates over the preceding rows of a group, regardless of group size.

`with_running_measures` is equivalent to a window over each group and shuffles the data once.
Skewed groups are split into slices (see `slicing`). For those groups only, small aggregations
compute the totals of the slices preceding each slice. These *carry-in rows* are shuffled with the
data and sort first, so a regular window over the slice yields the running totals of the whole
group. Nothing is joined, broadcast or collected per group.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.functions.numbers import null_as_zero
from gatesight.operators.multisets import union_all
from gatesight.operators.slicing import SLICE, Slicing, preceding_frame
from gatesight.sources.scratch import materialize

_IS_DATA = "_is_data"
_CARRY_IN = "_opening"

Values = Mapping[str, Column]


class WindowPass(Enum):
    """Window passes over a slice, in order. Windows in a pass share an operator where possible."""

    BY_VALUE = (
        auto()
    )  # partitioned by an extra column; each such window needs its own sort
    BY_ROW = auto()  # row frames over the whole slice
    BY_CLOCK = auto()  # range frames on the first order column, reusing the same sort


@dataclass(frozen=True)
class SliceLayout:
    """Layout of the shuffled rows: their slicing and the names of the carry-in fields."""

    slicing: Slicing
    brought_forward: Sequence[str] = ()

    def entry(self, name: str, value: Column) -> Column:
        """Return `value` for data rows and the field `name`, if present, for carry-in rows."""
        data_value = F.when(F.col(_IS_DATA), value)
        return (
            data_value.otherwise(F.col(_CARRY_IN)[name])
            if name in self.brought_forward
            else data_value
        )


class Measure(Protocol):
    """A measure for `with_running_measures`. Its `openings` scan their input `scans` times."""

    scans: ClassVar[int]

    def inputs(self, slicing: Slicing) -> Values:
        """Return the columns that `openings` needs besides the group and slice keys."""

    def openings(self, skewed_df: DataFrame, slicing: Slicing) -> list[DataFrame]:
        """Return carry-in rows summarizing the slices before each slice of a skewed group."""

    def passes(self, layout: SliceLayout) -> Mapping[WindowPass, Values]:
        """Return the columns to add in each pass. Names with a leading underscore are temporary."""


def with_running_measures(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    *measures: Measure,
) -> DataFrame:
    """Add the measures to each row, computed over the preceding rows in its group.

    `order_by` sorts ascending with nulls first. It must be unique within a group and never be all
    null. An empty `by` treats the DataFrame as one group. The input is scanned to plan the slices
    and at most twice more, so materialize it first if it is expensive.
    """
    original_cols = df.columns
    order_cols = [
        key if isinstance(key, str) else f"_order_{n}" for n, key in enumerate(order_by)
    ]
    df = df.withColumns(
        {n: key for n, key in zip(order_cols, order_by) if not isinstance(key, str)}
    )
    slicing = Slicing.plan(df, by, order_cols)
    sliced_df = slicing.assign(df)

    combined_df, layout = sliced_df.withColumn(_IS_DATA, F.lit(True)), SliceLayout(
        slicing
    )
    if slicing.cut_count:
        inputs = {
            name: value for m in measures for name, value in m.inputs(slicing).items()
        }
        skewed_df = sliced_df.filter(slicing.in_cut_group).select(
            *by, SLICE, *alias_columns(**inputs)
        )
        if sum(m.scans for m in measures) > 1:
            skewed_df = materialize(skewed_df, "cut-rows")
        carry_in_df = union_all(
            part for m in measures for part in m.openings(skewed_df, slicing)
        )
        key_cols = [name for name in carry_in_df.columns if name in sliced_df.columns]
        carry_in_cols = [name for name in carry_in_df.columns if name not in key_cols]
        # Pack the carry-in values into one struct so they add only a single null to each data row.
        packed_df = carry_in_df.select(
            *key_cols,
            F.lit(False).alias(_IS_DATA),
            F.struct(*carry_in_cols).alias(_CARRY_IN),
        )
        combined_df, layout = union_all([combined_df, packed_df]), SliceLayout(
            slicing, carry_in_cols
        )

    combined_df = slicing.share_out(combined_df)
    plans = [measure.passes(layout) for measure in measures]
    for step in WindowPass:
        columns = {
            name: value for plan in plans for name, value in plan.get(step, {}).items()
        }
        combined_df = combined_df.withColumns(columns)
    output_cols = [
        name
        for name in combined_df.columns
        if name in original_cols or not name.startswith("_")
    ]
    return combined_df.filter(F.col(_IS_DATA)).select(*output_cols)


@dataclass(frozen=True)
class RunningAggregates:
    """Sums (0 if empty), minima and maxima over the preceding rows with the same `per` values.

    Each mapping is from an output column name to the expression to aggregate.
    """

    sums: Values = field(default_factory=dict)
    least: Values = field(default_factory=dict)
    greatest: Values = field(default_factory=dict)
    per: Sequence[str] = ()
    scans: ClassVar[int] = 1

    def inputs(self, slicing: Slicing) -> Values:
        return _columns_by_name(*self.per) | {
            name: value for name, _, value in self._folds()
        }

    def openings(self, skewed_df: DataFrame, slicing: Slicing) -> list[DataFrame]:
        key_cols = [*slicing.by, *self.per, SLICE]
        window = slicing.across_slices(*self.per)
        per_slice_df = skewed_df.groupBy(*key_cols).agg(
            *(agg_fn(name).alias(name) for name, agg_fn, _ in self._folds())
        )
        carry_in_df = per_slice_df.select(
            *key_cols,
            (F.row_number().over(window) > 1).alias("_follows"),
            *(
                agg_fn(name).over(preceding_frame(window)).alias(name)
                for name, agg_fn, _ in self._folds()
            ),
        )
        return [carry_in_df.filter("_follows").drop("_follows")]

    def passes(self, layout: SliceLayout) -> Mapping[WindowPass, Values]:
        window = preceding_frame(layout.slicing.within_slice(*self.per))
        results = {
            name: agg_fn(layout.entry(name, value)).over(window)
            for name, agg_fn, value in self._folds()
        }
        zero_filled_sums = {name: null_as_zero(results[name]) for name in self.sums}
        return {
            WindowPass.BY_VALUE if self.per else WindowPass.BY_ROW: results
            | zero_filled_sums
        }

    def _folds(self) -> Iterator[tuple[str, Callable[[Column | str], Column], Column]]:
        for values, agg_fn in (
            (self.sums, F.sum),
            (self.least, F.min),
            (self.greatest, F.max),
        ):
            for name, value in values.items():
                yield name, agg_fn, value


@dataclass(frozen=True)
class TrailingSums:
    """Rolling sums over the preceding rows within `span` on the time column (first order column).

    A sliding frame would re-aggregate its contents for every row. Subtracting the expired sum from
    the running sum instead uses two expanding frames, which take linear time at any row density.
    """

    span: int
    sums: Values
    scans: ClassVar[int] = 2

    def inputs(self, slicing: Slicing) -> Values:
        return _columns_by_name(*slicing.order) | self.sums

    def openings(self, skewed_df: DataFrame, slicing: Slicing) -> list[DataFrame]:
        time_col, *tiebreakers = slicing.order
        totals_df = skewed_df.groupBy(
            *slicing.by, F.col(SLICE).alias("_home"), time_col
        ).agg(*(F.sum(name).alias(name) for name in self.sums))
        null_tiebreakers = [
            F.lit(None).cast(skewed_df.schema[name].dataType) for name in tiebreakers
        ]
        expiry_df = slicing.assign(
            totals_df, [F.col(time_col) + (self.span + 1), *null_tiebreakers]
        )

        cross_slice_expiry_df = expiry_df.filter(F.col(SLICE) > F.col("_home")).select(
            *slicing.by,
            SLICE,
            time_col,
            *(F.col(n).alias(self._expired(n)) for n in self.sums),
        )
        addition = F.struct(F.col("_home").alias(SLICE), *self.sums)
        retraction = F.struct(
            SLICE, *(F.negative(name).alias(name) for name in self.sums)
        )
        deltas_df = expiry_df.select(
            *slicing.by, F.inline(F.array(addition, retraction))
        )
        unexpired_sums = RunningAggregates({name: F.col(name) for name in self.sums})
        return [cross_slice_expiry_df, *unexpired_sums.openings(deltas_df, slicing)]

    def passes(self, layout: SliceLayout) -> Mapping[WindowPass, Values]:
        time_window = layout.slicing.along_clock()
        expired_frame = time_window.rangeBetween(
            Window.unboundedPreceding, -self.span - 1
        )
        trailing_sums = {}
        for name, value in self.sums.items():
            expired_sum = F.sum(layout.entry(self._expired(name), value)).over(
                expired_frame
            )
            trailing_sums[name] = F.col(name) - null_as_zero(expired_sum)
        return {
            **RunningAggregates(self.sums).passes(layout),
            WindowPass.BY_CLOCK: trailing_sums,
        }

    @staticmethod
    def _expired(name: str) -> str:
        return f"_expired_{name}"


@dataclass(frozen=True)
class DistinctCounts:
    """Exact distinct counts of a column's non-null values over the preceding rows.

    `ever` names the count over all preceding rows, and `in_period` the count within the current
    row's `period`, which must be a non-decreasing function of the first order column. `is_new`
    names the flag marking a value's first occurrence. Only first occurrences are counted, so no
    set of values is held in memory.
    """

    value: str
    period: str
    ever: str
    in_period: str
    is_new: str
    scans: ClassVar[int] = 2

    def inputs(self, slicing: Slicing) -> Values:
        return _columns_by_name(self.value, self.period)

    def openings(self, skewed_df: DataFrame, slicing: Slicing) -> list[DataFrame]:
        key_cols = [*slicing.by, SLICE]
        value_window = slicing.across_slices(self.value).orderBy(SLICE, self.period)
        occurrences_df = skewed_df.select(*key_cols, self.value, self.period).distinct()
        occurrences_df = occurrences_df.withColumns(
            {
                self._last_seen: F.lag(self.period).over(value_window),
                "_returns": F.lag(SLICE).over(value_window) < F.col(SLICE),
            }
        )
        seen_df = occurrences_df.filter("_returns").select(
            *key_cols, self.value, self._last_seen
        )

        first_seen_counts_df = occurrences_df.groupBy(*key_cols, self.period).agg(
            F.count_if(self._first_ever()).alias(self.ever),
            F.count_if(self._first_in_period()).alias(self.in_period),
        )
        group_window = slicing.across_slices().orderBy(SLICE, self.period)
        period_window = slicing.across_slices(self.period)
        counts_df = first_seen_counts_df.withColumns(
            {
                self.ever: F.sum(self.ever).over(preceding_frame(group_window)),
                self.in_period: F.sum(self.in_period).over(
                    preceding_frame(period_window)
                ),
                "_opens": F.lag(SLICE).over(group_window) < F.col(SLICE),
            }
        )
        return [
            seen_df,
            counts_df.filter("_opens").select(*key_cols, self.ever, self.in_period),
        ]

    def passes(self, layout: SliceLayout) -> Mapping[WindowPass, Values]:
        slicing = layout.slicing
        window = slicing.within_slice()

        def count_preceding(name: str, is_first: Column) -> Column:
            return null_as_zero(
                F.sum(layout.entry(name, is_first.cast("int"))).over(
                    preceding_frame(window)
                )
            )

        seen_period = layout.entry(self._last_seen, F.col(self.period))
        # Count across all periods and subtract the count at the period start to avoid a sort.
        boundary_col = f"_turns_{self.period}"
        baseline = F.max(F.when(F.col(boundary_col), F.col(self.in_period))).over(
            slicing.along_clock()
        )
        return {
            WindowPass.BY_VALUE: {
                self._last_seen: F.max(seen_period).over(
                    preceding_frame(slicing.within_slice(self.value))
                )
            },
            WindowPass.BY_ROW: {
                self.is_new: self._first_ever(),
                self.ever: count_preceding(self.ever, self._first_ever()),
                self.in_period: count_preceding(
                    self.in_period, self._first_in_period()
                ),
                boundary_col: F.max(self.period).over(preceding_frame(window))
                < F.col(self.period),
            },
            WindowPass.BY_CLOCK: {
                self.in_period: F.col(self.in_period) - null_as_zero(baseline)
            },
        }

    @property
    def _last_seen(self) -> str:
        return f"_last_seen_{self.value}"

    def _first_ever(self) -> Column:
        return F.isnotnull(self.value) & F.isnull(self._last_seen)

    def _first_in_period(self) -> Column:
        return F.isnotnull(self.value) & ~F.equal_null(self._last_seen, self.period)


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}
