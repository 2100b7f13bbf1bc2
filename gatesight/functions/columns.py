"""General-purpose column helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Values may be columns or literals."""
    structs = (
        F.struct(*(F.lit(v).alias(name) for name, v in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def eval_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so it is evaluated only once.

    Predicate pushdown inlines projected expressions into filters. Spark cannot push such a filter
    below a generator, so an expensive expression that is also filtered on is not recomputed.
    """
    return F.explode(F.array(expr))


def null_if_in(text: Column, *null_values: str) -> Column:
    """Replace text that exactly matches one of `null_values` with null."""
    return F.when(~text.isin(*null_values), text)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
