"""Built-in column expressions for spans of text.

A span is a struct with `start` and `end`, in code points from 0, the end excluded. All expressions
take time in near proportion to the text and its spans, however many spans one text has.
"""

from collections.abc import Callable, Iterable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"

_UTF32_CHAR_BYTES = 4
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def span(start: Column, end: Column, **more: Column) -> Column:
    """A span, with any further fields after its bounds."""
    fields = {"start": start, "end": end, **more}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once even if `use` reads it inside a lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def array_literal(numbers: Iterable[float], kind: str) -> Column:
    """A constant array. It reaches the JVM as one text, where `lit` takes a call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(f"array<{kind}>")


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """The running totals of an array, in a logarithmic number of doubling steps."""

    def double(totals: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda own, at: F.when(at < reach, own).otherwise(
                combine(totals[at - reach], own)
            ),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, double
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches, none of which may be empty, as spans with a `value`."""

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = prefix_scan(
            F.zip_with(gaps, found, lambda gap, hit: F.length(gap) + F.length(hit))
        )
        spans = F.zip_with(
            ends, found, lambda end, hit: span(end - F.length(hit), end, value=hit)
        )
        return F.when(F.size(found) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def merge_spans(spans: Column) -> Column:
    """The union of the spans, as spans in order that neither overlap nor touch."""

    def join(starts: Column, reach: Column) -> Column:
        opens = F.filter(
            starts, lambda at, n: F.coalesce(at > F.get(reach, n - 1), F.lit(True))
        )
        closes = F.filter(
            reach, lambda at, n: F.coalesce(at < F.get(starts, n + 1), F.lit(True))
        )
        return F.zip_with(opens, closes, lambda start, end: span(start, end))

    def merge(ordered: Column) -> Column:
        reach = prefix_scan(ordered["end"], F.greatest)
        return let(
            ordered["start"], lambda starts: let(reach, lambda ends: join(starts, ends))
        )

    return let(
        F.sort_array(F.transform(spans, lambda each: span(each.start, each.end))), merge
    )


def extract_span_text(text: Column, spans: Column) -> Column:
    """The text under each span. In a fixed-width copy, a span is found without walking to it."""

    def read(wide: Column, each: Column) -> Column:
        size = (each.end - each.start) * _UTF32_CHAR_BYTES
        stretch = F.substring(wide, each.start * _UTF32_CHAR_BYTES + 1, size)
        # The decoder swallows one leading mark, which must not be the text's own.
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), stretch), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda wide: F.transform(spans, lambda s: read(wide, s)),
    )


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """The text with one placeholder for each stretch that the spans cover."""

    def replace(cuts: Column) -> Column:
        starts = F.array_prepend(cuts["end"], 0)
        ends = F.array_append(cuts["start"], F.length(text))
        between = F.zip_with(starts, ends, lambda start, end: span(start, end))
        return F.array_join(extract_span_text(text, between), placeholder)

    return F.when(F.size(spans) > 0, let(merge_spans(spans), replace)).otherwise(text)
