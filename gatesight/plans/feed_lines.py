"""Parse raw CSV lines strictly, preserving the file name and line number of each malformed line.

Spark's CSV parser tolerates stray and unclosed quotes, so fields are matched against the
RFC 4180 grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import eval_once, alias_columns, null_if_in
from gatesight.sources.feeds import FEEDS, NULL_TOKENS, Feed

_VALUE_COLUMNS = (
    "user_id",
    "time_text",
    "ip",
    "country",
    "session_minutes",
    "resource",
    "status",
    "user_role",
    "bytes",
    "action",
    "is_anomaly",
    "anomaly_type",
)

_FIELD_COUNT = 7
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{_FIELD_COUNT - 1}}}\z"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "boolean": r"(?i)\A(?:true|false)\z",
}


def parse(lines: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Parse lines into typed values or flag them as `malformed`, skipping headers and empty lines."""
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("raw_line") != ""))
    return parse_lines(data_lines, null_tokens)


def parse_lines(
    lines: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS
) -> DataFrame:
    """Parse each `raw_line` into columns using its `feed` schema, or flag it as `malformed`."""
    line = F.col("raw_line")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    tokenized = lines.withColumn(
        "fields", eval_once(F.when(line.rlike(_LINE_PATTERN), fields))
    )
    unquoted_fields = {
        f"field_{n}": _unquote(F.col("fields")[n]) for n in range(_FIELD_COUNT)
    }
    cleaned = tokenized.withColumns(unquoted_fields).withColumns(
        {name: null_if_in(F.col(name), *null_tokens) for name in unquoted_fields}
    )

    is_valid = F.lit(False)
    value_exprs = {name: [] for name in _VALUE_COLUMNS}
    for feed in FEEDS:
        matches_feed = F.col("feed") == feed.source
        matches_schema, values = _validate_and_cast(feed)
        is_valid |= matches_feed & matches_schema
        for name, value in values.items():
            value_exprs[name].append(F.when(matches_feed & ~F.col("malformed"), value))
    return cleaned.withColumn("malformed", ~is_valid).select(
        *lines.columns,
        "malformed",
        *(F.coalesce(*value_exprs[name]).alias(name) for name in _VALUE_COLUMNS),
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the location and raw text of each malformed line."""
    return parsed.filter("malformed").select("file_name", "line_no", "feed", "raw_line")


def count_lines_per_file(parsed: DataFrame) -> DataFrame:
    """Count valid and malformed lines per file to identify sites that send bad data."""
    is_malformed = F.col("malformed")
    count_exprs = alias_columns(
        sound_count=F.count_if(~is_malformed), malformed_count=F.count_if(is_malformed)
    )
    return parsed.groupBy("file_name").agg(*count_exprs)


def _unquote(field: Column) -> Column:
    stripped = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _validate_and_cast(feed: Feed) -> tuple[Column, dict[str, Column]]:
    """Return a schema validation predicate and the fields cast to the feed's column types."""
    names = ["user_id", "time_text", *feed.details.values()]
    matches_schema, values = F.isnotnull("fields"), {}
    for position, (name, data_type) in enumerate(zip(names, feed.columns.values())):
        text = F.col(f"field_{position}")
        values[name] = text.try_cast(data_type)
        if data_type in _TYPE_PATTERNS:
            matches_schema &= text.isNull() | (
                text.rlike(_TYPE_PATTERNS[data_type]) & values[name].isNotNull()
            )
    return matches_schema, values
