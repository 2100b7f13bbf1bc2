"""Schemas, timestamp formats and CSV readers and writers for the three raw feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gatesight.functions.columns import alias_columns, null_if_in
from gatesight.functions.times import parse_utc
from gatesight.operators.multisets import union_all
from gatesight.parallel import run_concurrently
from gatesight.schema import LABELS, Schema, to_ddl
from gatesight.sources import files


@dataclass(frozen=True, eq=False)
class Feed:
    """A log feed definition. The first column is the user and the second is the timestamp.

    `renamed` maps other columns to their names in the event schema, and `constants` holds event
    values that are fixed for the feed. A timestamp is valid if it fully matches the `time_shape`
    regex and can be parsed with `read_pattern`.
    """

    source: str
    columns: Schema
    renamed: Mapping[str, str]
    time_shape: str
    read_pattern: str
    write_pattern: str
    constants: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"{self.source}_logs"

    @property
    def user_column(self) -> str:
        return list(self.columns)[0]

    @property
    def time_column(self) -> str:
        return list(self.columns)[1]

    @property
    def details(self) -> dict[str, str]:
        """Map the columns after the user and timestamp to their names in the event schema."""
        return {name: self.renamed.get(name, name) for name in list(self.columns)[2:]}

    def event_time(self, column: str | None = None) -> Column:
        """Parse the feed's timestamp column, or `column` if given. Invalid values become null."""
        return parse_utc(
            F.col(column or self.time_column), self.time_shape, self.read_pattern
        )


_YEAR_PATTERN = r"(?!0000)\d{4}"

VPN = Feed(
    source="vpn",
    columns={
        "vpn_user": "string",
        "login_time": "string",
        "source_ip": "string",
        "country": "string",
        "session_minutes": "int",
        **LABELS,
    },
    renamed={"source_ip": "ip"},
    time_shape=rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d",
    read_pattern="yyyy-MM-dd HH:mm:ss",
    write_pattern="yyyy-MM-dd HH:mm:ss",
)

APP = Feed(
    source="app",
    columns={
        "username": "string",
        "event_time": "string",
        "app_name": "string",
        "status": "string",
        "user_role": "string",
        **LABELS,
    },
    renamed={"app_name": "resource"},
    time_shape=rf"\d\d?/\d\d?/{_YEAR_PATTERN} \d\d?:\d\d?:\d\d?",
    read_pattern="M/d/yyyy H:m:s",
    write_pattern="MM/dd/yyyy HH:mm:ss",
    constants={"action": "auth"},
)

FILE = Feed(
    source="file",
    columns={
        "userid": "string",
        "ts": "string",
        "resource_path": "string",
        "bytes_transferred": "bigint",
        "action": "string",
        **LABELS,
    },
    renamed={"resource_path": "resource", "bytes_transferred": "bytes"},
    time_shape=rf"{_YEAR_PATTERN}\d{{4}}T\d{{6}}Z",
    read_pattern="yyyyMMdd'T'HHmmss'Z'",
    write_pattern="yyyyMMdd'T'HHmmss'Z'",
)

FEEDS = (VPN, APP, FILE)
SOURCES = tuple(feed.source for feed in FEEDS)

RawFeeds = Mapping[Feed, DataFrame]

# Strings that exporters write for missing values. "NA" is excluded: it is Namibia's country code.
NULL_TOKENS = ("", "null", "nan", "None", "N/A")

# Column holding the raw text of a CSV record that does not match its feed's schema; otherwise null.
CORRUPT_RECORD = "corrupt_record"

# Longer files are split into parts of this many lines, so the write is spread across tasks.
LINES_PER_FILE = 1_000_000

# RFC 4180: quotes are escaped by doubling, there are no other escapes, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(raw_dir: str, feed: Feed) -> str:
    """Return a feed's path under `raw_dir`, which may be a single file or a folder."""
    return files.join(raw_dir, f"{feed.table}.csv")


def read_csv(spark: SparkSession, raw_dir: str, multiline: bool = False) -> RawFeeds:
    """Read the feeds with their declared schemas. Columns are matched by position, not by header.

    By default each line is one record, regardless of line ending, so corruption is limited to that
    line and large files are splittable. With `multiline`, quoted fields may contain line breaks.
    Each file must then use consistent line endings and is read by a single task. A corrupt record
    that spans lines fails the job, because it may include valid records.
    """
    return {feed: _open(spark.read, raw_dir, feed, multiline) for feed in FEEDS}


def stream_csv(
    reader: DataStreamReader,
    raw_dir: str,
    multiline: bool = False,
    feeds: tuple[Feed, ...] = FEEDS,
) -> RawFeeds:
    """Read each feed's folder as a streaming file source; see `read_csv`."""
    return {feed: _open(reader, raw_dir, feed, multiline) for feed in feeds}


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all feed files as unparsed lines: file_name, feed, raw_line and in_first_split."""
    reader = spark.read.option("recursiveFileLookup", True)
    return union_all(
        reader.text(csv_path(raw_dir, feed)).select(
            F.col("_metadata.file_path").alias("file_name"),
            *alias_columns(feed=F.lit(feed.source), raw_line=F.col("value")),
            (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        )
        for feed in FEEDS
    )


def write_lines(lines: DataFrame, raw_dir: str) -> None:
    """Write `schema.FEED_LINE` rows to files verbatim, ensuring that each file has a header."""
    partition_columns = alias_columns(
        file=F.url_encode("file_name"),
        part=F.floor((F.col("line_no") - 1) / LINES_PER_FILE),
    )

    def write_feed(feed: Feed) -> None:
        feed_lines = lines.filter(F.col("feed") == feed.source).select(
            *partition_columns, "line_no", "raw_line"
        )
        parts = feed_lines.groupBy("file", "part").agg(
            F.bool_or(F.col("line_no") == 1).alias("headed")
        )
        header = alias_columns(line_no=F.lit(1), raw_line=F.lit(",".join(feed.columns)))
        with_headers = feed_lines.unionByName(
            parts.filter("NOT headed").select("file", "part", *header)
        )
        sorted_lines = with_headers.repartition("file", "part").sortWithinPartitions(
            "file", "part", "line_no"
        )
        sorted_lines.drop("line_no").write.partitionBy("file", "part").text(
            csv_path(raw_dir, feed)
        )

    run_concurrently(lines.sparkSession, (partial(write_feed, feed) for feed in FEEDS))


def write_csv(raw_feeds: RawFeeds, raw_dir: str, mode: str = "errorifexists") -> None:
    """Write each feed as a folder of CSV files with headers. By default, fail if it exists."""

    def write_feed(feed: Feed) -> None:
        writer = raw_feeds[feed].select(*feed.columns).write.options(**_CSV_DIALECT)
        writer.csv(csv_path(raw_dir, feed), mode=mode)

    run_concurrently(
        next(iter(raw_feeds.values())).sparkSession,
        (partial(write_feed, feed) for feed in raw_feeds),
    )


def _open(reader, raw_dir: str, feed: Feed, multiline: bool) -> DataFrame:
    numeric_columns = {
        name: data_type
        for name, data_type in feed.columns.items()
        if data_type in ("int", "bigint")
    }
    df = reader.csv(
        csv_path(raw_dir, feed),
        schema=to_ddl(dict.fromkeys([*feed.columns, CORRUPT_RECORD], "string")),
        multiLine=multiline,
        columnNameOfCorruptRecord=CORRUPT_RECORD,
        **_CSV_DIALECT,
    )
    if multiline:
        spans_lines = F.concat_ws("", *feed.columns, CORRUPT_RECORD).rlike(
            r"[\r\n][^\r\n]"
        )
        error_message = F.format_string(
            f"a damaged record of the {feed.source} feed spans lines: %.200s",
            CORRUPT_RECORD,
        )
        multiline_check = F.when(
            F.isnotnull(CORRUPT_RECORD) & spans_lines, F.raise_error(error_message)
        )
        df = df.withColumn(
            CORRUPT_RECORD, multiline_check.otherwise(F.col(CORRUPT_RECORD))
        )
    # Labels never determine whether an event is scored, so an unparseable label just becomes null.
    df = df.withColumn("is_anomaly", F.col("is_anomaly").try_cast("boolean"))
    for name, data_type in numeric_columns.items():
        # DataFrame libraries write 45 as 45.0 in columns with nulls, which fails Spark's cast.
        text = null_if_in(F.col(name), "NA", "NaN", *NULL_TOKENS)
        number = F.coalesce(
            text.try_cast(data_type),
            F.regexp_replace(text, r"\.0+$", "").try_cast(data_type),
        )
        unparseable_record = F.when(
            text.isNotNull() & number.isNull(), F.to_csv(F.struct(*feed.columns))
        )
        corrupt_record = F.coalesce(CORRUPT_RECORD, unparseable_record)
        df = df.withColumns({name: number, CORRUPT_RECORD: corrupt_record})
    return df
