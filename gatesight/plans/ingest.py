"""Normalize three feeds with different schemas into one event table, and convert events back."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import eval_once, alias_columns, null_if_in
from gatesight.functions.events import padded_id
from gatesight.functions.numbers import null_as_zero
from gatesight.functions.times import format_utc
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import except_all, union_all
from gatesight.operators.ranking import with_rank
from gatesight.operators.summaries import with_summary
from gatesight.plans import feed_lines
from gatesight.schema import EVENT, STORED_EVENT
from gatesight.sources.feeds import APP, CORRUPT_RECORD, FEEDS, Feed, RawFeeds
from gatesight.sources.scratch import materialize

# Feeds have no primary key, so timestamp ties are broken by all remaining event columns.
SEQUENCE_ORDER = (
    "event_ts",
    "source",
    *(n for n in EVENT if n not in ("event_ts", "source")),
)

_ROW_NO = "row_no"


def normalize_and_validate(
    raw_feeds: RawFeeds, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Map each feed row to the event schema, setting `rejection` on invalid rows.

    Empty strings and `null_tokens` become null. The transformation is stateless, so it also
    supports streaming. See `get_accepted_rows` and `get_rejected_rows`.
    """
    return union_all(
        _normalize_and_validate_feed(feed, raw_df, null_tokens)
        for feed, raw_df in raw_feeds.items()
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, preserving duplicates."""
    return validated.filter(F.isnull("rejection")).drop("rejection")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows with the reason and the original record as JSON in `raw_row` for repair."""
    return validated.filter(F.isnotnull("rejection")).select("source", "rejection.*")


def rejection_counts(validated: DataFrame) -> DataFrame:
    """Count rejected rows by source and reason to help detect broken feeds."""
    return (
        get_rejected_rows(validated)
        .groupBy("source", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def get_invalid_timestamp_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows whose timestamp is present but invalid, regardless of other errors."""
    null_timestamp_rows = get_rejected_rows(validated.filter(F.isnull("event_ts")))
    return null_timestamp_rows.filter(
        (F.col("raw_time") != "") & (F.col("reason") != "missing_time")
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize rows with arbitrary unique IDs so duplicates can be spread across partitions."""
    return materialize(
        df.withColumn(_ROW_NO, F.monotonically_increasing_id()), "staged"
    )


def stage_site_lines(lines: DataFrame) -> DataFrame:
    """Parse and stage the output of `feeds.read_lines`, setting `reject_reason` on invalid lines.

    Empty lines and headers are dropped. Staging assigns increasing row IDs within each input split,
    so a file's header is the row with the lowest ID in its first split.
    """
    matches_feed = {feed: F.col("feed") == feed.source for feed in FEEDS}
    event_ts = F.coalesce(
        *(F.when(matches_feed[feed], feed.event_time("time_text")) for feed in FEEDS)
    )
    parsed = feed_lines.parse_lines(lines).withColumn("event_ts", eval_once(event_ts))
    for feed in FEEDS:
        for name, constant in feed.constants.items():
            parsed = parsed.withColumn(
                name, F.when(matches_feed[feed], constant).otherwise(F.col(name))
            )
    validation_error = _rejection_reason(F.col("user_id"), F.col("time_text"))
    reason = F.when(F.col("malformed"), "malformed").otherwise(validation_error)
    rejected_line = F.when(reason.isNotNull(), F.col("raw_line"))
    rejection_cols = alias_columns(reject_reason=reason, rejected_line=rejected_line)
    with_source = parsed.withColumnRenamed("feed", "source")
    staged = stage(
        with_source.select("file_name", "in_first_split", *rejection_cols, *EVENT)
    )
    headers = (
        staged.filter("in_first_split")
        .groupBy("file_name")
        .agg(F.min(_ROW_NO).alias(_ROW_NO))
    )
    headers = materialize(headers.select(_ROW_NO), "headers")
    data_lines = lookup(staged, headers, [_ROW_NO], "left_anti", spread_by="source")
    return data_lines.filter(~F.col("rejected_line").eqNullSafe(""))


def get_rejected_lines(site_lines: DataFrame) -> DataFrame:
    """Return rejected site lines with their file name, raw text and rejection reason."""
    rejected = site_lines.filter(F.isnotnull("reject_reason"))
    return rejected.select("file_name", "source", "reject_reason", "rejected_line")


def count_line_outcomes(site_lines: DataFrame) -> DataFrame:
    """Count staged site lines by source and outcome (accepted, or the rejection reason)."""
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
    return site_lines.groupBy("source", outcome).agg(F.count("*").alias("line_count"))


def assign_event_sequence(staged: DataFrame, start: int = 0) -> DataFrame:
    """Assign each staged event a time-ordered `event_seq` and its padded string form, `event_id`."""
    numbered = with_rank(staged, "event_seq", [*SEQUENCE_ORDER, _ROW_NO], start=start)
    return numbered.select(
        "event_seq", padded_id("event_seq").alias("event_id"), *EVENT
    )


def resequence(store: DataFrame) -> DataFrame:
    """Renumber all stored events from 0 in event time order, with null timestamps last."""
    sort_keys = [F.isnull("event_ts"), "event_ts", "event_id"]
    numbered = with_rank(
        store.select("event_id", "event_ts"), "event_seq", sort_keys, start=0
    )
    return numbered.withColumn("padded_id", padded_id("event_seq"))


def latest_load_date(store: DataFrame) -> dt.date | None:
    """Return the latest load date, or None if the store is empty."""
    return store.agg(F.max("load_date")).first()[0]


def next_event_id(store: DataFrame) -> int:
    """Return the maximum stored event ID plus one, or 0 if the store is empty."""
    return store.agg(null_as_zero(F.max("event_id") + 1)).first()[0]


def find_new_events(incoming: DataFrame, store: DataFrame) -> DataFrame:
    """Return the incoming events that are not already in the store.

    A multiset difference on event content preserves genuine duplicates while keeping redelivery
    idempotent. Only stored events within the incoming time range are compared.
    """
    micros = F.unix_micros("event_ts")
    time_bounds = incoming.agg(F.min(micros), F.max(micros)).first()
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in time_bounds
    )
    return except_all(
        incoming.select(*EVENT), store.filter(F.col("event_ts").between(min_ts, max_ts))
    )


def build_load(staged: DataFrame, first_id: int, load_date: dt.date) -> DataFrame:
    """Convert staged events to the store schema, assigning consecutive IDs in time order."""
    metadata_cols = {"event_id": F.col("event_seq"), "load_date": F.lit(load_date)}
    return (
        assign_event_sequence(staged, first_id)
        .withColumns(metadata_cols)
        .select(*STORED_EVENT)
    )


def summarize_merge(
    validated: DataFrame, new_events: DataFrame, first_id: int
) -> DataFrame:
    """Return one row counting the incoming rows that were added, already present or rejected."""
    incoming_counts = validated.agg(
        *alias_columns(
            delivered_count=F.count("*"), rejected_count=F.count("rejection")
        )
    )
    present_count = (
        F.col("delivered_count") - F.col("rejected_count") - F.col("added_count")
    )
    return with_summary(
        incoming_counts, new_events.agg(F.count("*").alias("added_count"))
    ).select(
        "delivered_count",
        "added_count",
        present_count.alias("present_count"),
        "rejected_count",
        F.lit(first_id).cast("bigint").alias("first_added_id"),
    )


def to_raw_feeds(events: DataFrame, user_directory: DataFrame) -> RawFeeds:
    """Convert events to each feed's native schema and timestamp format, using personas as roles."""
    roles = user_directory.select("user_id", F.col("persona").alias("user_role"))
    raw_feeds = {}
    for feed in FEEDS:
        feed_events = events.filter(F.col("source") == feed.source)
        if feed is APP:
            feed_events = lookup(feed_events, roles, ["user_id"], "left")
        raw_feeds[feed] = feed_events.select(
            F.col("user_id").alias(feed.user_column),
            format_utc("event_ts", feed.write_pattern).alias(feed.time_column),
            *(
                F.col(event_col).alias(feed_col)
                for feed_col, event_col in feed.details.items()
            ),
        )
    return raw_feeds


def _rejection_reason(user: Column, time_text: Column) -> Column:
    return (
        F.when(user.isNull(), "missing_user")
        .when(time_text.isNull(), "missing_time")
        .when(F.isnull("event_ts"), "bad_time")
    )


def _normalize_and_validate_feed(
    feed: Feed, raw_df: DataFrame, null_tokens: Sequence[str]
) -> DataFrame:
    def normalize_nulls(name: str) -> Column:
        is_string = feed.columns[name] == "string"
        return null_if_in(F.col(name), "", *null_tokens) if is_string else F.col(name)

    user = normalize_nulls(feed.user_column)
    time_text = normalize_nulls(feed.time_column)
    values = {
        "user_id": user,
        "event_ts": F.col("event_ts"),
        "source": F.lit(feed.source),
        **{
            event_col: normalize_nulls(feed_col)
            for feed_col, event_col in feed.details.items()
        },
        **{name: F.lit(constant) for name, constant in feed.constants.items()},
    }
    is_corrupt = (
        F.isnotnull(CORRUPT_RECORD)
        if CORRUPT_RECORD in raw_df.columns
        else F.lit(False)
    )
    reason = _rejection_reason(user, time_text).when(is_corrupt, "malformed_record")
    rejection_cols = alias_columns(
        raw_user=F.col(feed.user_column),
        raw_time=F.col(feed.time_column),
        reason=reason,
        raw_row=F.to_json(F.struct(*raw_df.columns)),
    )
    return raw_df.withColumn("event_ts", eval_once(feed.event_time())).select(
        *(
            values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in EVENT.items()
        ),
        F.when(reason.isNotNull(), F.struct(*rejection_cols)).alias("rejection"),
    )
