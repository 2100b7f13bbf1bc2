"""Replay stored data through a streaming job to backfill its tables or test it.

Rows are written unchanged to the job's inbox, one batch at a time, and the job is resumed from
its checkpoint for each batch.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.operators.multisets import union_all
from gatesight.parallel import run_concurrently
from gatesight.sources import feeds, scratch
from gatesight.streaming.job import StreamingJob

BATCHES = 3

_BATCH_SIZE_TOLERANCE = 0.01
_ORDER_COLUMN = "_clock"
_PERIOD_COLUMN = "_period"

# A period may fall within a single input split. Small files let all cores read it in parallel.
_ROWS_PER_FILE = 50_000


def replay_table(
    job: StreamingJob,
    rows: DataFrame,
    order_by: Column | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay a table ordered by the numeric column `order_by`, or in arbitrary order if None."""
    if order_by is None:
        batch_id_col = _hash_bucket(rows, batches)
    else:
        batch_id_col = _range_bucket(
            order_by, _compute_batch_boundaries([rows.select(order_by)], batches)
        )
    return _replay(
        job, (rows.filter(batch_id_col == batch_id) for batch_id in range(batches))
    )


@scratch.scope()
def replay_periods(job: StreamingJob, rows: DataFrame, period: Column) -> DataFrame:
    """Replay a table in one batch for each value of `period`, such as a week, oldest first."""
    staged_df = rows.withColumn(_PERIOD_COLUMN, period)
    staged_df = scratch.materialize(
        staged_df, "periods", _PERIOD_COLUMN, _ROWS_PER_FILE
    )
    periods = (
        staged_df.select(_PERIOD_COLUMN).distinct().orderBy(_PERIOD_COLUMN).collect()
    )
    batches = [
        staged_df.filter(F.col(_PERIOD_COLUMN).eqNullSafe(value)).drop(_PERIOD_COLUMN)
        for (value,) in periods
    ]
    return _replay(job, batches or [rows])


@scratch.scope()
def replay_feeds(
    job: StreamingJob,
    raw: feeds.RawFeeds,
    in_time_order: bool = False,
    batches: int = BATCHES,
) -> DataFrame:
    """Replay raw feeds as CSV files. Invalid timestamps are treated as the earliest."""
    if in_time_order:
        timestamped_dfs = run_concurrently(
            job.spark, (partial(_with_event_time, *item) for item in raw.items())
        )
        boundaries = _compute_batch_boundaries(
            [df.select(_ORDER_COLUMN) for df in timestamped_dfs], batches
        )
        raw = dict(zip(raw, timestamped_dfs))
        batch_id_cols = dict.fromkeys(
            raw, _range_bucket(F.col(_ORDER_COLUMN), boundaries)
        )
    else:
        batch_id_cols = {feed: _hash_bucket(df, batches) for feed, df in raw.items()}
    for batch_id in range(batches):
        batch_feeds = {
            feed: df.filter(batch_id_cols[feed] == batch_id) for feed, df in raw.items()
        }
        feeds.write_csv(batch_feeds, job.inbox, mode="append")
        job.start().awaitTermination()
    return job.result()


def _replay(job: StreamingJob, batches: Iterable[DataFrame]) -> DataFrame:
    for batch_df in batches:
        batch_df.write.parquet(job.inbox, mode="append")
        job.start().awaitTermination()
    return job.result()


def _with_event_time(feed: feeds.Feed, rows: DataFrame) -> DataFrame:
    """Materialize a feed with event times in epoch seconds to avoid costly reparsing per batch."""
    return scratch.materialize(
        rows.withColumn(_ORDER_COLUMN, F.unix_seconds(feed.event_time())), "timed"
    )


def _hash_bucket(rows: DataFrame, batches: int) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), F.lit(batches))


def _compute_batch_boundaries(
    sort_key_dfs: list[DataFrame], batches: int
) -> list[float]:
    """Return quantiles that split single-column DataFrames of sort keys into similar-sized batches."""
    probabilities = [i / batches for i in range(1, batches)]
    sort_keys = union_all(df.toDF("clock") for df in sort_key_dfs)
    return sort_keys.approxQuantile("clock", probabilities, _BATCH_SIZE_TOLERANCE)


def _range_bucket(order_by: Column, boundaries: list[float]) -> Column:
    return sum(
        (F.when(order_by > boundary, 1).otherwise(0) for boundary in boundaries),
        F.lit(0),
    )
