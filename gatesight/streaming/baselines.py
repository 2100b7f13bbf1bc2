"""Per-user history persisted between the micro-batches of a streaming job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.columns import null_as_false, alias_columns
from gatesight.functions.events import has_user_and_timestamp
from gatesight.operators.lookup import lookup
from gatesight.plans import history
from gatesight.sources import files
from gatesight.sources.scratch import materialize
from gatesight.sources.versioned import MergeOnReadTable

# Number of table partitions, assigned by hashing the user ID. Must not change between runs.
USER_BUCKETS = 16


class Baselines:
    """Stores the events of previous batches, compacted as in `plans.history`.

    Uses a table because keyed state would send a hot key's entire batch to one task and store
    all of its resources in one value. Features are exact for any event that follows all of its
    user's events from previous batches, ordered by event time and `key`.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path
        self.key = key
        self.table = MergeOnReadTable(spark, path, self._fold, partition_by="bucket")

    def event_count(self, batch_id: int) -> int:
        """Return the number of events processed before the given batch."""
        return (
            int(files.read_text_file(self.spark, self._count_note(batch_id)))
            if batch_id
            else 0
        )

    def recall(
        self, events: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the batch's events with an `arrived_late` flag, and the baseline for their users.

        An event is late if it precedes an event of the same user from a previous batch. Compaction
        is irreversible, so a late event's features may omit some of the events before it.
        """
        events = events.filter(has_user_and_timestamp())
        baseline = self.table.unfolded(before=batch_id)
        if baseline is None:
            return events.withColumn("arrived_late", F.lit(False)), None
        first_new = F.min(F.unix_micros("event_ts")).alias("first_new")
        arrivals = materialize(events.groupBy("user_id").agg(first_new), "arrivals")
        buckets = arrivals.agg(F.collect_set(_user_bucket())).first()[0]
        users = arrivals.select("user_id")
        baseline = baseline.filter(F.col("bucket").isin(buckets)).drop("bucket")
        baseline = materialize(
            lookup(baseline, users, ["user_id"], "left_semi", self.key), "known"
        )

        latest = baseline.groupBy("user_id").agg(
            F.max(F.struct("micros", self.key)).alias("latest")
        )
        # Every scan of the result repeats this lookup, so limit it to users who may have late events.
        late_candidates = latest.join(arrivals, "user_id").filter(
            "first_new <= latest.micros"
        )
        late_candidates = materialize(late_candidates.drop("first_new"), "overtaken")
        is_late = F.struct(F.unix_micros("event_ts").alias("micros"), self.key) < F.col(
            "latest"
        )
        joined_df = lookup(events, late_candidates, ["user_id"], "left", self.key)
        return (
            joined_df.withColumn("arrived_late", null_as_false(is_late)).drop("latest"),
            baseline,
        )

    def remember(self, events: DataFrame, batch_id: int) -> None:
        """Add a batch's events to the baseline used by later batches."""
        self.table.commit(
            batch_id, _rebalance_by_bucket(history.build_baseline(events, self.key))
        )
        count = (
            self.event_count(batch_id) + events.filter(has_user_and_timestamp()).count()
        )
        files.write_note(self.spark, self._count_note(batch_id + 1), str(count))

    def _fold(self, baselines: DataFrame) -> DataFrame:
        return _rebalance_by_bucket(history.compact_baselines(baselines, self.key))

    def _count_note(self, batch_id: int) -> str:
        return files.join(self.path, "events_before", str(batch_id))


def count_late_events(events: DataFrame, batch_id: int) -> DataFrame:
    """Return one row with the batch's total and `arrived_late` event counts."""
    counts = alias_columns(
        event_count=F.count("*"), late_count=F.count_if("arrived_late")
    )
    return events.agg(F.lit(batch_id).cast("long").alias("batch_no"), *counts)


def _user_bucket() -> Column:
    return F.pmod(F.hash("user_id"), F.lit(USER_BUCKETS))


def _rebalance_by_bucket(baseline: DataFrame) -> DataFrame:
    return baseline.withColumn("bucket", _user_bucket()).hint("rebalance", "bucket")
