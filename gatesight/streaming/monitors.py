"""Streaming jobs that keep summary and alert tables up to date, however late events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.events import has_user_and_timestamp, is_login
from gatesight.functions.features import MIN_TRAVEL_SECONDS
from gatesight.functions.times import SECONDS_PER_DAY, period_index
from gatesight.operators.lookup import lookup
from gatesight.plans import activity, baselines, hunts, ingest, triage
from gatesight.plans.views import TABLE_ROWS
from gatesight.schema import SCORED_EVENT, STORED_EVENT
from gatesight.sources import feeds
from gatesight.sources.dated_log import PartitionedLog
from gatesight.sources.scratch import materialize
from gatesight.sources.versioned import MergeOnReadTable, VersionedTable, latest_per_key
from gatesight.streaming.job import StreamingJob


class _AggregationJob(StreamingJob):
    """A streaming aggregation whose changed rows are upserted by `key` into the table `name`.

    There is no watermark, since it would drop late rows; the state has one entry per key.
    """

    name: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.table = MergeOnReadTable(
            spark, self.path(self.name), latest_per_key(*self.key)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyActivity(_AggregationJob):
    """Count stored events per hour and source."""

    name = "hourly_activity"
    key = ("hour_start", "source")

    def stream(self) -> DataFrame:
        return activity.hourly_activity(self.arriving(STORED_EVENT))


class SeenResources(_AggregationJob):
    """Track the resources each user has accessed, with first and last access times."""

    name = "seen_resources"
    key = ("user_id", "resource")

    def stream(self) -> DataFrame:
        return baselines.seen_resources(self.arriving(STORED_EVENT))


class FailedSignIns(_AggregationJob):
    """Monitor the CSV sign-in feed for users with repeated failures within 24 hours."""

    name = "alerting_windows"
    key = ("user_id", "window_start")

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str, multiline: bool = False
    ):
        super().__init__(spark, inbox, out_dir)
        self.multiline = multiline

    def stream(self) -> DataFrame:
        sign_ins = self.arriving_feeds(self.multiline, (feeds.APP,))
        return hunts.find_failure_windows(
            ingest.get_accepted_rows(ingest.normalize_and_validate(sign_ins))
        )


class TopEvents(StreamingJob):
    """Publish the highest-scoring events so far as a new version after each batch."""

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str, limit: int = TABLE_ROWS
    ):
        super().__init__(spark, inbox, out_dir)
        self.limit = limit
        self.lists = VersionedTable(spark, self.path("top_events"))

    def stream(self) -> DataFrame:
        return self.arriving(SCORED_EVENT)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_version = self.lists.latest(before=batch_id)
        if previous_version:
            batch_df = batch_df.unionByName(
                self.lists.scan(previous_version), allowMissingColumns=True
            )
        self.lists.commit(batch_id, triage.get_top_anomalies(batch_df, self.limit))

    def result(self) -> DataFrame:
        return self.lists.scan(self.lists.latest()).drop("version")


class TravelAlerts(StreamingJob):
    """Alert on impossible travel, and update or withdraw alerts when late logins fall in between.

    Only a login in the preceding two hours can make travel impossible. With two-hour time buckets,
    a new login can therefore change results only in its own bucket and the next, and evaluating
    those requires just one more bucket. Logins and results are partitioned by day, and a batch
    reads only its own and adjacent partitions.
    """

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.logins = PartitionedLog(spark, self.path("logins"), "day_no")
        self.verdicts = PartitionedLog(spark, self.path("alerts"), "day_no")

    def stream(self) -> DataFrame:
        logins = self.arriving(STORED_EVENT).filter(
            has_user_and_timestamp() & is_login()
        )
        return logins.select("event_id", "user_id", "event_ts", "source", "country")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        day_no = period_index("event_ts", SECONDS_PER_DAY)
        new_logins = materialize(batch_df.withColumn("day_no", day_no), "logins")
        self.logins.commit(batch_id, new_logins)
        days_df = new_logins.select(
            F.explode(F.sequence(day_no - 1, day_no + 1))
        ).distinct()
        days = {day for (day,) in days_df.collect()}
        nearby_logins = materialize(
            _find_neighbouring_logins(self.logins.read(days.__contains__), new_logins),
            "neighbours",
        )
        checked_logins = (
            hunts.check_impossible_travel(nearby_logins, "affected")
            .filter("affected")
            .drop("affected")
        )

        # A login that passes the check is stored only to withdraw its open alert.
        previous_results = self.verdicts.read(days.__contains__, before=batch_id)
        if previous_results is None:
            changes = checked_logins.filter("impossible")
        else:
            latest_results = latest_per_key("event_id")(previous_results)
            alert_flags = latest_results.select(
                "event_id", F.col("impossible").alias("alerted")
            )
            changes = checked_logins.join(alert_flags, "event_id", "left").filter(
                "impossible OR alerted"
            )
        self.verdicts.commit(
            batch_id, changes.drop("alerted").withColumn("day_no", day_no)
        )

    def result(self) -> DataFrame:
        latest_results = latest_per_key("event_id")(self.verdicts.read())
        return latest_results.filter("impossible").drop("impossible", "day_no")


def _find_neighbouring_logins(logins: DataFrame, new_logins: DataFrame) -> DataFrame:
    """Return logins within one time bucket of the same user's new logins, with an `affected` flag."""
    time_bucket = period_index("event_ts", MIN_TRAVEL_SECONDS)
    offset = F.col("shift")
    nearby_buckets = (
        new_logins.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("user_id", (time_bucket + offset).alias("cell"))
        .agg(F.bool_or(offset >= 0).alias("affected"))
    )
    return lookup(
        logins.withColumn("cell", time_bucket), nearby_buckets, ["user_id", "cell"]
    )
