"""Streaming job that corrects scores and alerts when events arrive out of order."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.columns import null_as_false, alias_columns
from gatesight.functions.events import event_week, has_user_and_timestamp
from gatesight.functions.times import start_of_week
from gatesight.model import store
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.parallel import rows_per_task, run_concurrently
from gatesight.plans import history
from gatesight.plans.detection import detect
from gatesight.plans.features import (
    compute_incremental_features,
    get_lookback_start_date,
)
from gatesight.schema import LABELS, STORED_EVENT
from gatesight.sources.dated_log import PartitionedLog
from gatesight.sources.scratch import materialize
from gatesight.sources.versioned import VERSION, VersionedTable, latest_per_key
from gatesight.streaming.baselines import count_late_events
from gatesight.streaming.job import StreamingJob

_EPOCH = dt.date(1970, 1, 1)
_EVENT_COLUMNS = ("event_id", "user_id", "event_ts", "load_week")


class AlertCorrections(StreamingJob):
    """Score stored events on arrival, and rescore those whose history is changed by a late event.

    `scores` holds each event's initial and current score. `alerts` gets a row whenever an alert
    is raised or withdrawn, and `batch_report` counts each batch's late events.

    Events are partitioned by week, in both raw and compacted form. A batch reads raw events only
    from the week of its oldest event onward, and compacted baselines for earlier weeks.
    """

    max_batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        out_dir: str,
        model_path: str,
        cutoff: float | None = None,
    ):
        super().__init__(spark, inbox, out_dir)
        self.model = store.load(spark, model_path, cutoff)
        self.events = PartitionedLog(spark, self.path("events"), "monday_no")
        self.baselines = PartitionedLog(spark, self.path("baselines"), "monday_no")
        self.scores = PartitionedLog(spark, self.path("scores"), "monday_no")
        self.alerts = VersionedTable(spark, self.path("alerts"))
        self.batch_report = VersionedTable(spark, self.path("batch_report"))

    def stream(self) -> DataFrame:
        week_columns = alias_columns(
            monday_no=F.unix_date(event_week()), load_week=start_of_week("load_date")
        )
        events = (
            self.arriving(STORED_EVENT)
            .filter(has_user_and_timestamp())
            .select("*", *week_columns)
        )
        return events.drop("ip", "session_minutes", "load_date", *LABELS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(
            batch_df, "events", rows_per_file=rows_per_task(self.spark)
        )
        predictions = materialize(self._verdicts(new_events, batch_id), "verdicts")
        change = (
            F.when(F.col("predicted_anomaly"), "raised")
            .otherwise("withdrawn")
            .alias("change")
        )
        alert_changes = predictions.filter("predicted_anomaly != was_flagged")
        commits = [
            (self.events, new_events),
            (
                self.baselines,
                history.build_historical_baseline(new_events, ["monday_no"]),
            ),
            (self.scores, predictions.drop("is_new", "was_flagged")),
            (
                self.alerts,
                alert_changes.select(*_EVENT_COLUMNS, "anomaly_score", change),
            ),
            (
                self.batch_report,
                count_late_events(predictions.filter("is_new"), batch_id),
            ),
        ]
        writes = (partial(table.commit, batch_id, df) for table, df in commits)
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        was_alert = F.col("first_flagged")
        is_alert = F.col("predicted_anomaly")
        state = (
            F.when(was_alert & is_alert, "standing")
            .when(is_alert, "raised")
            .when(was_alert, "withdrawn")
            .otherwise("none")
        )
        return latest_per_key("event_id")(self.scores.read()).select(
            *_EVENT_COLUMNS,
            "arrived_late",
            "first_score",
            "anomaly_score",
            state.alias("alert_state")
        )

    def open_alerts(self) -> DataFrame:
        """Return the events whose alert has been raised and not withdrawn since."""
        latest = latest_per_key("event_id")(self.alerts.scan(self.alerts.versions()))
        return latest.filter("change = 'raised'").drop("change")

    def _verdicts(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Score new events and rescore the events they affect, attaching any previous results."""
        lookback_start = get_lookback_start_date(new_events)

        def is_in_lookback(week_start: int) -> bool:
            return (
                lookback_start is None
                or week_start + 7 > (lookback_start - _EPOCH).days
            )

        events = new_events.withColumn("is_new", F.lit(True))
        baseline = None
        if batch_id:
            stored_events = self.events.read(is_in_lookback, before=batch_id).drop(
                VERSION
            )
            events = union_all(
                [events, stored_events.withColumn("is_new", F.lit(False))]
            )
            baseline = self.baselines.read(
                lambda week: not is_in_lookback(week), before=batch_id
            )
        scored_df = detect(
            compute_incremental_features(events, F.col("is_new"), baseline), self.model
        )
        scored_df = scored_df.select(
            *_EVENT_COLUMNS, "monday_no", "is_new", "anomaly_score", "predicted_anomaly"
        )
        scored_df = materialize(scored_df, "scores")
        time_ranges = materialize(
            _get_rescored_time_ranges(scored_df), "restated-spans"
        )
        if not batch_id:
            return _get_initial_scores(scored_df, time_ranges)
        rescored_df = _get_rescored_events(
            scored_df, time_ranges, self.scores.read(is_in_lookback, before=batch_id)
        )
        return _get_initial_scores(scored_df, time_ranges).unionByName(rescored_df)


def _get_rescored_time_ranges(scored_df: DataFrame) -> DataFrame:
    """Return the `earliest` and `latest` bounds of each user's rescored events."""
    bounds = alias_columns(
        earliest=F.min("event_ts"), latest=F.max(F.struct("event_ts", "event_id"))
    )
    return scored_df.filter("NOT is_new").groupBy("user_id").agg(*bounds)


def _get_initial_scores(scored_df: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Return the new events, marked late if they precede a rescored event of the same user."""
    sort_key = F.struct("event_ts", "event_id")
    initial_columns = {
        "arrived_late": null_as_false(sort_key < F.col("latest")),
        "first_score": F.col("anomaly_score"),
        "first_flagged": F.col("predicted_anomaly"),
        "was_flagged": F.lit(False),
    }
    new_events = lookup(
        scored_df.filter("is_new"), time_ranges.drop("earliest"), ["user_id"], "left"
    )
    return new_events.withColumns(initial_columns).drop("latest")


def _get_rescored_events(
    scored_df: DataFrame, time_ranges: DataFrame, stored_scores: DataFrame
) -> DataFrame:
    """Join rescored events to their latest stored scores, filtering first to sort only those rows."""
    user_scores = lookup(stored_scores, time_ranges.drop("latest"), ["user_id"])
    previous_scores = latest_per_key("event_id")(
        user_scores.filter("event_ts >= earliest")
    ).select(
        "event_id",
        "arrived_late",
        "first_score",
        "first_flagged",
        F.col("predicted_anomaly").alias("was_flagged"),
    )
    return scored_df.filter("NOT is_new").join(previous_scores, "event_id")
