"""Streaming jobs for each detector stage and for the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession

from gatesight.functions.events import event_date
from gatesight.functions.rules import build_explanation
from gatesight.model import store
from gatesight.parallel import run_concurrently
from gatesight.plans import ingest
from gatesight.plans.detection import detect
from gatesight.plans.features import with_features
from gatesight.schema import FEATURIZED_EVENT, STORED_EVENT
from gatesight.sources.scratch import materialize
from gatesight.sources.versioned import VersionedTable
from gatesight.streaming.baselines import Baselines, count_late_events
from gatesight.streaming.job import StreamingJob

_ALERT_COLUMNS = ("event_ts", "source", "resource", "action", "anomaly_score")


class Ingest(StreamingJob):
    """Normalize the three CSV feeds into date-partitioned `events`, and `quarantine` invalid rows."""

    def __init__(
        self, spark: SparkSession, inbox: str, out_dir: str, multiline: bool = False
    ):
        super().__init__(spark, inbox, out_dir)
        self.multiline = multiline
        self.events = VersionedTable(spark, self.path("events"), "event_date")
        self.quarantine = VersionedTable(spark, self.path("quarantine"))

    def stream(self) -> DataFrame:
        return ingest.normalize_and_validate(self.arriving_feeds(self.multiline))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(batch_df, "screened")
        self.events.commit(
            batch_id, ingest.get_accepted_rows(validated_df).select("*", event_date())
        )
        self.quarantine.commit(batch_id, ingest.get_rejected_rows(validated_df))

    def result(self) -> DataFrame:
        return self.events.read()


class Features(StreamingJob):
    """Compute and append the eight `features` for stored events arriving in event-time order.

    An event that is out of order for its user is kept and counted in `batch_report`. It is marked
    `arrived_late` because its features may be inaccurate.
    """

    max_batch_bytes = None

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str):
        super().__init__(spark, inbox, out_dir)
        self.baselines = Baselines(spark, self.path("baselines"), "event_id")
        self.features = VersionedTable(spark, self.path("features"))
        self.batch_report = VersionedTable(spark, self.path("batch_report"))

    def stream(self) -> DataFrame:
        return self.arriving(STORED_EVENT).drop("ip", "session_minutes", "load_date")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df, "events")

        def append_features() -> None:
            annotated_events, baseline = self.baselines.recall(events, batch_id)
            features_df = with_features(annotated_events, "event_id", baseline)
            written_df = self.features.commit(
                batch_id, features_df.select(*FEATURIZED_EVENT, "arrived_late")
            )
            self.batch_report.commit(batch_id, count_late_events(written_df, batch_id))

        writes = [append_features, lambda: self.baselines.remember(events, batch_id)]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.features.read()


class Scoring(StreamingJob):
    """Score featurized events with a saved model into `scored`, and copy anomalies to `alerts`."""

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
        self.scored = VersionedTable(spark, self.path("scored"))
        self.alerts = VersionedTable(spark, self.path("alerts"))

    def stream(self) -> DataFrame:
        return detect(self.arriving(FEATURIZED_EVENT), self.model)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        anomalies = self.scored.commit(batch_id, batch_df).filter("predicted_anomaly")
        self.alerts.commit(
            batch_id, anomalies.select("event_id", "user_id", *_ALERT_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FeedsToAlerts(StreamingJob):
    """Run the detector end to end, from time-ordered CSV feeds to `alerts` with explanations.

    An event that is out of order for its user is still scored, though its features may be
    inaccurate. It is marked `arrived_late`, written to `late_events` and counted in `batch_report`.
    """

    max_batch_bytes = None

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        out_dir: str,
        model_path: str,
        cutoff: float | None = None,
        multiline: bool = False,
    ):
        super().__init__(spark, inbox, out_dir)
        self.multiline = multiline
        self.model = store.load(spark, model_path, cutoff)
        self.baselines = Baselines(spark, self.path("baselines"), "event_seq")
        self.quarantine = VersionedTable(spark, self.path("quarantine"))
        self.late_events = VersionedTable(spark, self.path("late_events"))
        self.batch_report = VersionedTable(spark, self.path("batch_report"))
        self.alerts = VersionedTable(spark, self.path("alerts"))

    def stream(self) -> DataFrame:
        return ingest.normalize_and_validate(self.arriving_feeds(self.multiline))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = ingest.stage(batch_df)
        first_seq = self.baselines.event_count(batch_id)
        events = materialize(
            ingest.assign_event_sequence(
                ingest.get_accepted_rows(validated_df), first_seq
            ),
            "events",
        )
        annotated_events, baseline = self.baselines.recall(events, batch_id)
        writes = [
            lambda: self.alerts.commit(
                batch_id, self._alerts_on(annotated_events, baseline)
            ),
            lambda: self.baselines.remember(events, batch_id),
            lambda: self.quarantine.commit(
                batch_id, ingest.get_rejected_rows(validated_df)
            ),
            lambda: self.late_events.commit(
                batch_id, annotated_events.filter("arrived_late")
            ),
            lambda: self.batch_report.commit(
                batch_id, count_late_events(annotated_events, batch_id)
            ),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_on(self, events: DataFrame, baseline: DataFrame | None) -> DataFrame:
        explanation = build_explanation().alias("explanation")
        return (
            detect(with_features(events, "event_seq", baseline), self.model)
            .filter("predicted_anomaly")
            .select(
                "user_id", "prior_count", *_ALERT_COLUMNS, explanation, "arrived_late"
            )
        )
