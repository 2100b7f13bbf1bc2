"""Queries that replay stored tables through the streaming jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatesight.functions.times import start_of_week
from gatesight.schema import FEATURES
from gatesight.sources import scratch
from gatesight.sources.feeds import APP
from gatesight.sources.tables import read_feeds, read_table, table_path
from gatesight.streaming import detector, monitors
from gatesight.streaming.corrections import AlertCorrections
from gatesight.streaming.job import StreamingJob
from gatesight.streaming.replay import replay_feeds, replay_periods, replay_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table incrementally from feed files that arrive out of order."""
    with _temporary_job(detector.Ingest, spark, multiline=True) as job:
        return replay_feeds(job, read_feeds(spark, data_dir))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for events that arrive in time order."""
    events = read_table(spark, data_dir, "access_events")
    with _temporary_job(detector.Features, spark) as job:
        featurized_events = replay_table(job, events, F.unix_seconds("event_ts"))
    return featurized_events.select(
        "event_id", "user_id", "event_ts", "source", *FEATURES
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score out-of-order featurized events with the saved forest model and return the alerts."""
    with _temporary_job(
        detector.Scoring, spark, table_path(data_dir, "forest_nodes")
    ) as job:
        return replay_table(job, read_table(spark, data_dir, "feature_rows"))


def stream_feeds_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end detector on time-ordered feeds and return alerts with explanations."""
    model_path = table_path(data_dir, "forest_nodes")
    with _temporary_job(
        detector.FeedsToAlerts, spark, model_path, multiline=True
    ) as job:
        alerts = replay_feeds(job, read_feeds(spark, data_dir), in_time_order=True)
    return alerts.drop("arrived_late")


def stream_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay weekly loads with late events and return each event's initial and final score."""
    events = read_table(spark, data_dir, "access_events")
    with _temporary_job(
        AlertCorrections, spark, table_path(data_dir, "forest_nodes")
    ) as job:
        return replay_periods(job, events, start_of_week("load_date"))


def stream_failed_signins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 24-hour windows with five or more failures in a stream of out-of-order sign-ins."""
    with _temporary_job(monitors.FailedSignIns, spark, multiline=True) as job:
        return replay_feeds(job, {APP: read_table(spark, data_dir, APP.table)})


def stream_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all loads, including late logins, and return the final impossible-travel alerts."""
    events = read_table(spark, data_dir, "access_events")
    with _temporary_job(monitors.TravelAlerts, spark) as job:
        return replay_table(job, events, F.unix_date("load_date"))


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts per source from events replayed in load date order."""
    events = read_table(spark, data_dir, "access_events")
    with _temporary_job(monitors.HourlyActivity, spark) as job:
        return replay_table(job, events, F.unix_date("load_date"))


def stream_seen_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resources each user has accessed, from events that arrive out of order."""
    with _temporary_job(monitors.SeenResources, spark) as job:
        return replay_table(job, read_table(spark, data_dir, "access_events"))


def stream_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 events by anomaly score from an out-of-order stream."""
    with _temporary_job(monitors.TopEvents, spark) as job:
        return replay_table(job, read_table(spark, data_dir, "scored_archive"))


@contextmanager
def _temporary_job(
    kind: type[StreamingJob], spark: SparkSession, *arguments: str, **options: bool
) -> Iterator[StreamingJob]:
    """Yield a job in scratch space. On exit, delete its input folder but keep its output tables."""
    out_dir = scratch.create_temp_folder(spark, "live")
    with scratch.scope():
        yield kind(
            spark,
            scratch.create_temp_folder(spark, "inbox"),
            out_dir,
            *arguments,
            **options
        )
