"""Tests for streaming jobs, covering mid-batch crash recovery and late-arriving events."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from gatesight.functions.times import start_of_week
from gatesight.schema import FOREST_NODE, FEATURIZED_EVENT, SCORED_EVENT, STORED_EVENT
from gatesight.sources import feeds
from gatesight.sources.tables import read_feeds, read_table, table_path
from gatesight.sources.versioned import VersionedTable
from gatesight.streaming import detector, monitors
from gatesight.streaming.baselines import Baselines
from gatesight.streaming.corrections import AlertCorrections
from gatesight.streaming.job import StreamingJob
from gatesight.streaming.replay import replay_feeds, replay_periods
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    time_at,
    run_duckdb_query,
    column,
    create_df,
    collect_records,
    scans_of,
    stopping_at,
    unreadable,
    write_table,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "out")


def write_input_batch(job: StreamingJob, rows: list[dict], schema: dict) -> None:
    input_dir = Path(job.inbox)
    write_table(input_dir / f"{len(list(input_dir.iterdir()))}.parquet", rows, schema)


def run_to_completion(job: StreamingJob) -> None:
    job.start().awaitTermination()


def crash_and_resume(job: StreamingJob) -> None:
    """Crash the job after all batch writes but before the checkpoint commit, then restart it."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise SimulatedCrash("stopped by the test")

    job.write_batch = write_and_crash
    with pytest.raises(Exception, match="stopped by the test"):
        run_to_completion(job)
    job.write_batch = write_batch
    run_to_completion(job)


def read_on_time_rows(job: StreamingJob) -> DataFrame:
    """Return the job's result, excluding rows flagged as late."""
    result_df = job.result()
    if "arrived_late" not in result_df.columns:
        return result_df
    return result_df.filter("NOT arrived_late").drop("arrived_late")


def assert_quarantined_once(job: StreamingJob, data_dir: str) -> None:
    """Assert that each rejected feed row is quarantined exactly once.

    Empty users and timestamps are expected to be null after the CSV round trip.
    """
    expected_df = job.spark.createDataFrame(
        run_duckdb_query("feed_rejects", data_dir)
    ).replace("", None)
    assert_same_rows(job.quarantine.read().drop("raw_row"), expected_df)


@pytest.mark.parametrize(
    ("job_class", "table", "schema", "statement"),
    [
        (detector.Features, "access_events", STORED_EVENT, "build_features"),
        (detector.Scoring, "feature_rows", FEATURIZED_EVENT, "stream_scoring"),
        (
            monitors.HourlyActivity,
            "access_events",
            STORED_EVENT,
            "stream_hourly_activity",
        ),
        (
            monitors.SeenResources,
            "access_events",
            STORED_EVENT,
            "stream_seen_resources",
        ),
        (monitors.TravelAlerts, "access_events", STORED_EVENT, "stream_travel_alerts"),
        (monitors.TopEvents, "scored_archive", SCORED_EVENT, "stream_top_events"),
    ],
    ids=[
        "features",
        "scoring",
        "hourly-activity",
        "seen-resources",
        "travel-alerts",
        "top-events",
    ],
)
def test_table_job_processes_rows_exactly_once_after_crash(
    spark, awkward_tables, awkward_dir, folders, job_class, table, schema, statement
):
    model_args = (
        [table_path(awkward_dir, "forest_nodes")]
        if job_class is detector.Scoring
        else []
    )
    job = job_class(spark, *folders, *model_args)
    rows = sorted(
        awkward_tables[table],
        key=lambda row: (row["event_ts"] or time_at(), row["event_id"]),
    )
    split_index = next(
        i
        for i in range(250, len(rows))
        if rows[i]["event_ts"] == rows[i - 1]["event_ts"]
    )

    write_input_batch(job, rows[:split_index][::-1], schema)
    run_to_completion(job)
    write_input_batch(job, rows[split_index:][::-1], schema)
    crash_and_resume(job)
    assert_same_rows(read_on_time_rows(job), run_duckdb_query(statement, awkward_dir))


def test_ingest_processes_feed_rows_exactly_once_after_crash(
    spark, awkward_dir, folders
):
    job = detector.Ingest(spark, *folders, multiline=True)
    feeds.write_csv(read_feeds(spark, awkward_dir), job.inbox)
    crash_and_resume(job)

    assert_same_rows(job.result(), run_duckdb_query("stream_ingest", awkward_dir))
    assert_quarantined_once(job, awkward_dir)


def test_detector_recovers_from_crash_between_baseline_and_alert_commits(
    spark, awkward_dir, folders
):
    model_path = table_path(awkward_dir, "forest_nodes")
    job = detector.FeedsToAlerts(spark, *folders, model_path, multiline=True)
    feeds.write_csv(read_feeds(spark, awkward_dir), job.inbox)
    with stopping_at(
        VersionedTable, "commit", lambda table, *_: table.path.endswith("alerts")
    ):
        run_to_completion(job)
    run_to_completion(job)

    assert_same_rows(
        read_on_time_rows(job), run_duckdb_query("stream_feeds_to_alerts", awkward_dir)
    )
    assert_quarantined_once(job, awkward_dir)


def test_features_are_consistent_across_baseline_snapshots(
    spark, awkward_tables, awkward_dir, folders
):
    job = detector.Features(spark, *folders)
    job.baselines.table.snapshot_every = 2
    rows = sorted(
        awkward_tables["access_events"],
        key=lambda row: (row["event_ts"] or time_at(), row["event_id"]),
    )
    for start in range(0, len(rows), 250):
        write_input_batch(job, rows[start : start + 250], STORED_EVENT)
        run_to_completion(job)

    assert job.baselines.table.snapshots.versions() == [1]
    assert_same_rows(
        read_on_time_rows(job), run_duckdb_query("build_features", awkward_dir)
    )


def test_late_logins_update_retract_and_add_travel_alerts(spark, folders):
    job = monitors.TravelAlerts(spark, *folders)

    def process_logins(*logins: tuple[int, str | None]) -> dict[int, int]:
        """Process a batch of logins and map each alert's event ID to the previous login's ID.

        Each login is a (minutes from midnight, country) pair. The offset is also its event ID.
        """
        rows = [
            {
                "event_id": minute_offset,
                "user_id": "ana",
                "source": "vpn",
                "event_ts": time_at(minutes=minute_offset),
                "country": country,
            }
            for minute_offset, country in logins
        ]
        write_input_batch(job, rows, STORED_EVENT)
        run_to_completion(job)
        return {
            row["event_id"]: row["previous_event_id"]
            for row in collect_records(job.result())
        }

    assert process_logins((-60, "NL"), (50, "JP")) == {50: -60}
    assert process_logins((-30, "BR")) == {-30: -60, 50: -30}
    assert process_logins((-10, None)) == {-30: -60}
    assert process_logins((169, "NL"), (289, "JP")) == {-30: -60, 169: 50}

    login_weeks_later = {
        "event_id": 9,
        "user_id": "ana",
        "source": "vpn",
        "event_ts": time_at(days=20),
    }
    write_input_batch(job, [login_weeks_later], STORED_EVENT)
    with unreadable([Path(job.logins.path), Path(job.verdicts.path)]):
        run_to_completion(job)


def failed_login_event(event_id: int, user_id: str = "ana", **offset: float) -> dict:
    event_ts = time_at(**offset)
    login_fields = {
        "source": "app",
        "status": "fail",
        "resource": "mail",
        "load_date": event_ts.date(),
    }
    return {
        "event_id": event_id,
        "user_id": user_id,
        "event_ts": event_ts,
    } | login_fields


def test_future_event_does_not_affect_other_users(spark, folders):
    job = detector.Features(spark, *folders)
    daily_events = [failed_login_event(day, days=day) for day in range(10)]
    write_input_batch(
        job, [*daily_events, failed_login_event(10, "bo", days=400)], STORED_EVENT
    )
    run_to_completion(job)
    bucket_by_user = dict(
        job.baselines.table.unfolded().select("user_id", "bucket").collect()
    )
    write_input_batch(job, [failed_login_event(11, days=9, hours=12)], STORED_EVENT)
    with unreadable(Path(job.baselines.path).rglob(f"bucket={bucket_by_user['bo']}")):
        run_to_completion(job)

    last_row = collect_records(job.result(), "event_id")[-1]
    assert (last_row["failed_attempt_count"], last_row["arrived_late"]) == (1, False)
    assert last_row["access_count_ratio"] == pytest.approx(9.5 / 10)


def test_late_events_are_retained_flagged_and_counted(spark, folders):
    job = detector.Features(spark, *folders)
    second_batch = [
        failed_login_event(1, days=1),
        failed_login_event(2, days=5),
        failed_login_event(4, days=5),
        failed_login_event(5, "bo"),
    ]
    for rows in ([failed_login_event(3, days=5)], second_batch):
        write_input_batch(job, rows, STORED_EVENT)
        run_to_completion(job)
    assert column(job.result(), "arrived_late", "event_id") == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert column(job.batch_report.read(), "late_count", "batch_no") == [0, 2]


def test_detector_records_late_events(spark, awkward_dir, folders):
    job = detector.FeedsToAlerts(
        spark, *folders, table_path(awkward_dir, "forest_nodes"), 0.0
    )
    for days in ([5], [4, 6]):
        rows = [
            {"username": "ana", "event_time": f"6/{day}/2025 9:0:0"} for day in days
        ]
        raw_feeds = {feed: create_df(spark, rows, feed.columns) for feed in feeds.FEEDS}
        feeds.write_csv(raw_feeds, job.inbox, mode="append")
        run_to_completion(job)
    assert column(job.result(), "arrived_late", "event_ts") == [True, False, False]
    assert column(job.late_events.read(), "event_seq") == [1]
    assert column(job.batch_report.read(), "late_count", "batch_no") == [0, 1]


def test_late_events_correct_alerts_without_reading_older_week_partitions(
    spark, folders, tmp_path
):
    # A single synthetic tree that isolates events preceded by exactly one recent failed attempt.
    split_fields = {"tree_no": 0, "feature": "failed_attempt_count"}
    nodes = [
        split_fields | {"node_no": 1, "threshold": 0.5, "sample_count": 256},
        split_fields | {"node_no": 3, "threshold": 1.5, "sample_count": 128},
        *(
            {"tree_no": 0, "node_no": node_no, "sample_count": count}
            for node_no, count in ((2, 128), (6, 1), (7, 127))
        ),
    ]
    job = AlertCorrections(
        spark, *folders, write_table(tmp_path / "nodes", nodes, FOREST_NODE)
    )
    initial_events = [
        failed_login_event(0, days=-30),
        failed_login_event(1, hours=50),
        failed_login_event(2, hours=51),
    ]
    write_input_batch(
        job, [*initial_events, failed_login_event(3, "bo", hours=50)], STORED_EVENT
    )
    run_to_completion(job)
    assert column(job.open_alerts(), "event_id") == [2]

    write_input_batch(
        job,
        [failed_login_event(4, hours=49), failed_login_event(5, "bo", hours=51)],
        STORED_EVENT,
    )
    with unreadable(
        min(Path(log.path).glob("monday_no=*")) for log in (job.events, job.scores)
    ):
        crash_and_resume(job)
    states = column(job.result(), "alert_state", "event_id")
    assert states == ["none", "raised", "withdrawn", "none", "none", "standing"]
    assert column(job.result().filter("arrived_late"), "event_id") == [4]
    assert column(job.open_alerts(), "event_id", "event_id") == [1, 5]
    assert column(job.batch_report.read(), "late_count", "batch_no") == [0, 1]


def test_backlog_is_processed_in_bounded_batches(spark, folders):
    job = monitors.HourlyActivity(spark, *folders)
    job.max_batch_bytes = 1
    for event_id in range(2):
        write_input_batch(job, [failed_login_event(event_id)], STORED_EVENT)
    run_to_completion(job)
    assert job.table.changes.versions() == [0, 1] and column(
        job.result(), "event_count"
    ) == [2]


def test_reading_flagged_events_does_not_rescan_baselines(spark, tmp_path):
    baselines = Baselines(spark, str(tmp_path), "event_id")
    previous_events = [failed_login_event(2, days=5), failed_login_event(3, "bo")]
    new_events = [
        failed_login_event(1, days=5),
        failed_login_event(4, days=5),
        failed_login_event(5, "bo", days=1),
        failed_login_event(6, "cy"),
    ]
    baselines.remember(create_df(spark, previous_events, STORED_EVENT), 0)
    flagged_df, baseline_df = baselines.recall(
        create_df(spark, new_events, STORED_EVENT), 1
    )

    assert not set(flagged_df.inputFiles()) & set(baseline_df.inputFiles())
    assert column(flagged_df, "arrived_late", "event_id") == [True, False, False, False]


def test_time_ordered_replay_scans_feed_once_and_delivers_all_rows(
    spark, awkward_dir, folders
):
    job = mock.Mock(spark=spark, inbox=folders[0])
    raw_feeds = read_feeds(spark, awkward_dir)
    with scans_of(spark, table_path(awkward_dir, "app_logs")) as scans:
        replay_feeds(job, raw_feeds, in_time_order=True)

    assert len(scans) == 1 and job.start.call_count == 3
    for feed, replayed_df in feeds.read_csv(spark, job.inbox, multiline=True).items():
        assert replayed_df.count() == raw_feeds[feed].count()


def test_replay_by_period_scans_table_once_and_delivers_all_rows(
    spark, awkward_dir, folders
):
    job = mock.Mock(spark=spark, inbox=folders[0])
    events_df = read_table(spark, awkward_dir, "access_events")
    week_start = start_of_week("load_date")
    with scans_of(spark, table_path(awkward_dir, "access_events")) as scans:
        replay_periods(job, events_df, week_start)

    assert (
        len(scans) == 1
        and job.start.call_count == events_df.select(week_start).distinct().count()
    )
    assert_same_rows(spark.read.parquet(job.inbox), events_df)
