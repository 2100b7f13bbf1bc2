"""Tests for the eight features: brute-force comparisons and edge cases."""

import datetime as dt
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gatesight.jobs import features as jobs
from gatesight.jobs.daily import get_changed_features
from gatesight.plans import history
from gatesight.plans.features import (
    compute_incremental_features,
    build_feature_table,
    with_features,
)
from gatesight.schema import FEATURES, STORED_EVENT, to_ddl
from gatesight.sources import upsert
from tests import awkward_data, brute_force
from tests.support import (
    assert_same_rows,
    time_at,
    run_duckdb_query,
    create_df,
    collect_records,
    stopping_at,
    unreadable,
    write_table,
)


def event(timestamp: dt.datetime, **overrides) -> dict:
    return {"event_ts": timestamp, "source": "app", **overrides}


def login_event(timestamp: dt.datetime, country: str | None) -> dict:
    return event(timestamp, source="vpn", country=country)


def transfer_events(*sizes: int | None) -> list[dict]:
    return [event(time_at(), source="file", bytes=size) for size in sizes]


def daily_events_at(hour: int, days: int) -> list[dict]:
    return [event(time_at(days=day, hours=hour)) for day in range(-days, 0)]


# Each case is (events for one user, feature name, expected value for the last event).
EDGE_CASES = {
    "four earlier events are too few": (
        daily_events_at(9, 4) + [event(time_at(hours=3))],
        "hour_deviation",
        0,
    ),
    "equal hours spread by half an hour": (
        daily_events_at(9, 5) + [event(time_at(hours=3))],
        "hour_deviation",
        12,
    ),
    "hours do not wrap at midnight": (
        daily_events_at(23, 5) + [event(time_at())],
        "hour_deviation",
        46,
    ),
    "a quiet day has ratio zero": (
        daily_events_at(9, 5) + [event(time_at(days=9))],
        "access_count_ratio",
        0,
    ),
    "a failure 24 hours ago counts": (
        [event(time_at(), status="fail"), event(time_at(days=1))],
        "failed_attempt_count",
        1,
    ),
    "a failure a microsecond older does not": (
        [event(time_at(), status="fail"), event(time_at(days=1, microseconds=1))],
        "failed_attempt_count",
        0,
    ),
    "of simultaneous failures only earlier ids count": (
        [event(time_at(), status="fail")] * 3,
        "failed_attempt_count",
        2,
    ),
    "today begins at midnight": (
        daily_events_at(9, 5)
        + [
            event(time_at(seconds=-1), resource="a"),
            event(time_at(), resource="b"),
            event(time_at(hours=23)),
        ],
        "distinct_resources_ratio",
        1,
    ),
    "a move within two hours": (
        [login_event(time_at(), "NL"), login_event(time_at(seconds=7_199), "NA")],
        "geo_change_score",
        2,
    ),
    "a move after exactly two hours": (
        [login_event(time_at(), "NL"), login_event(time_at(hours=2), "nl")],
        "geo_change_score",
        1,
    ),
    "an unknown country is not looked past": (
        [
            login_event(time_at(), "NL"),
            login_event(time_at(), None),
            login_event(time_at(), "JP"),
        ],
        "geo_change_score",
        0,
    ),
    "only transfers warm up the byte baseline": (
        daily_events_at(9, 5) + transfer_events(1, 1, 1, 1, None, 90),
        "bytes_ratio",
        1,
    ),
    "the usual size is at least one byte": (
        transfer_events(0, 0, -1, 0, 0, 90),
        "bytes_ratio",
        90,
    ),
    "byte totals may pass 64 bits": (
        transfer_events(*[2**62] * 5, 2**61),
        "bytes_ratio",
        0.5,
    ),
    "apps and paths share one name space": (
        [event(time_at(), resource="x"), event(time_at(), source="file", resource="x")],
        "is_first_time_resource",
        0,
    ),
    "a first event can be a first touch": (
        [event(time_at(), resource="")],
        "is_first_time_resource",
        1,
    ),
    "logins count as history without the action": (
        [
            login_event(time_at(), "NL"),
            event(time_at(), action="auth"),
            event(time_at(), action="auth"),
        ],
        "is_rare_action",
        0.5,
    ),
    "times before 1970 work alike": (
        [event(time_at(days=-30_000, hours=9))] * 5
        + [event(time_at(days=-30_000, hours=10))],
        "hour_deviation",
        2,
    ),
}


@pytest.fixture(scope="module")
def last_events(session) -> dict[str, dict]:
    events = [
        row | {"user_id": case}
        for case, (rows, _, _) in EDGE_CASES.items()
        for row in rows
    ]
    events_with_ids = [
        row | {"event_id": event_id} for event_id, row in enumerate(events)
    ]
    feature_rows = collect_records(
        build_feature_table(create_df(session, events_with_ids, STORED_EVENT)),
        "event_id",
    )
    return {row["user_id"]: row for row in feature_rows}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_feature_edge_case(last_events, case):
    _, feature, expected = EDGE_CASES[case]
    assert last_events[case][feature] == expected


def assert_matches_brute_force(
    feature_table, events: list[dict], expected_ids: set[int] | None = None
):
    expected = brute_force.features(events)
    actual = {
        row["event_id"]: {name: row[name] for name in FEATURES}
        for row in collect_records(feature_table)
    }
    assert set(actual) == (
        set(expected) if expected_ids is None else expected_ids & set(expected)
    )
    for event_id, features in actual.items():
        assert features == pytest.approx(expected[event_id])


def test_features_match_brute_force_when_user_history_is_split(spark, large_scale):
    events = awkward_data.events(seed=11)
    assert_matches_brute_force(
        build_feature_table(create_df(spark, events, STORED_EVENT)), events
    )


def test_features_are_unaffected_by_task_retries(spark, large_scale):
    @F.arrow_udf("bigint")
    def fail_first_attempt(ids: pa.Array) -> pa.Array:
        task_context = TaskContext.get()
        if task_context.partitionId() % 2 == 0 and task_context.attemptNumber() == 0:
            raise OSError("lost by the test")
        return ids

    events = awkward_data.events(200, seed=13)
    flaky_df = create_df(spark, events, STORED_EVENT).withColumn(
        "event_id", fail_first_attempt("event_id")
    )
    features_df = build_feature_table(flaky_df).withColumn(
        "event_id", fail_first_attempt("event_id")
    )
    assert_matches_brute_force(features_df, events)


def test_aggregated_baseline_is_equivalent_to_raw_history(spark, large_scale):
    timestamped_events = [
        row for row in awkward_data.events(1_500, seed=12) if row["event_ts"]
    ]
    events = sorted(
        timestamped_events, key=lambda row: (row["event_ts"], row["event_id"])
    )
    split_index = next(
        n
        for n in range(1_200, len(events))
        if events[n]["event_ts"] == events[n - 1]["event_ts"]
    )
    old_events = events[:split_index]
    new_events = events[split_index:]
    baseline_df = history.build_baseline(create_df(spark, old_events, STORED_EVENT))

    assert baseline_df.count() < len(old_events) / 2
    features_df = with_features(
        create_df(spark, new_events, STORED_EVENT), "event_id", baseline_df
    )
    assert_matches_brute_force(
        features_df, events, {row["event_id"] for row in new_events}
    )


def test_feature_job_accounts_for_all_rows_and_overwrites_output(spark, tmp_path):
    events = awkward_data.events(60)
    out_dir = str(tmp_path / "out")
    jobs.build_features(
        spark,
        write_table(tmp_path / "old", awkward_data.events(90, seed=3), STORED_EVENT),
        out_dir,
    )
    outputs = jobs.build_features(
        spark, write_table(tmp_path / "new", events, STORED_EVENT), out_dir
    )

    assert_matches_brute_force(spark.read.parquet(f"{out_dir}/features"), events)
    assert outputs["features"].count() + outputs["unattributed"].count() == len(events)
    assert outputs["feature_report"].count() == len(FEATURES)


def test_rerunning_interrupted_refresh_matches_full_build(
    spark, awkward_tables, awkward_dir, tmp_path
):
    events = awkward_tables["access_events"]
    store_path = f"{awkward_dir}/access_events.parquet"
    latest_load_date = max(row["load_date"] for row in events)
    earlier_events = [row for row in events if row["load_date"] < latest_load_date]
    out_dir = tmp_path / "out"
    jobs.build_features(
        spark,
        write_table(tmp_path / "earlier", earlier_events, STORED_EVENT),
        str(out_dir),
    )

    with stopping_at(upsert, "_apply"):
        jobs.refresh_features(spark, store_path, str(out_dir))
    # Simulate the worst case: a crash after deleting a partition's files but before replacing them.
    for partition_file in max((out_dir / "features").glob("event_week=*")).iterdir():
        partition_file.unlink()
    for _ in range(2):
        jobs.refresh_features(spark, store_path, str(out_dir))

    stored_df = spark.read.parquet(str(out_dir / "features")).drop("event_week")
    assert_same_rows(stored_df, run_duckdb_query("build_features", awkward_dir))


def test_daily_loads_skip_historical_partitions_and_match_full_build(spark, tmp_path):
    events = [
        row
        | {
            "event_id": 1_000 * batch + n,
            "event_ts": row["event_ts"] + dt.timedelta(16 * batch),
        }
        for batch in range(2)
        for n, row in enumerate(awkward_data.events(150, seed=batch))
        if row["event_ts"]
    ]
    for row in events:
        row["load_date"] = row["event_ts"].date() + dt.timedelta(
            days=1 + row["event_id"] % 3
        )
    future_event = event(
        time_at(days=24),
        event_id=5_000,
        user_id="svc_backup",
        load_date=time_at().date(),
    )
    store_path = tmp_path / "store"
    out_dir = str(tmp_path / "out")

    def append_events(rows: list[dict]) -> None:
        writer = create_df(spark, rows, STORED_EVENT).coalesce(1).write
        writer.parquet(str(store_path), "append", "load_date")

    def assert_load_matches_brute_force(day: int) -> None:
        stored_df = spark.read.schema(to_ddl(STORED_EVENT)).parquet(str(store_path))
        changed_features = get_changed_features(
            stored_df, time_at(days=day).date(), out_dir
        ).toArrow()
        loaded_ids = {
            e["event_id"] for e in events if e["load_date"] == time_at(days=day).date()
        }
        assert loaded_ids and changed_features.num_rows
        assert_matches_brute_force(
            changed_features,
            events,
            loaded_ids | set(changed_features["event_id"].to_pylist()),
        )

    events.append(future_event)
    append_events(events)
    assert_load_matches_brute_force(19)
    with unreadable(sorted(store_path.glob("load_date=*"))[:10]):
        assert_load_matches_brute_force(20)
        assert_load_matches_brute_force(27)

    events.append(future_event | {"event_id": 5_001, "event_ts": time_at()})
    append_events(events[-1:])
    assert_load_matches_brute_force(27)


def test_weekly_baselines_are_merged_before_computing_features(spark):
    events = [
        event(time_at(weeks=n), event_id=n, user_id="ana", resource="mail")
        for n in range(12)
    ]
    events_df = create_df(spark, events, STORED_EVENT).withColumn(
        "week", F.col("event_id")
    )
    weekly_baselines_df = history.build_historical_baseline(
        events_df.filter("week < 10"), ["week"]
    )
    with mock.patch(
        "gatesight.plans.features.with_features", wraps=with_features
    ) as with_features_spy:
        changed_df = compute_incremental_features(
            events_df.filter("week >= 10"), F.col("week") == 11, weekly_baselines_df
        )

    assert with_features_spy.call_args.args[2].count() == 1
    assert_matches_brute_force(changed_df, events, {11})


def test_baseline_aggregation_finds_latest_login_without_sort(spark, capsys):
    logins = [(-1, 2**63 - 1, "NL"), (0, -(2**63), "NL"), (0, -5, "NL"), (0, -6, "JP")]
    events = [
        event(
            time_at(microseconds=micros),
            event_id=event_id,
            user_id="ana",
            source="vpn",
            country=country,
        )
        for micros, event_id, country in logins
    ]
    baseline_df = history.build_historical_baseline(
        create_df(spark, events, STORED_EVENT)
    )
    baseline_df.explain()
    assert "Sort" not in capsys.readouterr().out

    latest_login = (
        history.merge_historical_baselines(baseline_df).agg(F.max("login")).first()[0]
    )
    assert tuple(latest_login) == (time_at().timestamp() * 10**6, -5, "NL")
