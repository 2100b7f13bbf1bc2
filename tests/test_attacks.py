"""Test that injected attacks match their patterns and the backtest counts them correctly."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from gatesight.jobs.backtest import ATTACK_INJECTION_TABLES, backtest
from gatesight.plans.attacks import AttackInjector
from gatesight.queries.backtest import backtest_detection, plant_volume_exfil
from gatesight.queries.catalog import QUERIES
from gatesight.schema import EVENT, LABELS
from gatesight.sources.tables import STANDARD_TABLES, read_tables, table_path
from tests.awkward_data import APPS, WATCHED_PATHS
from tests.support import (
    START,
    create_arrow_table,
    force_skew_handling,
    assert_same_rows,
    column,
    create_df,
    collect_records,
    scans_of,
    write_data_folder,
    write_table,
)

ATTACK_MINUTE_OFFSETS = {
    "off_hours": [0, 2],
    "impossible_travel": [0, 10],
    "priv_escalation": list(range(0, 16, 2)),
    "volume_exfil": list(range(0, 15, 3)),
    "failed_storm": [*range(12), 13],
}
HOME_COUNTRIES = {"svc_backup": "JP", "ana": "NA"}

# Extra input tables and pattern-specific output columns for each injection query.
QUERY_SHAPES = {
    "off_hours": (["user_directory"], "country resource action status"),
    "impossible_travel": (["user_directory"], "home_country country"),
    "priv_escalation": (["watched_resources"], "resource action bytes"),
    "volume_exfil": ([], "resource action usual_bytes bytes"),
    "failed_storm": ([], "resource action status"),
}


@pytest.fixture(scope="module")
def written(session, awkward_dir, tmp_path_factory) -> dict[str, list[dict]]:
    tables = backtest(session, awkward_dir, str(tmp_path_factory.mktemp("backtest")))
    return {name: collect_records(table) for name, table in tables.items()}


@pytest.fixture(scope="module")
def attacks(
    written, awkward_tables
) -> dict[str, list[tuple[dict, list[dict], list[dict]]]]:
    """Group (schedule entry, ordered injected rows, victim's real events) tuples by pattern."""
    attacks_by_pattern = defaultdict(list)
    injected_rows = sorted(
        (r for r in written["labelled_events"] if r["origin"] == "planted"),
        key=lambda r: r["step"],
    )
    for entry in awkward_tables["attack_schedule"]:
        rows = [row for row in injected_rows if row["origin_id"] == entry["entry_id"]]
        victim_events = [
            e
            for e in awkward_tables["access_events"]
            if e["user_id"] == entry["user_id"] and e["event_ts"]
        ]
        if rows:
            attacks_by_pattern[entry["attack_pattern"]].append(
                (entry, rows, victim_events)
            )
    assert set(attacks_by_pattern) == set(ATTACK_MINUTE_OFFSETS)
    return attacks_by_pattern


@pytest.mark.parametrize("pattern", ATTACK_MINUTE_OFFSETS)
def test_injected_events_match_schedule(attacks, pattern):
    for entry, rows, victim_events in attacks[pattern]:
        start = rows[0]["event_ts"]
        assert start.date() == entry["attack_date"]
        minute_offsets = [
            (row["event_ts"] - start) / dt.timedelta(minutes=1) for row in rows
        ]
        assert minute_offsets == ATTACK_MINUTE_OFFSETS[pattern]
        assert {(r["user_id"], r["is_anomaly"], r["anomaly_type"]) for r in rows} == {
            (entry["user_id"], True, pattern)
        }
        if pattern == "off_hours":
            assert (start.hour, start.second) == (3, 0) and start.minute < 30
        else:
            assert (
                abs(
                    start.hour
                    - statistics.mean(e["event_ts"].hour for e in victim_events)
                )
                <= 2.5
            )


def test_injected_logins_use_expected_home_and_foreign_countries(attacks):
    for entry, (vpn_login, app_sign_in), _ in attacks["off_hours"]:
        assert (vpn_login["source"], vpn_login["country"], vpn_login["resource"]) == (
            "vpn",
            HOME_COUNTRIES.get(entry["user_id"]),
            None,
        )
        assert (app_sign_in["action"], app_sign_in["status"]) == ("auth", "success")
        assert app_sign_in["resource"] in APPS and app_sign_in["country"] is None
    for entry, (home_login, foreign_login), _ in attacks["impossible_travel"]:
        assert home_login["country"] == HOME_COUNTRIES.get(entry["user_id"])
        assert foreign_login["country"] in {"JP", "BR", "AU", "ZA"} - {
            home_login["country"]
        }


def test_failed_storm_ends_with_successful_sign_in(attacks):
    for _, rows, _ in attacks["failed_storm"]:
        assert [row["status"] for row in rows] == ["fail"] * 12 + ["success"]
    assert {
        row["resource"] for _, rows, _ in attacks["failed_storm"] for row in rows
    } == set(APPS)


def test_file_attacks_are_derived_from_victim_history(attacks):
    for _, rows, victim_events in attacks["priv_escalation"]:
        assert {row["action"] for row in rows} == {"delete"}
        assert {row["resource"] for row in rows} <= set(WATCHED_PATHS) - {
            e.get("resource") for e in victim_events
        }
        assert {row["bytes"] for row in rows} <= {e.get("bytes") for e in victim_events}
    for _, rows, victim_events in attacks["volume_exfil"]:
        baseline_bytes = max(
            1,
            statistics.mean(
                e["bytes"] for e in victim_events if e.get("bytes") is not None
            ),
        )
        assert all(
            40 * baseline_bytes - 1 < row["bytes"] <= 60 * baseline_bytes
            for row in rows
        )
        assert {row["resource"] for row in rows} <= {
            e["resource"] for e in victim_events if e["source"] == "file"
        }


def test_every_schedule_entry_is_injected_or_reported_as_skipped(
    written, attacks, awkward_tables
):
    injected_ids = [
        entry["entry_id"]
        for pattern_attacks in attacks.values()
        for entry, _, _ in pattern_attacks
    ]
    skipped_ids = [entry["entry_id"] for entry in written["skipped_entries"]]
    reasons = Counter(entry["reason"] for entry in written["skipped_entries"])

    assert sorted(injected_ids + skipped_ids) == list(
        range(len(awkward_tables["attack_schedule"]))
    )
    assert (reasons["unknown_pattern"], reasons["unknown_user"]) == (2, 10)
    assert (reasons["missing_date"], reasons["after_last_event"]) == (1, 5)
    assert reasons["no_unused_resource"] >= 1


def test_stored_events_are_unchanged_and_event_seq_is_chronological(
    written, awkward_tables
):
    events = sorted(written["labelled_events"], key=lambda row: row["event_seq"])
    stored = {
        r["origin_id"]: [r[name] for name in EVENT]
        for r in events
        if r["origin"] == "stored"
    }
    sort_keys = [
        (
            r["event_ts"] is None,
            r["event_ts"] or START,
            r["origin"] == "planted",
            r["origin_id"],
            r["step"],
        )
        for r in events
    ]

    assert stored == {
        e["event_id"]: [e.get(name) for name in EVENT]
        for e in awkward_tables["access_events"]
    }
    assert [row["event_seq"] for row in events] == list(range(len(events)))
    assert sort_keys == sorted(sort_keys)


def test_catch_report_counts_only_injected_rows(written):
    ranked = sorted(
        written["scored"], key=lambda row: (-row["anomaly_score"], row["event_seq"])
    )
    assert len(written["catch_report"]) == len(ATTACK_MINUTE_OFFSETS)
    for report_row in written["catch_report"]:
        group_key = ("planted", report_row["attack_pattern"])
        injected_rows = [
            row for row in ranked if (row["origin"], row["anomaly_type"]) == group_key
        ]
        detected_rows = [row for row in injected_rows if row in ranked[:200]]
        flagged_ids = [
            row["origin_id"] for row in injected_rows if row["predicted_anomaly"]
        ]
        assert report_row == {
            "attack_pattern": report_row["attack_pattern"],
            "attack_count": len({row["origin_id"] for row in injected_rows}),
            "planted_count": len(injected_rows),
            "caught_top_200": len(detected_rows),
            "flagged_count": len(flagged_ids),
            "attacks_flagged": len(set(flagged_ids)),
            "detection_rate": len(detected_rows) / len(injected_rows),
        }


def test_injection_is_deterministic_across_row_order_and_slicing(
    spark, written, awkward_tables
):
    reversed_dfs = (
        create_df(spark, reversed(awkward_tables[name]), STANDARD_TABLES[name])
        for name in ATTACK_INJECTION_TABLES
    )
    with force_skew_handling(spark):
        rerun_df = AttackInjector(*reversed_dfs).all_patterns()
    generated_columns = ("step", "event_ts", "country", "resource", "action", "bytes")
    expected = {
        (r["origin_id"], *(r[name] for name in generated_columns))
        for r in written["labelled_events"]
        if r["origin"] == "planted"
    }
    assert {
        (r["entry_id"], *(r[name] for name in generated_columns))
        for r in collect_records(rerun_df)
    } == expected


@pytest.mark.parametrize("pattern", ATTACK_MINUTE_OFFSETS)
def test_injection_query_runs_with_only_required_tables(
    spark, attacks, awkward_tables, tmp_path, pattern
):
    extra_tables, pattern_columns = QUERY_SHAPES[pattern]
    for name in ("access_events", "attack_schedule", *extra_tables):
        write_table(
            tmp_path / f"{name}.parquet", awkward_tables[name], STANDARD_TABLES[name]
        )
    injected_df = QUERIES[f"plant_{pattern}"](spark, str(tmp_path))

    types = {"entry_id": "bigint", "step": "int", "offset_minutes": "int", **EVENT}
    types |= {"home_country": "string", "usual_bytes": "double"}
    columns = f"entry_id step user_id event_ts offset_minutes source {pattern_columns}".split() + list(
        LABELS
    )
    expected = []
    for entry, rows, victim_events in attacks[pattern]:
        sizes = [e["bytes"] for e in victim_events if e.get("bytes") is not None] or [1]
        victim = {
            "home_country": HOME_COUNTRIES.get(entry["user_id"]),
            "entry_id": entry["entry_id"],
        }
        victim["usual_bytes"] = max(1.0, statistics.fmean(sizes))
        expected += [
            row | victim | {"offset_minutes": n}
            for row, n in zip(rows, ATTACK_MINUTE_OFFSETS[pattern])
        ]
    assert_same_rows(
        injected_df,
        create_arrow_table(expected, {name: types[name] for name in columns}),
    )


def test_skipped_attacks_query_matches_backtest_output(spark, written, awkward_dir):
    expected = sorted(written["skipped_entries"], key=lambda entry: entry["entry_id"])
    assert (
        collect_records(QUERIES["skipped_attacks"](spark, awkward_dir), "entry_id")
        == expected
    )


def test_volume_exfil_action_distribution_and_byte_range(spark, tmp_path):
    events = [
        {
            "event_id": 1,
            "user_id": "ana",
            "event_ts": START,
            "source": "file",
            "bytes": 0,
        }
    ]
    entry = {
        "attack_pattern": "volume_exfil",
        "user_id": "ana",
        "attack_date": START.date(),
    }
    schedule = [entry | {"entry_id": entry_id} for entry_id in range(1_000)]
    data_dir = write_data_folder(
        tmp_path, access_events=events, attack_schedule=schedule
    )
    injected_events = plant_volume_exfil(spark, data_dir).toArrow()

    assert Counter(column(injected_events, "action")) == pytest.approx(
        {"read": 3_500, "write": 1_000, "delete": 500}, abs=100
    )
    assert set(column(injected_events, "bytes")) == set(range(40, 60))


def test_backtest_without_events_reports_zero_detection_rates(spark, eventless_dir):
    assert (
        column(backtest_detection(spark, eventless_dir), "detection_rate") == [0.0] * 5
    )


def test_all_patterns_scans_events_only_for_apps_and_two_victim_sets(
    spark, awkward_dir
):
    injector = AttackInjector(
        *read_tables(spark, awkward_dir, *ATTACK_INJECTION_TABLES)
    )
    with scans_of(spark, table_path(awkward_dir, "access_events")) as scans:
        injector.all_patterns()
    assert len(scans) == 3
