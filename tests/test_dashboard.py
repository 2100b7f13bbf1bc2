"""Edge-case tests for dashboard explanations, histogram bins and filters."""

import datetime as dt
import math
from unittest import mock

import pytest

from gatesight.jobs.dashboard import investigate_view, refresh_dashboard
from gatesight.jobs.detect import detect_anomalies
from gatesight.model import scoring
from gatesight.model.forest import ForestSettings
from gatesight.plans import explain, triage, views
from gatesight.queries.dashboard import score_histogram
from gatesight.schema import FEATURIZED_EVENT, SAVED_VIEW, SCORED_EVENT
from gatesight.sources.tables import table_path
from tests.support import (
    START,
    assert_same_rows,
    time_at,
    run_duckdb_query,
    column,
    create_df,
    collect_records,
    scans_of,
    unreadable,
    write_data_folder,
    write_table,
)

UNFILTERED_VIEW = {"view_id": 1, "flagged_only": False, "show_labels": True}


def create_archive_df(spark, rows: list[dict]):
    defaults = {
        "user_id": "ana",
        "event_ts": START,
        "source": "app",
        "anomaly_score": 0.5,
        "predicted_anomaly": True,
    }
    return create_df(
        spark,
        [defaults | {"event_id": n} | row for n, row in enumerate(rows)],
        SCORED_EVENT,
    )


def test_explanations_round_half_up_without_scientific_notation(spark):
    rows = [
        {"hour_deviation": 2.0, "bytes_ratio": 5.0, "is_rare_action": 0.9},
        {"hour_deviation": 2.25, "bytes_ratio": 6.5, "failed_attempt_count": 5},
        {"bytes_ratio": 1e20, "access_count_ratio": 12_345_678.0},
    ]
    assert column(
        explain.explanations(create_archive_df(spark, rows)), "explanation", "event_id"
    ) == [
        "No single feature dominates — flagged by the combination.",
        "This event was flagged because the user login hour is 2.3σ from their norm; "
        "transferred 7× their usual bytes; 5 failed auth attempts in 24h.",
        f"This event was flagged because the user transferred {10**20}× their usual bytes; "
        "12345678.0× their normal activity rate.",
    ]


def test_top_deviations_break_ties_by_feature_order(spark):
    tied_features = {
        "hour_deviation": 2.0,
        "bytes_ratio": 4.0,
        "geo_change_score": 1.0,
        "is_rare_action": 1.0,
    }
    deviations_df = explain.top_deviations(
        create_archive_df(spark, [tied_features, {"hour_deviation": 1.0}])
    )
    assert column(deviations_df, "feature", "deviation_rank") == [
        "hour_deviation",
        "bytes_ratio",
        "geo_change_score",
    ]


@pytest.mark.parametrize(
    ("scores", "filled_bins"),
    [
        ([0.125, 0.25, math.nextafter(0.25, 1), 0.75], {1: 1, 8: 1, 9: 1, 40: 1}),
        ([0.5, 0.5], {1: 2}),
        ([0.5, math.nextafter(0.5, 1)], {1: 1, 21: 1}),
    ],
    ids=["on-edges", "all-equal", "one-step-apart"],
)
def test_histogram_bins_include_upper_edge(spark, scores, filled_bins):
    scored_df = create_archive_df(spark, [{"anomaly_score": score} for score in scores])
    bins = collect_records(
        views.Panels(
            scored_df, create_df(spark, [UNFILTERED_VIEW], SAVED_VIEW)
        ).score_histograms()
    )
    counts = {row["bin_no"]: row["event_count"] for row in bins}
    assert counts == dict.fromkeys(range(1, 41), 0) | filled_bins


def test_dashboard_job_writes_all_panels_in_five_scans(spark, awkward_dir, tmp_path):
    input_paths = [
        table_path(awkward_dir, name) for name in ("scored_archive", "analyst_views")
    ]
    with scans_of(spark, input_paths[0]) as scans:
        outputs = refresh_dashboard(spark, *input_paths, str(tmp_path))
    assert len(scans) == 5
    panel_queries = {
        "ranked_table": "refresh_dashboard",
        "reasons": "view_reasons",
        "headline_report": "kpi_summary",
        "filter_choices": "filter_domains",
        "score_histograms": "score_histogram",
        "label_counts": "view_label_counts",
    }
    for panel, query_name in panel_queries.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / panel)),
            run_duckdb_query(query_name, awkward_dir),
        )

    event_detail_df = spark.createDataFrame(
        run_duckdb_query("event_detail", awkward_dir)
    )
    detail_queries = {
        "opened_events": "explanations",
        "opened_features": "feature_vs_normal",
    }
    for panel, query_name in detail_queries.items():
        expected_df = event_detail_df.join(
            spark.createDataFrame(run_duckdb_query(query_name, awkward_dir)), "event_id"
        )
        assert_same_rows(outputs[panel], expected_df.select(outputs[panel].columns))


@pytest.mark.parametrize("pushed_views", [1, 2], ids=["shared-bounds", "each-view"])
def test_view_filters_are_pushed_down_to_scan(
    spark, awkward_tables, tmp_path, monkeypatch, pushed_views
):
    monkeypatch.setattr(views, "MAX_PUSHED_VIEWS", pushed_views)
    saved_views = [
        UNFILTERED_VIEW
        | {"view_id": day, "min_score": day / 40}
        | {"date_from": dt.date(2025, 2, day), "date_to": dt.date(2025, 2, day + 2)}
        for day in (10, 18)
    ]
    scored_rows = awkward_tables["scored_archive"]
    data_dir = write_data_folder(
        tmp_path, scored_archive=scored_rows, analyst_views=saved_views
    )
    with scans_of(spark, table_path(data_dir, "scored_archive")) as scans:
        assert_same_rows(
            score_histogram(spark, data_dir),
            run_duckdb_query("score_histogram", data_dir),
        )
    predicates = ("LessThan(event_ts", "GreaterThanOrEqual(anomaly_score")
    assert len(scans) == 2 and all(
        predicate in scan for scan in scans for predicate in predicates
    )


def test_investigate_view_writes_panels_for_saved_view(spark, awkward_dir, tmp_path):
    input_paths = [
        table_path(awkward_dir, name) for name in ("scored_archive", "analyst_views")
    ]
    outputs = investigate_view(spark, *input_paths, 2, str(tmp_path))
    expected_df = spark.createDataFrame(
        run_duckdb_query("refresh_dashboard", awkward_dir)
    ).filter("view_id = 2")
    assert_same_rows(
        outputs["ranked_table"].drop("view_id"), expected_df.drop("view_id")
    )
    third_event_id = column(expected_df, "event_id", "view_rank")[2]
    assert column(outputs["opened_events"], "event_id") == [third_event_id]
    assert set(column(outputs["panels"], "panel")) == {
        "ranked",
        "why",
        "summary",
        "histogram",
    }
    with pytest.raises(LookupError):
        investigate_view(spark, *input_paths, 99, str(tmp_path))


def test_scored_output_prunes_week_partitions_and_breaks_ties_numerically(
    spark, tmp_path
):
    rows = [
        {
            "event_seq": n,
            "event_id": str(n),
            "user_id": "ana",
            "source": "app",
            "event_ts": timestamp,
        }
        for n, timestamp in (
            (1, time_at(days=-9)),
            (999_999, time_at()),
            (1_000_000, time_at()),
        )
    ]
    schema = FEATURIZED_EVENT | {"event_id": "string", "event_seq": "bigint"}
    features_path = write_table(tmp_path / "features", rows, schema)
    with mock.patch.object(
        scoring, "mean_path_lengths", wraps=scoring.mean_path_lengths
    ) as path_lengths_spy:
        scored_df = detect_anomalies(
            spark, features_path, str(tmp_path), ForestSettings(2)
        )["scored"]
    assert path_lengths_spy.call_count == 1
    assert column(triage.user_timeline(scored_df), "top_event_id", "event_date") == [
        "1",
        "999999",
    ]

    single_day_filter = triage.Investigation(
        date_from=START.date(), date_to=START.date()
    )
    with unreadable([min((tmp_path / "scored").glob("event_week=*"))]):
        partitioned_df = spark.read.schema(scored_df.schema).parquet(
            str(tmp_path / "scored")
        )
        listed_df = views.Panels(
            partitioned_df, views.investigation_to_view(spark, single_day_filter)
        ).listed_events()
        for result_df in (
            triage.investigate(partitioned_df, single_day_filter),
            listed_df,
        ):
            assert column(result_df, "event_id", "view_rank") == ["999999", "1000000"]


def test_opened_events_supports_large_selected_rank(spark, large_scale):
    scored_df = create_archive_df(
        spark, [{"anomaly_score": 0.3 + n % 2 / 10} for n in range(3_000)]
    )
    views_df = create_df(
        spark, [UNFILTERED_VIEW | {"selected_rank": 1_502}], SAVED_VIEW
    )
    assert column(views.Panels(scored_df, views_df).opened_events(), "event_id") == [2]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [3, 0, 1, 2]),
        ({"user_id": "ana "}, [2]),
        ({"source": "vpn"}, [1]),
        ({"date_from": START.date(), "date_to": START.date()}, [1, 2]),
        ({"date_from": dt.date(2030, 1, 1)}, [3, 0, 1, 2]),
        ({"min_score": 0.7}, [3]),
        ({"flagged_only": True, "show_labels": False}, [0, 1, 2]),
    ],
)
def test_investigate_applies_each_filter(spark, filters, expected):
    rows = [
        {"event_ts": time_at(seconds=-1)},
        {"source": "vpn"},
        {"user_id": "ana ", "event_ts": time_at(days=1, seconds=-1)},
        {"event_ts": time_at(days=1), "anomaly_score": 0.7, "predicted_anomaly": False},
    ]
    result_df = triage.investigate(
        create_archive_df(spark, rows), triage.Investigation(**filters)
    )
    assert column(result_df, "event_id", "view_rank") == expected
    assert ("anomaly_type" in result_df.columns) == filters.get("show_labels", True)
