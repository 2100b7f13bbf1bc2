"""Tests for the isolation forest training jobs, checked against a reference implementation."""

import datetime as dt
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from gatesight.jobs import end_to_end, retraining
from gatesight.jobs.detect import attribute_scores, score_load
from gatesight.jobs.ingest import IngestOptions
from gatesight.model import store
from gatesight.model.forest import ForestSettings
from gatesight.model.training import fit_many
from gatesight.model.trees import expected_path_length
from gatesight.plans import tuning
from gatesight.queries import detection
from gatesight.schema import FEATURES, FEATURIZED_EVENT, SCORED_EVENT
from gatesight.sources import feeds
from gatesight.sources.tables import read_feeds, table_path
from gatesight.sources.versioned import VersionedTable, date_to_version
from tests import awkward_data, brute_force
from tests.brute_force import (
    assert_scores_agree,
    compute_reference_scores,
    to_feature_matrix,
)
from tests.support import (
    START,
    assert_same_rows,
    time_at,
    run_duckdb_query,
    column,
    create_df,
    collect_records,
    stopping_at,
    write_table,
)


def assert_top_percent_is_flagged(scored_rows: list[dict]) -> None:
    scores = np.array([row["anomaly_score"] for row in scored_rows])
    assert ((0 < scores) & (scores <= 1)).all()
    assert [row["predicted_anomaly"] for row in scored_rows] == list(
        scores > np.percentile(scores, 99)
    )


def read_sample_rows(sample_data, table_name: str) -> list[dict]:
    return collect_records(
        pq.read_table(sample_data / "sf0.01" / f"{table_name}.parquet"), "event_id"
    )


def test_detection_matches_reference_forest(spark, sample_data):
    rows = read_sample_rows(sample_data, "feature_rows")
    result_df = detection.detect_anomalies(spark, str(sample_data / "sf0.01"))
    scored_rows = collect_records(result_df, "event_id")

    assert result_df.dtypes == list(SCORED_EVENT.items())
    assert [
        {name: row[name] for name in FEATURIZED_EVENT} for row in scored_rows
    ] == rows
    assert_top_percent_is_flagged(scored_rows)
    assert_scores_agree(
        [row["anomaly_score"] for row in scored_rows],
        compute_reference_scores(to_feature_matrix(rows), to_feature_matrix(rows)),
    )


def test_saved_model_scores_new_events_with_training_cutoff(spark, sample_data):
    train_matrix, test_matrix = (
        to_feature_matrix(read_sample_rows(sample_data, name))
        for name in ("scored_archive", "feature_rows")
    )
    scored_rows = collect_records(
        detection.score_new_events(spark, str(sample_data / "sf0.01")), "event_id"
    )

    assert_scores_agree(
        [row["anomaly_score"] for row in scored_rows],
        compute_reference_scores(train_matrix, test_matrix),
    )
    (cutoff,) = {row["cutoff"] for row in scored_rows}
    assert cutoff == pytest.approx(
        np.percentile(compute_reference_scores(train_matrix, train_matrix), 99),
        abs=0.02,
    )
    assert all(
        row["predicted_anomaly"] == (row["anomaly_score"] > cutoff)
        for row in scored_rows
    )


def test_pipeline_resumes_from_first_incomplete_stage(spark, awkward_dir, tmp_path):
    raw_dir = str(tmp_path / "raw")
    out_dir = tmp_path / "out"
    feeds.write_csv(read_feeds(spark, awkward_dir), raw_dir)
    run_pipeline = partial(
        end_to_end.feeds_to_scores, intake=IngestOptions(multiline=True)
    )
    with pytest.raises(ValueError, match="needs stage 'ingest'"):
        run_pipeline(spark, raw_dir, str(out_dir), stage="detect")
    with stopping_at(store, "save"):
        run_pipeline(spark, raw_dir, str(out_dir))
    completed_files = set(out_dir.glob("**/*.parquet"))
    resumed_output = run_pipeline(spark, raw_dir, str(out_dir))["ranked"].toArrow()

    assert completed_files < set(out_dir.glob("**/*.parquet"))
    assert_same_rows(resumed_output, detection.feeds_to_scores(spark, awkward_dir))
    ranked_rows = collect_records(resumed_output, "score_rank")
    assert [row["score_rank"] for row in ranked_rows] == list(
        range(1, len(ranked_rows) + 1)
    )
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (-row["anomaly_score"], row["event_seq"])
    )
    assert_top_percent_is_flagged(ranked_rows)
    events = collect_records(run_duckdb_query("ingest_feeds", awkward_dir))
    expected = brute_force.features(
        [row | {"event_id": row["event_seq"]} for row in events]
    )
    assert len(ranked_rows) == len(expected)
    for row in ranked_rows:
        assert {name: row[name] for name in FEATURES} == pytest.approx(
            expected[row["event_seq"]]
        )


def test_rescoring_overwrites_only_target_load_date(
    spark, awkward_tables, awkward_dir, tmp_path
):
    input_paths = [
        table_path(awkward_dir, name) for name in ("access_events", "forest_nodes")
    ]
    earlier_date, later_date = (time_at(days=days).date() for days in (9, 12))
    for load_date, cutoff in (
        (earlier_date, 1.0),
        (later_date, 1.0),
        (earlier_date, 0.0),
    ):
        score_load(spark, *input_paths, str(tmp_path), load_date, cutoff)

    events = awkward_tables["access_events"]
    expected_features = brute_force.features(events)
    loaded_ids = [
        e["event_id"] for e in events if e["load_date"] in (earlier_date, later_date)
    ]
    scored_rows = collect_records(
        spark.read.parquet(str(tmp_path / "load_scores")), "event_id"
    )
    assert [row["event_id"] for row in scored_rows] == [
        n for n in loaded_ids if n in expected_features
    ]
    for row in scored_rows:
        assert row["predicted_anomaly"] == (row["load_date"] == earlier_date)
        assert {name: row[name] for name in FEATURES} == pytest.approx(
            expected_features[row["event_id"]]
        )


def test_retraining_scores_with_previous_week_model_and_keeps_completed_weeks(
    spark, tmp_path
):
    rows = awkward_data.generate_feature_rows()
    settings = ForestSettings(tree_count=10)
    first_week = START.date()
    second_week = START.date() + dt.timedelta(weeks=1)
    out_dir = tmp_path / "out"

    def get_week_rows(week_start: dt.date) -> list[dict]:
        return [
            row for row in rows if 0 <= (row["event_ts"].date() - week_start).days < 7
        ]

    path = write_table(tmp_path / "features", rows, FEATURIZED_EVENT)
    with stopping_at(
        VersionedTable,
        "commit",
        lambda _, version, __: version == date_to_version(second_week),
    ):
        retraining.retrain_weekly(spark, path, str(out_dir), settings)
    completed_files = set(out_dir.glob(f"models/{first_week}/**/*.parquet"))
    scored_rows = collect_records(
        retraining.retrain_weekly(spark, path, str(out_dir), settings)["weekly_scores"],
        "event_id",
    )

    assert completed_files and completed_files < set(out_dir.glob("**/*.parquet"))
    assert len(scored_rows) == len(rows) - len(get_week_rows(first_week))
    for week_start in (first_week, second_week):
        nodes = collect_records(
            store.read_nodes(spark, str(out_dir / "models" / str(week_start)))
        )
        next_week_rows = [row for row in scored_rows if row["model_week"] == week_start]
        cutoff = np.percentile(brute_force.scores(nodes, get_week_rows(week_start)), 99)
        expected = brute_force.scores(
            nodes, get_week_rows(week_start + dt.timedelta(weeks=1))
        )
        assert max(node["sample_count"] for node in nodes) == min(
            256, len(get_week_rows(week_start))
        )
        assert [row["anomaly_score"] for row in next_week_rows] == pytest.approx(
            expected
        )
        assert [row["cutoff"] for row in next_week_rows] == pytest.approx(
            [cutoff] * len(expected)
        )


def test_data_or_settings_changes_retrain_only_affected_weeks(spark, tmp_path):
    rows = awkward_data.generate_feature_rows()
    week_starts = [str(START.date() + dt.timedelta(weeks=week)) for week in range(3)]

    def retrain_and_list_weeks(
        settings: ForestSettings, contamination: float
    ) -> list[str]:
        existing_files = set(tmp_path.glob("out/models/*/nodes/*.parquet"))
        path = write_table(tmp_path / "features", rows, FEATURIZED_EVENT)
        retraining.retrain_weekly(
            spark, path, str(tmp_path / "out"), settings, contamination
        )
        new_files = set(tmp_path.glob("out/models/*/nodes/*.parquet")) - existing_files
        return sorted(file.parents[1].name for file in new_files)

    assert retrain_and_list_weeks(ForestSettings(3), 0.01) == week_starts
    rows.reverse()
    assert retrain_and_list_weeks(ForestSettings(3), 0.01) == []
    max(rows, key=lambda row: row["event_ts"])["bytes_ratio"] = 123.0
    assert retrain_and_list_weeks(ForestSettings(3), 0.01) == week_starts[1:]
    assert retrain_and_list_weeks(ForestSettings(3), 0.25) == week_starts
    assert retrain_and_list_weeks(ForestSettings(3, seed=1), 0.25) == week_starts


def test_weekly_models_match_reference_forests(spark, sample_data):
    rows = read_sample_rows(sample_data, "feature_rows")
    scored_rows = collect_records(
        detection.weekly_retraining(spark, str(sample_data / "sf0.01")), "event_id"
    )

    def get_week_matrix(week_start: dt.date) -> np.ndarray:
        return to_feature_matrix(
            [row for row in rows if 0 <= (row["event_ts"].date() - week_start).days < 7]
        )

    assert scored_rows
    for week_start in {row["model_week"] for row in scored_rows}:
        actual_scores = [
            row["anomaly_score"]
            for row in scored_rows
            if row["model_week"] == week_start
        ]
        next_week_matrix = get_week_matrix(week_start + dt.timedelta(weeks=1))
        assert_scores_agree(
            actual_scores,
            compute_reference_scores(get_week_matrix(week_start), next_week_matrix),
        )


def test_each_tree_gets_distinct_full_size_uniform_sample(spark, sample_data):
    ids = [row["event_id"] for row in read_sample_rows(sample_data, "feature_rows")]
    bags_df = detection.forest_bags(spark, str(sample_data / "sf0.01"))
    assert bags_df.dtypes == [
        ("tree_no", "int"),
        ("slot", "int"),
        ("event_id", "bigint"),
    ]
    bags = np.reshape(column(bags_df, "event_id", "tree_no", "slot"), (200, 256))

    assert {len(set(bag)) for bag in bags} == {256} and len(
        set(map(frozenset, bags))
    ) == 200
    assert np.isin(bags, ids).all()
    assert np.mean(bags < np.median(ids)) == pytest.approx(0.5, abs=0.02)


def test_ablation_matches_reference_forests(spark, sample_data):
    rows = read_sample_rows(sample_data, "feature_rows")
    labels = [row["is_anomaly"] for row in rows]
    ablation_results = collect_records(
        detection.feature_ablation(spark, str(sample_data / "sf0.01"))
    )

    assert {row["left_out"] for row in ablation_results} == {"nothing", *FEATURES}
    for row in ablation_results:
        feature_subset = to_feature_matrix(rows)[
            :, [name != row["left_out"] for name in FEATURES]
        ]
        expected = brute_force.roc_auc(
            compute_reference_scores(feature_subset, feature_subset), labels
        )
        assert row["roc_auc"] == pytest.approx(expected, abs=0.05)


def test_feature_contributions_sum_to_path_length_reduction(
    spark, awkward_dir, tmp_path
):
    input_paths = [
        table_path(awkward_dir, name) for name in ("feature_rows", "forest_nodes")
    ]
    rows = collect_records(
        attribute_scores(spark, *input_paths, str(tmp_path))["contributions"],
        "event_id",
    )
    path_lengths = column(
        run_duckdb_query("score_with_saved_forest", awkward_dir),
        "mean_path_length",
        "event_id",
    )
    contribution_sums = [
        sum(row[f"{name}_saving"] for name in FEATURES) for row in rows
    ]
    assert contribution_sums == pytest.approx(
        [expected_path_length(256) - length for length in path_lengths]
    )


def test_variant_metrics_match_brute_force(spark, large_scale):
    rows = awkward_data.generate_feature_rows()
    features_df = create_df(spark, rows, FEATURIZED_EVENT)
    variants = [
        ForestSettings(8, 64),
        ForestSettings(3, 16, features=("failed_attempt_count",)),
    ]
    metrics = collect_records(tuning.compare_variants(features_df, variants), "variant")

    for row, variant, forest in zip(
        metrics, variants, fit_many(features_df, variants), strict=True
    ):
        scores = np.round(brute_force.scores(collect_records(forest.nodes), rows), 12)
        labels = np.array([bool(event.get("is_anomaly")) for event in rows])
        assert (len(forest.tree_numbers), forest.sample_size) == (
            variant.tree_count,
            variant.sample_size,
        )
        assert row["roc_auc"] == pytest.approx(brute_force.roc_auc(scores, labels))
        assert (
            row["caught_top_200"]
            == labels[np.argsort(-scores, kind="stable")[:200]].sum()
        )
        assert (row["event_count"], row["labelled_count"]) == (len(rows), labels.sum())


def test_tuning_matches_reference_forests_and_flags_best_variant(spark, sample_data):
    rows = read_sample_rows(sample_data, "feature_rows")
    labels = [row["is_anomaly"] for row in rows]
    tuning_results = collect_records(
        detection.tune_forest(spark, str(sample_data / "sf0.01")), "roc_auc"
    )

    assert [row["is_best"] for row in tuning_results] == [False] * 8 + [True]
    for row in tuning_results:
        scores = compute_reference_scores(
            to_feature_matrix(rows),
            to_feature_matrix(rows),
            row["tree_count"],
            row["sample_size"],
        )
        assert row["roc_auc"] == pytest.approx(
            brute_force.roc_auc(scores, labels), abs=0.08
        )


def test_ablation_identifies_predictive_feature(spark):
    rng = np.random.default_rng(3)
    rows = [
        dict(zip(FEATURES, rng.integers(0, 9, 8).tolist()), event_id=n)
        for n in range(500)
    ]
    for row in rows[:20]:
        row.update(is_anomaly=True, bytes_ratio=rng.uniform(50, 900))
    ablation_results = collect_records(
        tuning.ablate_features(
            create_df(spark, rows, FEATURIZED_EVENT), ForestSettings(50)
        ),
        "auc_loss",
    )

    assert {row["left_out"] for row in ablation_results} == {"nothing", *FEATURES}
    assert ablation_results[-1]["left_out"] == "bytes_ratio"
    assert (
        ablation_results[-1]["auc_loss"] > 0.3 > 0.05 > ablation_results[-2]["auc_loss"]
    )
    assert [
        row["auc_loss"] for row in ablation_results if row["left_out"] == "nothing"
    ] == [0]


@pytest.mark.parametrize(
    "query",
    [
        detection.detect_anomalies,
        detection.feeds_to_scores,
        detection.fit_forest,
        detection.weekly_retraining,
    ],
)
def test_empty_input_returns_no_rows(spark, eventless_dir, query):
    assert query(spark, eventless_dir).count() == 0


def test_tuning_on_empty_input_returns_full_parameter_grid(spark, eventless_dir):
    tuning_results = detection.tune_forest(spark, eventless_dir).toArrow()
    assert column(tuning_results, "roc_auc") == [None] * 9
    assert (
        column(tuning_results, "is_best", "tree_count", "sample_size")
        == [True] + [False] * 8
    )
