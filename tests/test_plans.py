"""Tests for the physical plan properties that determine query cost at scale."""

import contextlib
import io
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.jobs.features import build_features
from gatesight.operators.ranking import top_n
from gatesight.parallel import ROWS_PER_TASK_SETTING
from gatesight.plans.features import build_feature_table
from gatesight.queries.catalog import QUERIES
from gatesight.schema import STORED_EVENT
from gatesight.sources.tables import read_table, table_path
from tests.support import assert_same_rows, configured, scans_of


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_scanned_columns(scans: list[str]) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", "\n".join(scans))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_feature_plan_has_one_shuffle_and_three_sorts(spark, awkward_dir):
    plan = explain_plan(
        build_feature_table(read_table(spark, awkward_dir, "access_events"))
    )
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        3,
        4,
    )


def test_slicing_skewed_user_adds_no_join_and_rescans_its_rows_once(
    spark, large_scale, awkward_dir
):
    with scans_of(spark, table_path(awkward_dir, "access_events")) as scans:
        features_df = build_feature_table(
            read_table(spark, awkward_dir, "access_events")
        )
        plan = explain_plan(features_df, "formatted")
        features_df.toArrow()

    assert "Join" not in plan and "SinglePartition" not in plan
    assert plan.count("REPARTITION_BY_COL") == 1
    count_scan, sample_scan, hot_key_scan, full_scan = scans
    assert get_scanned_columns([count_scan, sample_scan]) == {
        "event_id",
        "user_id",
        "event_ts",
    }
    assert "svc_backup" in hot_key_scan and "svc_backup" not in full_scan


def test_features_are_unchanged_when_rows_per_task_are_bounded(spark):
    row_id = F.col("id")
    null_cols = {name: F.lit(None).cast(dtype) for name, dtype in STORED_EVENT.items()}
    populated_cols = {
        "event_id": row_id,
        "user_id": F.when(row_id % 3 == 0, -1).otherwise(row_id % 1_000).cast("string"),
        "event_ts": F.timestamp_seconds(row_id * 60),
        "resource": (row_id % 17).cast("string"),
    }
    events_df = spark.range(40_000).withColumns(null_cols | populated_cols)
    with configured(spark, {ROWS_PER_TASK_SETTING: "1500"}):
        features = (
            build_feature_table(events_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )

    assert max(Counter(features["task"].to_pylist()).values()) < 3_750
    assert_same_rows(features.drop_columns("task"), build_feature_table(events_df))


def test_global_rank_does_not_shuffle_by_user(spark, large_scale, awkward_dir):
    plan = explain_plan(QUERIES["ranked_events"](spark, awkward_dir))
    assert (
        plan.count("REPARTITION_BY_COL") == 1 and "hashpartitioning(user_id" not in plan
    )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("hour_deviation", {"event_id", "user_id", "event_ts"}),
        (
            "failed_attempt_count",
            {"event_id", "user_id", "event_ts", "source", "status"},
        ),
        (
            "kpi_summary",
            {"event_id", "is_anomaly", "anomaly_score", "predicted_anomaly"},
        ),
        (
            "pattern_detection",
            {"event_id", "is_anomaly", "anomaly_type", "anomaly_score"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, large_scale, awkward_dir, name, needed):
    table_name = "scored_archive" if "anomaly_score" in needed else "access_events"
    with scans_of(spark, table_path(awkward_dir, table_name)) as scans:
        QUERIES[name](spark, awkward_dir).toArrow()
    assert get_scanned_columns(scans) == needed


def test_filter_events_pushes_down_all_predicates(spark, awkward_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        explain_plan(QUERIES["filter_events"](spark, awkward_dir), "formatted"),
    )
    for predicate in (
        "EqualTo(user_id",
        "EqualTo(source",
        "LessThan(event_ts",
        "GreaterThanOrEqual(anomaly_score",
    ):
        assert predicate in pushed_filters


@pytest.mark.parametrize(
    "name",
    [
        "normalize_app",
        "score_with_saved_forest",
        "score_contributions",
        "explanations",
        "top_deviations",
        "feature_vs_normal",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward_dir, name):
    assert "Exchange" not in explain_plan(QUERIES[name](spark, awkward_dir))


def test_filter_does_not_duplicate_scoring_udf_or_timestamp_parsing(spark, awkward_dir):
    flagged_df = QUERIES["score_with_saved_forest"](spark, awkward_dir).filter(
        "predicted_anomaly"
    )
    assert explain_plan(flagged_df).count("ArrowEvalPython") == 1
    assert (
        explain_plan(QUERIES["normalize_app"](spark, awkward_dir)).count("gettimestamp")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "score_histogram",
        "unused_resources",
        "standardized_features",
        "validate_detection",
        "plant_failed_storm",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", explain_plan(QUERIES[name](spark, awkward_dir))
    )


def test_feature_table_has_one_file_per_small_week_partition(
    spark, awkward_dir, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build_features(spark, table_path(awkward_dir, "access_events"), str(tmp_path))
    week_dirs = list((tmp_path / "features").glob("event_week=*"))
    assert {len(list(week_dir.glob("*.parquet"))) for week_dir in week_dirs} == {1}


@pytest.mark.parametrize("event_count", [12_000, 48_000])
def test_large_week_partition_is_written_with_bounded_rows_per_task(
    spark, tmp_path, event_count
):
    row_id = F.col("id")
    null_cols = {name: F.lit(None).cast(dtype) for name, dtype in STORED_EVENT.items()}
    populated_cols = {
        "event_id": row_id,
        "user_id": F.when(row_id % 3 == 0, -1).otherwise(row_id % 1_000).cast("string"),
        "event_ts": F.timestamp_seconds(
            F.when(row_id < 500, row_id * 3_600).otherwise(row_id)
        ),
    }
    events_path = str(tmp_path / "events")
    spark.range(event_count).withColumns(null_cols | populated_cols).drop(
        "id"
    ).write.parquet(events_path)
    with configured(spark, {ROWS_PER_TASK_SETTING: "1500"}):
        stored_df = build_features(spark, events_path, str(tmp_path / "out"))[
            "features"
        ]

    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    assert (
        max(row["count"] for row in stored_df.groupBy(task_id).count().collect())
        < 3_750
    )
    assert_same_rows(
        stored_df.drop("event_week"),
        build_feature_table(spark.read.parquet(events_path)),
    )


def test_top_n_with_small_limit_uses_one_task_per_partition(spark):
    df = spark.range(0, 1_000, numPartitions=100)

    def get_max_tasks(limit: int) -> int:
        return int(
            re.search(
                r"Coalesce (\d+)", explain_plan(top_n(df, "rank", [-df.id], limit))
            )[1]
        )

    assert get_max_tasks(200) >= 100 > get_max_tasks(500_000)
