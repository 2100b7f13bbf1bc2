"""Tests that sketch-based approximate queries stay within their error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gatesight.operators import sketches
from gatesight.queries.detection import approx_threshold
from gatesight.queries.features import approx_feature_quartiles
from gatesight.queries.ingest import approx_daily_distincts
from gatesight.sources.tables import table_path
from tests.support import collect_records


@pytest.fixture(params=["sample", "awkward", "eventless"])
def data_dir(request, sample_data, awkward_dir, eventless_dir) -> str:
    data_dirs = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_dir,
        "eventless": eventless_dir,
    }
    return data_dirs[request.param]


def assert_rank_within_tolerance(
    estimate: float | None, values: np.ndarray, quantile: float, tolerance: float
):
    if not len(values):
        assert estimate is None
        return
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1


def test_approx_threshold_is_within_tolerance(spark, data_dir):
    scores = pq.read_table(table_path(data_dir, "scored_archive"))[
        "anomaly_score"
    ].to_numpy()
    (row,) = collect_records(approx_threshold(spark, data_dir))
    assert_rank_within_tolerance(row["threshold"], scores, 0.99, 0.0005)
    assert (row["event_count"], row["flagged_count"]) == (
        len(scores),
        (scores > row["threshold"]).sum(),
    )


def test_approx_percentiles_are_within_tolerance(spark, data_dir):
    features = pq.read_table(table_path(data_dir, "feature_rows"))
    estimates = collect_records(approx_feature_quartiles(spark, data_dir))
    assert len(estimates) == 32
    for row in estimates:
        values = features[row["feature"]].drop_null().to_numpy()
        assert row["value_count"] == len(values)
        assert_rank_within_tolerance(row["estimate"], values, row["pct"] / 100, 0.001)


def test_sketches_merge_across_partitions_without_coalesce(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 7)
    df = spark.range(2_000_000, numPartitions=60).withColumn("missing", F.lit(None))
    quantiles = [0.0, 0.25, 0.99, 1.0]
    result_df = sketches.build_quantile_sketches(df, ["id", "missing"], 0.0005).select(
        F.array(*(sketches.estimate("id", quantile) for quantile in quantiles)),
        sketches.value_count("id"),
        sketches.estimate("missing", 0.5),
        sketches.value_count("missing"),
    )
    assert "Coalesce" not in result_df._jdf.queryExecution().executedPlan().toString()
    estimates, *other_stats = result_df.first()
    assert other_stats == [2_000_000, None, 0]
    for estimate, quantile in zip(estimates, quantiles):
        assert_rank_within_tolerance(estimate, np.arange(2_000_000), quantile, 0.0005)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    stored_events = pq.read_table(table_path(data_dir, "access_events")).to_pandas()
    events = stored_events.dropna(subset="event_ts")
    events_by_date = dict(list(events.groupby(events.event_ts.dt.date)))
    estimates = collect_records(approx_daily_distincts(spark, data_dir), "event_date")

    assert [(row["event_date"], row["event_count"]) for row in estimates] == [
        (date, len(daily_events)) for date, daily_events in events_by_date.items()
    ]
    for metric, column_name in (("users", "user_id"), ("resources", "resource")):
        cumulative_values = set()
        for row in estimates:
            daily_values = set(events_by_date[row["event_date"]][column_name].dropna())
            cumulative_values |= daily_values
            assert row[f"{metric}_today"] == pytest.approx(
                len(daily_values), rel=0.05, abs=2
            )
            assert row[f"{metric}_to_date"] == pytest.approx(
                len(cumulative_values), rel=0.05, abs=2
            )
