"""Test incremental, trimmed and paginated baselines against reference implementations."""

import datetime as dt
import random

import pytest

from gatesight.jobs.baselines import update_baselines
from gatesight.plans.baselines import unused_resources
from gatesight.plans.trimming import compute_trimmed_bytes_baseline
from gatesight.schema import STORED_EVENT
from gatesight.sources.tables import read_table, table_path
from gatesight.sources.versioned import MergeOnReadTable
from tests.support import (
    START,
    assert_same_rows,
    run_duckdb_query,
    create_df,
    collect_records,
    stopping_at,
)


def test_incremental_updates_count_each_load_exactly_once_after_crash(
    spark, awkward_dir, tmp_path
):
    def run_update(days: int | None = None, weeks_per_step: int = 1):
        end_date = None if days is None else START.date() + dt.timedelta(days=days)
        store_path = table_path(awkward_dir, "access_events")
        return update_baselines(
            spark, store_path, str(tmp_path), end_date, weeks_per_step
        )

    run_update(3)
    with stopping_at(MergeOnReadTable, "commit"):
        run_update(5)
    run_update(weeks_per_step=2)
    baselines = run_update()

    expected_versions = run_duckdb_query("update_baselines", awkward_dir)
    assert_same_rows(
        baselines["versions"].select(*expected_versions.column_names), expected_versions
    )
    common_columns = [
        "user_id",
        "event_count",
        "mean_hour",
        "std_hour",
        "mean_bytes",
        "resource_count",
    ]
    assert_same_rows(
        baselines["current"].select(*common_columns),
        run_duckdb_query("user_baseline", awkward_dir).select(common_columns),
    )


@pytest.mark.parametrize("page_size", [2, 900])
def test_trimmed_baseline_matches_iterative_outlier_removal(spark, page_size):
    sizes_by_user = {
        "staircase": [1] * 12 + [30**power for power in range(1, 6)],
        "tied outliers": [10] * 60 + [5_000] * 7 + [90] * 3,
        "exactly five times": [0, 0, 0, 0, 100],
        "below one byte": [-9, 0, 0, 0, 5, 6],
        "enormous": [2**63 - 1] * 5,
        "too few": [1, 1, 1, 900],
    }
    rng = random.Random(1)
    for sigma in (1, 2, 3):
        sizes_by_user[f"long tail {sigma}"] = [
            int(rng.lognormvariate(9, sigma)) for _ in range(14)
        ]
    transfers = [
        (user, size) for user, sizes in sizes_by_user.items() for size in sizes
    ]
    events = [
        {
            "event_id": event_id,
            "user_id": user,
            "event_ts": START,
            "source": "file",
            "bytes": size,
        }
        for event_id, (user, size) in enumerate(transfers)
    ]
    actual = collect_records(
        compute_trimmed_bytes_baseline(
            create_df(spark, events, STORED_EVENT), page_size
        )
    )

    assert sorted(row["user_id"] for row in actual) == sorted(
        set(sizes_by_user) - {"too few"}
    )
    for row in actual:
        retained, iterations = sizes_by_user[row["user_id"]], 0
        while (
            inliers := [
                s
                for s in retained
                if s * len(retained) <= 5 * max(len(retained), sum(retained))
            ]
        ) != retained:
            retained, iterations = inliers, iterations + 1
        assert (row["kept_count"], row["round_count"]) == (len(retained), iterations)
        assert row["clean_mean"] == pytest.approx(sum(retained) / len(retained))


def test_unused_resources_matches_duckdb_with_paginated_catalog(spark, awkward_dir):
    events, watched_resources = (
        read_table(spark, awkward_dir, name)
        for name in ("access_events", "watched_resources")
    )
    assert_same_rows(
        unused_resources(events, watched_resources, page_size=2),
        run_duckdb_query("unused_resources", awkward_dir),
    )
