"""Test the generic operators against brute-force results, with groups split into many slices."""

import random
from collections import Counter
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatesight.functions.draws import uniform
from gatesight.operators.bisection import with_binary_search
from gatesight.operators.bursts import aggregate_bursts
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import except_all
from gatesight.operators.picking import with_sampled_value
from gatesight.operators.quantiles import compute_quantiles, get_order_statistics
from gatesight.operators.ranking import top_n_per_group, with_rank
from gatesight.operators.running import (
    DistinctCounts,
    RunningAggregates,
    TrailingSums,
    with_running_measures,
)
from gatesight.operators.slicing import SLICE, Slicing
from gatesight.parallel import ROWS_PER_TASK_SETTING
from gatesight.schema import STORED_EVENT
from gatesight.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    time_at,
    column,
    configured,
    create_df,
    collect_records,
)

ROW_SCHEMA = {
    "id": "bigint",
    "group": "string",
    "clock": "bigint",
    "era": "int",
    "tag": "string",
    "amount": "bigint",
}


def generate_random_rows(seed: int, clock_range: int, count: int = 300) -> list[dict]:
    rng = random.Random(seed)
    timestamps = [rng.randrange(clock_range) for _ in range(count)]
    return [
        {
            "id": row_id,
            "group": rng.choice(
                ["hot", "hot", "hot", None, f"small{rng.randrange(30)}"]
            ),
            "clock": timestamp,
            "era": timestamp // 20,
            "tag": rng.choice([None, "a", "b", f"rare{rng.randrange(40)}"]),
            "amount": rng.choice([None, rng.randrange(-5, 50)]),
        }
        for row_id, timestamp in enumerate(timestamps)
    ]


@pytest.mark.parametrize(
    "clock_range", [1, 60, 2_000], ids=["one-instant", "dense", "sparse"]
)
def test_running_measures_match_brute_force(spark, large_scale, clock_range):
    rows = generate_random_rows(clock_range, clock_range)
    amount = F.col("amount")
    result_df = with_running_measures(
        create_df(spark, rows, ROW_SCHEMA),
        ["group"],
        ["clock", "id"],
        RunningAggregates(
            {"total": amount}, least={"low": amount}, greatest={"high": amount}
        ),
        RunningAggregates({"same_tag": F.lit(1)}, per=["tag"]),
        TrailingSums(10, {"trailing": amount}),
        DistinctCounts("tag", "era", "tags_ever", "tags_in_era", "is_new"),
    )

    def compute_expected(row: dict) -> dict:
        sort_key = (row["clock"], row["id"])
        preceding = [
            r
            for r in rows
            if r["group"] == row["group"] and (r["clock"], r["id"]) < sort_key
        ]
        amounts = [r["amount"] for r in preceding if r["amount"] is not None]
        tags = [r["tag"] for r in preceding]
        return row | {
            "total": sum(amounts),
            "low": min(amounts, default=None),
            "high": max(amounts, default=None),
            "same_tag": tags.count(row["tag"]),
            "trailing": sum(
                r["amount"] or 0 for r in preceding if row["clock"] - r["clock"] <= 10
            ),
            "tags_ever": len(set(tags) - {None}),
            "tags_in_era": len(
                {r["tag"] for r in preceding if r["era"] == row["era"]} - {None}
            ),
            "is_new": row["tag"] not in [None, *tags],
        }

    assert collect_records(result_df, "id") == [compute_expected(row) for row in rows]


def test_slicing_splits_skewed_group_with_identical_timestamps(spark):
    group_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    df = spark.range(300_000).withColumns({"group": group_key, "clock": F.lit(0)})
    slice_sizes = collect_records(
        Slicing.plan(df, ["group"], ["clock", "id"])
        .assign(df)
        .groupBy("group", SLICE)
        .count()
    )
    slices_per_group = Counter(row["group"] for row in slice_sizes)

    assert max(row["count"] for row in slice_sizes) < 6_000
    assert [name for name, count in slices_per_group.items() if count > 1] == [-1]


def test_slicing_splits_ungrouped_table_evenly(spark):
    df = spark.range(300_000)
    slice_sizes = column(
        Slicing.plan(df, [], ["id"]).assign(df).groupBy(SLICE).count(), "count"
    )
    assert max(slice_sizes) < 6_000


@pytest.mark.parametrize("by", [[], ["even"], ["skewed"]])
def test_rows_per_task_stay_bounded_as_table_grows(spark, by):
    uniform_key = F.floor(F.col("id") / 10)
    group_cols = {
        "even": uniform_key,
        "skewed": F.when(F.col("id") % 3 == 0, -1).otherwise(uniform_key),
    }
    for row_count in (40_000, 160_000):
        with configured(spark, {ROWS_PER_TASK_SETTING: "2000"}):
            ranked_df = with_rank(
                spark.range(row_count).withColumns(group_cols), "rank", ["id"], by
            )
        partition_sizes = column(
            ranked_df.groupBy(F.spark_partition_id()).agg(F.count("rank")),
            "count(rank)",
        )
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 5_000


def test_slicing_wide_rows_uses_fewer_boundaries_and_stays_balanced(spark, monkeypatch):
    monkeypatch.setattr("gatesight.operators.slicing.MAX_CUT_BYTES", 20_000)
    df = spark.range(100_000).withColumn("path", F.repeat(F.lit("x"), 1_000))
    slicing = Slicing.plan(df, [], ["path", "id"])
    assert 10 < slicing.cut_count <= 20
    assert max(column(slicing.assign(df).groupBy(SLICE).count(), "count")) < 10_000


def test_lookup_skips_size_estimate_when_files_exceed_broadcast_threshold(
    spark, large_scale
):
    df = create_df(spark, generate_random_rows(1, 5), ROW_SCHEMA)
    lookup_df = materialize(spark.range(3), "test")
    with mock.patch("gatesight.operators.lookup._size_as_json") as mock_size_as_json:
        assert lookup(df, lookup_df, ["id"], spread_by="tag").count() == 3
    mock_size_as_json.assert_not_called()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_scale, how):
    df = create_df(spark, generate_random_rows(3, 5), ROW_SCHEMA)
    groups = ["hot", "hot", "small1", "absent", None]
    lookup_df = create_df(
        spark,
        [{"group": group, "note": note} for note, group in enumerate(groups)],
        {"group": "string", "note": "int"},
    )
    assert_same_rows(
        lookup(df, lookup_df, ["group"], how, "id"), df.join(lookup_df, "group", how)
    )


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(spark, large_scale):
    df = spark.range(8_000).withColumn("group", F.when(F.col("id") >= 0, 0))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = lookup(df, spark.range(3).toDF("group"), ["group"], spread_by="id")
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_000


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8])
def test_binary_search_counts_boundaries_at_or_below_value(spark, size):
    result_df = with_binary_search(
        spark.range(-1, 20), "passed", size, lambda index: 2 * index <= F.col("id")
    )
    expected = [
        sum(2 * index <= value for index in range(size)) for value in range(-1, 20)
    ]
    assert column(result_df, "passed", "id") == expected


def test_global_rank_has_no_gaps_and_sorts_nulls_first(spark, large_scale):
    rows = generate_random_rows(1, 5)
    ranked_df = with_rank(
        create_df(spark, rows, ROW_SCHEMA), "rank", ["tag", F.negative("id")], start=10
    )
    sorted_rows = sorted(rows, key=lambda row: (row["tag"] or "", -row["id"]))
    assert collect_records(ranked_df, "rank") == [
        row | {"rank": n} for n, row in enumerate(sorted_rows, 10)
    ]


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_n_per_group_with_small_and_large_limits(spark, large_scale, limit):
    df = spark.range(4_000, numPartitions=7).withColumn("group", F.col("id") % 3)
    top_df = top_n_per_group(df, "rank", [F.negative("id")], ["group"], limit)
    expected = [
        {"id": n, "group": n % 3, "rank": (3_999 - n) // 3 + 1}
        for n in range(4_000 - 3 * limit, 4_000)
    ]
    assert collect_records(top_df, "id") == expected


def test_quantiles_match_numpy_with_ties_and_nulls(spark, large_scale):
    rows = [row for row in generate_random_rows(2, 5, count=900) if row["group"]]
    probabilities = {
        "low": Fraction(0),
        "third": Fraction(1, 3),
        "tail": Fraction(99, 100),
        "high": Fraction(1),
    }
    actual = collect_records(
        compute_quantiles(
            create_df(spark, rows, ROW_SCHEMA),
            "amount",
            "id",
            probabilities,
            by=["group"],
        )
    )

    assert {row["group"] for row in actual} == {
        r["group"] for r in rows if r["amount"] is not None
    }
    for row in actual:
        values = [
            r["amount"]
            for r in rows
            if r["group"] == row["group"] and r["amount"] is not None
        ]
        assert row["value_count"] == len(values)
        assert [row[name] for name in probabilities] == pytest.approx(
            np.quantile(values, [0, 1 / 3, 0.99, 1])
        )


@pytest.mark.parametrize(
    "values",
    [
        [1 + n * 2**-40 for n in range(400)],
        [
            sign * 1.7**power
            for sign in (-1, 0.0, 1)
            for power in range(-1_400, 1_330, 7)
        ],
    ],
    ids=["all-in-one-cell", "every-magnitude"],
)
def test_order_statistics_are_exact_for_extreme_distributions(
    spark, large_scale, values
):
    rows = [{"id": n, "value": value} for n, value in enumerate(values)]
    positions = {f"at_{n}": n for n in [*range(0, len(values), 53), len(values) - 1]}
    df = create_df(spark, rows, {"id": "bigint", "value": "double"})
    result_df = get_order_statistics(
        df, "value", "id", {name: F.lit(n) for name, n in positions.items()}
    )
    expected = {name: sorted(values)[n] for name, n in positions.items()}
    assert collect_records(result_df) == [{"value_count": len(values)} | expected]


def test_burst_gap_threshold_is_inclusive(spark):
    seconds = [599, 1_199, 1_799, 2_400, 2_400, 9_000]
    events = [
        {"event_id": n, "user_id": "ana", "event_ts": time_at(seconds=s)}
        for n, s in enumerate(seconds)
    ]
    events.append({"event_id": 9, "user_id": "bo", "event_ts": time_at(seconds=2_000)})
    bursts_df = aggregate_bursts(
        create_df(spark, events, STORED_EVENT), 10, {"size": (F.sum, F.lit(1))}
    )
    burst_sizes = {
        row["first_event_id"]: row["size"] for row in collect_records(bursts_df)
    }
    assert burst_sizes == {0: 3, 3: 2, 5: 1, 9: 1}


def test_except_all_counts_duplicates_and_is_null_safe(spark):
    def create_tags_df(tag_counts: dict):
        return create_df(
            spark,
            [{"tag": tag} for tag in Counter(tag_counts).elements()],
            {"tag": "string"},
        )

    difference_df = except_all(
        create_tags_df({"a": 23, "b": 2, None: 9, "c": 1}),
        create_tags_df({"a": 2, "b": 5, None: 1}),
        copies_per_task=4,
    )
    assert Counter(column(difference_df, "tag")) == {"a": 21, None: 8, "c": 1}


def test_values_are_sampled_uniformly_within_group(spark, large_scale):
    candidates_df = create_df(
        spark,
        [
            {"id": n, "group": "hot" if n < 20 else "other", "amount": n}
            for n in range(25)
        ],
        ROW_SCHEMA,
    )
    df = spark.range(4_001).withColumn(
        "group", F.when(F.col("id") > 0, "hot").otherwise("empty")
    )
    sample_counts = Counter(
        column(
            with_sampled_value(
                df, candidates_df, "amount", uniform(1, "test", "id"), "id", ["group"]
            ),
            "amount",
        )
    )

    assert sample_counts.pop(None) == 1
    assert sorted(sample_counts) == list(range(20))
    assert all(140 < count < 260 for count in sample_counts.values())
