import math

import numpy as np
import pytest

from gatesight.llm import neighbours, queries
from gatesight.llm.projection_forest import ProjectionForest
from tests.llm.helpers import (
    with_conflicting_columns,
    collect_records,
    read_records,
    table,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k=10) -> dict:
    vectors = dict(rows)

    def find_nearest(query_id: int) -> list[tuple]:
        return sorted(
            (math.dist(vectors[query_id], v), n) for n, v in rows if n != query_id
        )[:k]

    return {query_id: find_nearest(query_id) for query_id in query_ids}


def lists(neighbours_df) -> dict:
    result = {}
    for row in collect_records(neighbours_df, "query_id", "rank"):
        result.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
        assert row["rank"] == len(result[row["query_id"]])
    return result


def compute_recall(actual: dict, expected: dict) -> float:
    hits = [
        true_id in {vec_id for _, vec_id in actual[q]}
        for q in expected
        for _, true_id in expected[q]
    ]
    return sum(hits) / len(hits)


def test_traversal_starts_at_query_leaves_and_visits_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(300, 5))
    forest = ProjectionForest.grow(sample, trees=4, seed=0)
    query = sample.mean(0)
    visited = list(forest.visit(query))
    assert visited[:4] == forest.leaves(query[None])[0].tolist()
    assert sorted(visited) == list(range(forest.offsets.size))


def test_recall_and_scores_on_sample_vectors(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_records(data_dir, "embeddings")
    ]
    vectors = dict(rows)
    actual = lists(queries.nearest_neighbours(spark, data_dir))
    expected = brute_force_knn(
        rows, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert actual.keys() == expected.keys() and compute_recall(actual, expected) >= 0.9
    for query_id, nearest in actual.items():
        assert len(nearest) == 10 and nearest == sorted(nearest)
        for score, neighbour_id in nearest:
            assert score == pytest.approx(
                math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-14
            )


def test_clustered_search_probes_few_leaves_and_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=4_000)]
    rows = list(enumerate((points + 0.1 * rng.normal(size=points.shape)).tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    index = neighbours.build_index(vectors_df, 8, 2_000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    n_probes = neighbours.estimate_leaves_for_recall(index)
    assert index.size == len(rows) and n_probes < index.forest.offsets.size / 30
    approx_df = neighbours.search(index, queries_df, leaves=n_probes)
    recall = compute_recall(
        lists(approx_df), brute_force_knn(rows, range(0, len(rows), 50))
    )
    exact_df = neighbours.exact_search(index, queries_df)
    assert 0.9 <= recall == pytest.approx(neighbours.recall(approx_df, exact_df))
    monkeypatch.setattr(neighbours, "BYTES_PER_SIDE", 30_000)
    assert lists(neighbours.search(index, queries_df, leaves=n_probes)) == lists(
        approx_df
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(n, [1.0, 0.0]) for n in range(300, 0, -1)]
    valid_rows += [(0, [0.0, 2.0]), *[(400, [0.0, 3.0])] * 2]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [0.0, 2.0]),
        *((100 * (5 + n), v) for n, v in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "leaves", "shard", "probes", "score"
    )
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0")
    )
    assert lists(result_df) == brute_force_knn(valid_rows, [0, 100, 200, 300, 400])


@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 1), (1e3, 1e-2), (0, 1e30), (0, 1e-25)]
)
def test_float32_rounding_and_overflow_do_not_reduce_recall(spark, centre, spread):
    points = (
        np.random.default_rng(4).normal(centre, spread, (600, 8)).astype(np.float32)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = table(spark, "vec_id bigint, embedding array<float>", rows)
    index = neighbours.build_index(vectors_df, trees=2)
    actual = lists(neighbours.exact_search(index, vectors_df.filter("vec_id < 20")))
    assert compute_recall(actual, brute_force_knn(rows, range(20))) == 1


def test_query_with_too_few_candidates_falls_back_to_exhaustive_search(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(64, 4)).tolist()))
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id < 2"), 70, 1
    )
    expected = brute_force_knn(rows, [0, 1], 70)
    assert (
        result_df.count() == 2 * 63 and compute_recall(lists(result_df), expected) == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    assert (
        neighbours.search(neighbours.build_index(vectors_df), vectors_df).count() == 0
    )
