"""Tests for isolation forest subsampling, tree building, scoring and model persistence."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatesight.model import store
from gatesight.model.bags import sample_bags
from gatesight.model.forest import Forest, InvalidForestError, ForestSettings
from gatesight.model.scoring import with_scores
from gatesight.model.training import fit
from gatesight.model.trees import LeafFinder, grow_tree, expected_path_length
from gatesight.plans.detection import detect, train
from gatesight.plans.distributions import standardize_features
from gatesight.schema import FEATURES, FOREST_NODE, FEATURIZED_EVENT
from gatesight.sources import files
from tests import awkward_data, brute_force
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    column,
    create_df,
    collect_records,
    stopping_at,
)


@pytest.mark.parametrize("row_count", [3, 310, 200_000])
def test_bags_are_full_size_distinct_and_uniformly_sampled(spark, row_count):
    sampled_rows = collect_records(sample_bags(spark.range(row_count).toDF("event_id")))
    sample_size = min(256, row_count)
    bags = defaultdict(dict)
    for row in sampled_rows:
        bags[row["tree_no"]][row["slot"]] = row["event_id"]

    assert sorted(bags) == list(range(200))
    assert all(sorted(bag) == list(range(sample_size)) for bag in bags.values())
    assert all(len(set(bag.values())) == sample_size for bag in bags.values())
    if row_count > sample_size:
        ids = np.array([row["event_id"] for row in sampled_rows])
        assert len({frozenset(bag.values()) for bag in bags.values()}) == 200
        assert (ids < row_count / 2).mean() == pytest.approx(0.5, abs=0.01)
        assert (ids % 10 == 0).mean() == pytest.approx(0.1, abs=0.01)
        expected_distinct_count = row_count * (1 - (1 - sample_size / row_count) ** 200)
        assert len(set(ids)) == pytest.approx(expected_distinct_count, rel=0.01)


def test_trees_are_well_formed_and_never_split_on_constant_feature(spark):
    rows = [
        row | {"geo_change_score": 0.0} for row in awkward_data.generate_feature_rows()
    ]
    nodes = {
        (n["tree_no"], n["node_no"]): n
        for n in collect_records(fit(create_df(spark, rows, FEATURIZED_EVENT)).nodes)
    }

    assert [nodes[tree_no, 1]["sample_count"] for tree_no in range(200)] == [256] * 200
    assert {node["feature"] for node in nodes.values()} == {None, *FEATURES} - {
        "geo_change_score"
    }
    for (tree_no, node_no), node in nodes.items():
        children = [nodes.get((tree_no, 2 * node_no + side)) for side in (0, 1)]
        assert node["depth"] == math.floor(math.log2(node_no)) <= 8
        if node["feature"] is None:
            assert children == [None, None] and node["threshold"] is None
            assert node["path_length"] == node["depth"] + expected_path_length(
                node["sample_count"]
            )
        else:
            assert (
                sum(child["sample_count"] for child in children) == node["sample_count"]
            )
            assert min(child["sample_count"] for child in children) > 0
            assert node["path_length"] is None


def test_forest_depends_on_seed_but_not_row_order_or_labels(spark):
    rows = awkward_data.generate_feature_rows()
    forest_settings = ForestSettings(tree_count=10, sample_size=32)
    relabelled_rows = [
        row | {"is_anomaly": True, "anomaly_type": "other"} for row in reversed(rows)
    ]
    forest = fit(create_df(spark, rows, FEATURIZED_EVENT), forest_settings)

    assert_same_rows(
        fit(
            create_df(spark, relabelled_rows, FEATURIZED_EVENT).repartition(5),
            forest_settings,
        ).nodes,
        forest.nodes,
    )
    reseeded_forest = fit(
        create_df(spark, rows, FEATURIZED_EVENT), ForestSettings(10, 32, seed=7)
    )
    assert Counter(column(reseeded_forest.nodes, "threshold")) != Counter(
        column(forest.nodes, "threshold")
    )


@given(
    st.lists(
        st.lists(
            st.floats(allow_nan=False, allow_infinity=False), min_size=8, max_size=8
        ),
        min_size=2,
        max_size=30,
    )
)
@settings(deadline=None, max_examples=60, database=None)
def test_leaf_finder_counts_match_training_sample_counts(vectors):
    bag = np.array(vectors)
    nodes = [
        node | {"tree_no": 0}
        for node in grow_tree(bag, list(FEATURES), np.random.default_rng(0))
    ]
    leaves = Forest(create_arrow_table(nodes, FOREST_NODE)).leaves
    counts = LeafFinder(leaves.tree_no, leaves.low, leaves.high).count_rows(list(bag.T))
    assert dict(zip(leaves.node_no, counts)) == {
        n["node_no"]: n["sample_count"] for n in nodes if "feature" not in n
    }


def test_large_forest_scores_match_tree_traversal(spark):
    rng = np.random.default_rng(5)
    nodes = [
        node | {"tree_no": tree_no}
        for tree_no in range(130)
        for node in grow_tree(rng.uniform(0, 3, (512, 8)), list(FEATURES), rng)
    ]
    rows = awkward_data.generate_feature_rows(300)
    scored_df = with_scores(
        create_df(spark, rows, FEATURIZED_EVENT).coalesce(1),
        Forest(create_arrow_table(nodes, FOREST_NODE)),
    )
    assert column(scored_df, "anomaly_score", "event_id") == pytest.approx(
        brute_force.scores(nodes, rows), rel=1e-12
    )


def test_scores_are_invariant_to_feature_standardization(spark):
    features_df = create_df(
        spark, awkward_data.generate_feature_rows(), FEATURIZED_EVENT
    )
    unscaled_df, scaled_df = (
        with_scores(df, fit(df, ForestSettings(tree_count=20))).select(
            "event_id", "anomaly_score"
        )
        for df in (features_df, standardize_features(features_df))
    )
    assert_same_rows(scaled_df, unscaled_df)


def test_outlier_ranks_first_and_identical_rows_score_equally(spark):
    rows = [
        {"event_id": n, "hour_deviation": n % 7 / 7, "bytes_ratio": n % 3}
        for n in range(400)
    ]
    rows.append({"event_id": 400, "hour_deviation": 30.0, "bytes_ratio": 500.0})
    features_df = create_df(spark, rows, FEATURIZED_EVENT)
    scored_rows = collect_records(
        detect(features_df, train(features_df, contamination=0.01)), "anomaly_score"
    )

    assert scored_rows[-1]["event_id"] == 400 and scored_rows[-1]["predicted_anomaly"]
    assert (
        len({(row["event_id"] % 21, row["anomaly_score"]) for row in scored_rows[:-1]})
        == 21
    )


@pytest.mark.parametrize("row_count", [0, 1, 40])
def test_constant_features_score_one_half(spark, row_count):
    features_df = create_df(
        spark, [{"event_id": n} for n in range(row_count)], FEATURIZED_EVENT
    )
    scored_rows = collect_records(
        detect(features_df, train(features_df, ForestSettings(tree_count=4)))
    )
    assert [row["anomaly_score"] for row in scored_rows] == pytest.approx(
        [0.5] * row_count
    )
    assert not any(row["predicted_anomaly"] for row in scored_rows)


@pytest.mark.parametrize(
    "damage",
    [
        lambda nodes: [],
        lambda nodes: nodes[1:],
        lambda nodes: nodes[:-1],
        lambda nodes: [node for node in nodes if node["tree_no"] != 1],
        lambda nodes: [nodes[0] | {"feature": "shoe_size"}, *nodes[1:]],
    ],
    ids=["no-nodes", "no-root", "no-leaf", "no-tree", "unknown-feature"],
)
def test_incomplete_forest_fails_validation(damage):
    with pytest.raises(InvalidForestError):
        Forest(
            create_arrow_table(damage(awkward_data.forest_nodes(3)), FOREST_NODE)
        ).require_complete()


def test_settings_reject_oversized_forest():
    with pytest.raises(ValueError, match="nodes"):
        ForestSettings(tree_count=1_000, sample_size=100_000)


def test_model_round_trips_and_load_rejects_interrupted_save(spark, tmp_path):
    path = str(tmp_path / "model")
    model = store.Model(
        Forest(create_arrow_table(awkward_data.forest_nodes(3), FOREST_NODE)), 0.7, 9
    )
    store.save(spark, model, path)
    loaded_model = store.load(spark, path)
    assert (
        loaded_model.cutoff,
        loaded_model.seed,
        loaded_model.forest.sample_size,
    ) == (0.7, 9, 256)
    assert_same_rows(loaded_model.forest.nodes, model.forest.nodes)

    with stopping_at(files, "write_note", lambda *args: args[-1] == "saved"):
        store.save(spark, model, path)
    with pytest.raises(InvalidForestError, match="not saved"):
        store.load(spark, path)
