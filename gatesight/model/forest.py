"""A fitted isolation forest. Model size is bounded by the settings, regardless of data volume."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatesight.functions.draws import DEFAULT_SEED
from gatesight.model.trees import expected_path_length
from gatesight.schema import FEATURES, FOREST_NODE

# Every task holds the whole forest in memory. The default settings give at most 102,200 nodes.
MAX_NODES = 1_000_000

_LEAF_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "depth": pa.int32(),
        "sample_count": pa.int32(),
        "path_length": pa.float64(),
    }
)


class InvalidForestError(ValueError):
    """Raised when the nodes do not form a forest that can score events."""


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters. With fewer than `sample_size` rows, each tree uses all of them."""

    tree_count: int = 200
    sample_size: int = 256
    seed: int = DEFAULT_SEED
    features: tuple[str, ...] = tuple(FEATURES)

    def __post_init__(self):
        if self.tree_count < 1 or self.sample_size < 1:
            raise ValueError("a forest needs at least one tree and one row per tree")
        if self.seed < 0:
            raise ValueError("the seed must not be negative")
        if self.tree_count * (2 * self.sample_size - 1) > MAX_NODES:
            raise ValueError(f"these settings could give more than {MAX_NODES:,} nodes")
        if not self.features or not set(self.features) <= set(FEATURES):
            raise ValueError(f"features must be some of {', '.join(FEATURES)}")


class Leaves(NamedTuple):
    """One entry per reachable leaf, ordered by tree. A leaf matches rows with low < x <= high."""

    tree_no: np.ndarray
    node_no: np.ndarray
    path_length: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, with at least the columns of `schema.FOREST_NODE`."""

    nodes: pa.Table

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Forest":
        """Collect the nodes to the driver, rejecting a forest too large to send to every task."""
        node_table = nodes.limit(MAX_NODES + 1).toArrow()
        if node_table.num_rows > MAX_NODES:
            raise InvalidForestError(f"the forest has more than {MAX_NODES:,} nodes")
        return cls(node_table)

    @cached_property
    def _by_position(self) -> dict[tuple[int, int], dict]:
        nodes = self.nodes.select(list(FOREST_NODE)).to_pylist()
        return {(node["tree_no"], node["node_no"]): node for node in nodes}

    @cached_property
    def tree_numbers(self) -> list[int]:
        """The tree numbers in ascending order."""
        return sorted({tree_no for tree_no, _ in self._by_position})

    @property
    def sample_size(self) -> int:
        """The number of training rows per tree, or 0 if the forest was trained on empty input."""
        return max(
            (self._node(tree_no, 1)["sample_count"] for tree_no in self.tree_numbers),
            default=0,
        )

    @cached_property
    def leaves(self) -> Leaves:
        """The leaves as bounding boxes. Raises `InvalidForestError` if a path reaches no leaf."""
        leaves = [
            leaf for tree_no in self.tree_numbers for leaf in self._leaves_of(tree_no)
        ]
        return Leaves(
            *(
                np.array([leaf[i] for leaf in leaves])
                for i in range(len(Leaves._fields))
            )
        )

    def savings(self) -> np.ndarray:
        """Return the reduction in expected path length per feature for each entry in `leaves`.

        Descending to a child adds one split but avoids the expected splits for its sibling's rows.
        A leaf's contributions therefore sum to the root's expected path length minus the leaf's
        path length.
        """
        contributions = np.zeros((len(self.leaves.node_no), len(FEATURES)))
        feature_indices = {name: i for i, name in enumerate(FEATURES)}
        leaf_keys = zip(self.leaves.tree_no.tolist(), self.leaves.node_no.tolist())
        for leaf_contributions, (tree_no, node_no) in zip(contributions, leaf_keys):
            path = [
                self._node(tree_no, node_no >> shift)
                for shift in range(node_no.bit_length())
            ]
            for child, parent in pairwise(path):
                parent_length, child_length = (
                    expected_path_length(node["sample_count"])
                    for node in (parent, child)
                )
                leaf_contributions[feature_indices[parent["feature"]]] += (
                    parent_length - child_length - 1
                )
        return contributions

    def leaf_table(self) -> pa.Table:
        """Return all leaves (nodes with no split feature) with their depth and path length."""
        leaves = [
            node | {"depth": _depth(node), "path_length": _path_length(node)}
            for node in self._by_position.values()
            if node["feature"] is None
        ]
        return pa.Table.from_pylist(leaves, _LEAF_SCHEMA)

    def require_complete(self, tree_count: int | None = None) -> "Forest":
        """Raise `InvalidForestError` unless trees are complete and numbered consecutively from 0."""
        expected_count = len(self.tree_numbers) if tree_count is None else tree_count
        if not expected_count or np.unique(self.leaves.tree_no).tolist() != list(
            range(expected_count)
        ):
            raise InvalidForestError("the forest lacks some of its trees")
        return self

    def _node(self, tree_no: int, node_no: int) -> dict:
        node = self._by_position.get((tree_no, node_no))
        if node is None:
            raise InvalidForestError(f"tree {tree_no} lacks node {node_no}")
        if node["feature"] is not None and node["feature"] not in FEATURES:
            raise InvalidForestError(
                f"tree {tree_no} splits on the unknown feature {node['feature']!r}"
            )
        return node

    def _leaves_of(self, tree_no: int) -> Iterator[tuple]:
        stack = [
            (1, dict.fromkeys(FEATURES, -math.inf), dict.fromkeys(FEATURES, math.inf))
        ]
        while stack:
            node_no, low, high = stack.pop()
            node = self._node(tree_no, node_no)
            feature = node["feature"]
            if feature is None:
                yield tree_no, node_no, _path_length(node), list(low.values()), list(
                    high.values()
                )
                continue
            # As in SQL, no value is <= a null threshold.
            threshold = -math.inf if node["threshold"] is None else node["threshold"]
            split_bound = {feature: min(max(threshold, low[feature]), high[feature])}
            stack += [
                (2 * node_no + 1, low | split_bound, high),
                (2 * node_no, low, high | split_bound),
            ]


def _depth(node: dict) -> int:
    return node["node_no"].bit_length() - 1


def _path_length(leaf: dict) -> float:
    return _depth(leaf) + expected_path_length(leaf["sample_count"])
