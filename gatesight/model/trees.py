"""Isolation tree routines that run within a task: tree construction and batched leaf lookup.

Implements Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). The root is node 1, and the children
of node k are 2k (value <= threshold) and 2k + 1.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

_WORD_BITS = 64

# Block sizes that keep the lookup tables linear in forest size and a batch's masks in CPU cache.
_WORDS_PER_TABLE = 256
_ROW_BATCH_SIZE = 256


def expected_path_length(size: int) -> float:
    """Return c(size), the expected number of further splits to isolate one of `size` rows."""
    if size <= 2:
        return float(size == 2)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def grow_tree(
    bag: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> Iterator[dict]:
    """Yield the nodes of a tree grown on `bag`, whose columns are named by `features`."""
    max_depth = math.ceil(math.log2(len(bag)))
    stack = [(1, bag)]
    while stack:
        node_no, rows = stack.pop()
        depth = node_no.bit_length() - 1
        node = {"node_no": node_no, "depth": depth, "sample_count": len(rows)}
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_cols = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_cols.size:
            yield node | {"path_length": depth + expected_path_length(len(rows))}
            continue
        feature_draw, split_fraction = rng.random(2)
        column = splittable_cols[int(feature_draw * splittable_cols.size)]
        candidate = low[column] * (1 - split_fraction) + high[column] * split_fraction
        # Rounding can push the candidate outside [low, high), which would leave a child empty.
        threshold = float(
            candidate if low[column] <= candidate < high[column] else low[column]
        )
        yield node | {"feature": features[column], "threshold": threshold}
        left_mask = rows[:, column] <= threshold
        stack += [(2 * node_no + 1, rows[~left_mask]), (2 * node_no, rows[left_mask])]


class LeafFinder:
    """Finds a row's leaf in all trees at once, using bitmasks instead of tree traversal.

    Each leaf is a bounding box, `low < x <= high`, mapped to one bit in its tree's 64-bit words.
    For each feature, a lookup table maps each interval between consecutive thresholds to a bitmask
    of the leaves covering it. ANDing one table row per feature leaves exactly one bit set per tree.
    Based on Lucchese et al., "QuickScorer" (SIGIR 2015).
    """

    def __init__(self, tree_no: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Build the lookup tables from arrays with one row per leaf, sorted by tree."""
        self.leaf_count = len(tree_no)
        bit_index = (
            np.arange(len(tree_no)) - np.searchsorted(tree_no, tree_no)
        ) % _WORD_BITS
        word_index = np.cumsum(bit_index == 0) - 1
        self._blocks = []
        for block in np.unique(word_index // _WORDS_PER_TABLE):
            leaves = np.flatnonzero(word_index // _WORDS_PER_TABLE == block)
            words, bits = word_index[leaves] % _WORDS_PER_TABLE, bit_index[leaves]
            # Each word has an extra sentinel slot, used when none of its bits is set.
            slot_to_leaf = np.full((words[-1] + 1, _WORD_BITS + 1), self.leaf_count)
            slot_to_leaf[words, bits] = leaves
            tables = [
                _build_leaf_bitmasks(lo, hi, words, bits)
                for lo, hi in zip(low[leaves].T, high[leaves].T)
            ]
            self._blocks.append((slot_to_leaf.ravel(), tables))

    def sum_over_trees(
        self, columns: list[np.ndarray], leaf_values: np.ndarray
    ) -> np.ndarray:
        """Sum each row's leaf values across all trees. Values may be scalars or vectors."""
        shape = leaf_values.shape[1:]
        sums = np.zeros((len(columns[0]), *shape))
        for slot_to_leaf, tables in self._blocks:
            slot_values = np.concatenate([leaf_values, np.zeros((1, *shape))])[
                slot_to_leaf
            ]
            for row_slice, slots in _iter_leaf_slots(tables, columns):
                sums[row_slice] += slot_values.take(slots, axis=0).sum(axis=1)
        return sums

    def count_rows(self, columns: list[np.ndarray]) -> np.ndarray:
        """Count the rows that fall into each leaf."""
        counts = np.zeros(self.leaf_count + 1, dtype=np.int64)
        for slot_to_leaf, tables in self._blocks:
            slot_counts = np.zeros(len(slot_to_leaf), dtype=np.int64)
            for _, slots in _iter_leaf_slots(tables, columns):
                slot_counts += np.bincount(slots.ravel(), minlength=len(slot_counts))
            counts[slot_to_leaf] += slot_counts
        return counts[:-1]


def _build_leaf_bitmasks(low, high, words, bits) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature's sorted thresholds and the leaf bitmask of the interval ending at each."""
    edges = np.union1d(low, high)
    masks = np.uint64(1) << bits.astype(np.uint64)
    toggles = np.zeros((len(edges) + 1, words[-1] + 1), dtype=np.uint64)
    for bound in (low, high):
        np.bitwise_xor.at(
            toggles, (np.searchsorted(edges, bound, side="right"), words), masks
        )
    return edges, np.bitwise_xor.accumulate(toggles, out=toggles)


def _iter_leaf_slots(tables, columns) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's row slice and, per row and word, the slot of the bit that remains set."""
    lookups = [
        (masks, np.searchsorted(edges, x)) for (edges, masks), x in zip(tables, columns)
    ]
    (first_masks, first_bins), *other_lookups = lookups
    word_offsets = np.arange(first_masks.shape[1]) * (_WORD_BITS + 1)
    for start in range(0, len(first_bins), _ROW_BATCH_SIZE):
        row_slice = slice(start, start + _ROW_BATCH_SIZE)
        leaf_mask = first_masks.take(first_bins[row_slice], axis=0)
        for masks, bins in other_lookups:
            leaf_mask &= masks.take(bins[row_slice], axis=0)
        leaf_mask -= np.uint64(1)
        yield row_slice, word_offsets + np.bitwise_count(leaf_mask)
