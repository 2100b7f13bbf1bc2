"""Approximate nearest neighbour search by Euclidean distance, using a random-projection forest.

The forest is built on a bounded sample, and each vector is stored once with its leaf id in each
tree. Each query selects the leaves to probe once, using a priority queue shared by all trees. Query
blocks are then cogrouped with index shards, and all vectors in the probed leaves are reranked by
exact distance. Rows are sharded evenly rather than by leaf, so duplicate vectors cause no skew.

Input tables have the columns vec_id and embedding. A row is ignored if its id is null, or its
vector is null, all zero, not of the most common length, or has a null or non-finite component.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gatesight.functions.columns import alias_columns
from gatesight.llm.projection_forest import ProjectionForest
from gatesight.llm.sampling import sample_at_most
from gatesight.operators.ranking import top_n_per_group
from gatesight.parallel import task_count
from gatesight.sources.scratch import materialize

# Per-task memory budget for each side of the cogroup: the index shard and the query block.
BYTES_PER_SIDE = 64 * 2**20

_RERANK_BATCH_SIZE = 1_024
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaves": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Index:
    """A forest and its indexed rows (vec_id, embedding, leaves); `size` is the row count."""

    forest: ProjectionForest
    rows: DataFrame
    size: int


def build_index(
    vectors: DataFrame, trees: int = 48, max_sample_size: int = 8_192, seed: int = 42
) -> Index:
    """Build a forest on at most `max_sample_size` distinct vectors and index every valid row."""
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common.length if most_common else 1
    valid_df = _filter_valid_vectors(vectors, dimensions)
    sample = sample_at_most(valid_df.select("embedding"), max_sample_size).toArrow()[
        "embedding"
    ]
    forest = ProjectionForest.grow(
        _to_matrix(sample, dimensions).astype(float), trees, seed
    )

    @F.arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return _to_list_array(
            forest.leaves(_to_matrix(embeddings, dimensions).astype(float))
        )

    indexed_df = materialize(
        valid_df.withColumn("leaves", assign_leaves("embedding")), "index"
    )
    return Index(forest, indexed_df, indexed_df.count())


def search(
    index: Index, queries: DataFrame, k: int = 10, leaves: int | None = None
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as query_id, rank, vec_id and score.

    Ranks start at 1, and the score is the distance in double precision. Ties go to the smaller
    vec_id. Rows with the query's own id are excluded, and other duplicate rows count as separate
    candidates. Queries are deduplicated by id, keeping the lexicographically smallest vector.

    Each query probes `leaves` leaves, which defaults to `estimate_leaves_for_recall`. If those
    contain fewer than `k` candidates, the query falls back to exact search.
    """
    forest = index.forest
    visits = leaves or estimate_leaves_for_recall(index, k)

    @F.arrow_udf("array<int>")
    def select_probes(embeddings: pa.Array) -> pa.Array:
        vectors = _to_matrix(embeddings, forest.dimensions).astype(float)
        leaf_ids = [
            np.fromiter(islice(forest.visit(vec), visits), np.int32) for vec in vectors
        ]
        return pa.array(leaf_ids, pa.list_(pa.int32()))

    probes_df = _deduplicate_queries(index, queries).withColumn(
        "probes", select_probes("embedding")
    )
    probes_df = materialize(probes_df, "probes")
    matches_df = materialize(
        _find_top_k(index, probes_df, k, visits).drop("leaves"), "neighbours"
    )
    complete_ids = matches_df.where(F.col("rank") == k).select("query_id")
    fallback_df = probes_df.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    if fallback_df.count() == 0:
        return matches_df
    return matches_df.join(complete_ids, "query_id", "left_semi").union(
        exact_search(index, fallback_df, k)
    )


def exact_search(index: Index, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact `k` nearest neighbours, equivalent to `search` probing every leaf."""
    return _brute_force_search(index, queries, k).drop("leaves")


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    missed_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left_anti")
    return 1 - missed_df.count() / max(exact_df.count(), 1)


def estimate_leaves_for_recall(
    index: Index, k: int = 10, target_recall: float = 0.98, num_trials: int = 200
) -> int:
    """Estimate how many leaves a query must probe to reach `target_recall`.

    This depends on how clustered the vectors are, so it is measured: `num_trials` indexed vectors
    are searched by brute force, then their leaves are probed in priority order until every true
    neighbour is found.
    """
    sample_df = materialize(
        sample_at_most(index.rows.drop("leaves"), num_trials), "trials"
    )
    neighbour_leaves = defaultdict(list)
    for match in _brute_force_search(index, sample_df, k).collect():
        neighbour_leaves[match.query_id].append(set(match.leaves))
    probe_counts = []
    for query in _deduplicate_queries(index, sample_df).collect():
        missing = neighbour_leaves[query.vec_id]
        for num_probed, leaf in enumerate(
            index.forest.visit(np.array(query.embedding)), 1
        ):
            if not missing:
                break
            probe_counts += [num_probed for leaf_ids in missing if leaf in leaf_ids]
            missing = [leaf_ids for leaf_ids in missing if leaf not in leaf_ids]
    num_trees = len(index.forest.offsets)
    return max(
        num_trees, int(np.quantile(probe_counts or [0], target_recall, method="higher"))
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return df.where(F.size("embedding") == dimensions) if dimensions else df


def _deduplicate_queries(index: Index, queries: DataFrame) -> DataFrame:
    valid_df = _filter_valid_vectors(queries, index.forest.dimensions)
    partitioned_df = valid_df.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
    )
    return partitioned_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _brute_force_search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    full_scan_queries = _deduplicate_queries(index, queries).withColumn(
        "probes", F.lit(None).cast("array<int>")
    )
    return _find_top_k(index, full_scan_queries, k, visits=0)


def _find_top_k(index: Index, queries: DataFrame, k: int, visits: int) -> DataFrame:
    """Rerank each query block against each index shard, then merge the per-shard top `k`."""
    vector_bytes = 8 * index.forest.dimensions
    leaf_bytes = 4 * len(index.forest.offsets)
    query_bytes = vector_bytes + 4 * visits + k * leaf_bytes
    num_blocks = max(math.ceil(queries.count() * query_bytes / BYTES_PER_SIDE), 1)
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    index_bytes = index.size * (vector_bytes + leaf_bytes)
    num_shards = math.ceil(max(index_bytes / BYTES_PER_SIDE, num_cores / num_blocks))

    def hash_to_bucket(num_buckets: int, key: Column | str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_by_shard_and_block(
        df: DataFrame, shard: Column, block: Column
    ) -> GroupedData:
        keyed_df = df.select("*", *alias_columns(shard=shard, block=block))
        num_partitions = 2 * min(num_shards * num_blocks, task_count(df.sparkSession))
        return keyed_df.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def rerank(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _rerank(shard, block, k)

    # The materialized index is always read in the same order, so row ids are stable on task retry.
    index_groups = group_by_shard_and_block(
        index.rows,
        hash_to_bucket(num_shards, F.monotonically_increasing_id()),
        explode_buckets(num_blocks),
    )
    query_groups = group_by_shard_and_block(
        queries, explode_buckets(num_shards), hash_to_bucket(num_blocks, "vec_id")
    )
    matches_df = index_groups.cogroup(query_groups).applyInArrow(
        rerank, from_arrow_schema(_MATCH_SCHEMA)
    )
    top_k_df = top_n_per_group(matches_df, "rank", ["score", "vec_id"], ["query_id"], k)
    return top_k_df.select("query_id", "rank", "vec_id", "score", "leaves")


def _rerank(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _MATCH_SCHEMA.empty_table()
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    dimensions = len(shard["embedding"][0])
    num_trees = len(shard["leaves"][0])
    vectors, queries = (
        _to_matrix(table["embedding"], dimensions) for table in (shard, block)
    )
    dtype = np.result_type(vectors, queries, np.float32)
    vectors, queries = (
        matrix.astype(dtype, copy=False) for matrix in (vectors, queries)
    )
    squared_norms = np.einsum("vd,vd->v", vectors, vectors, dtype=float)
    leaf_ids = _to_matrix(shard["leaves"], num_trees).ravel()
    rows_by_leaf = leaf_ids.argsort() // num_trees
    leaf_starts = np.append(0, np.bincount(leaf_ids).cumsum())

    nearest, scores = [], []
    for query_id, query, probes in zip(query_ids, queries, block["probes"].to_numpy()):
        is_candidate = np.full(len(vec_ids), probes is None)
        if probes is not None:
            starts = leaf_starts.take(probes, mode="clip")
            sizes = leaf_starts.take(probes + 1, mode="clip") - starts
            positions = np.arange(sizes.sum()) + np.repeat(
                starts + sizes - sizes.cumsum(), sizes
            )
            is_candidate[rows_by_leaf[positions]] = True
        candidates = np.flatnonzero(is_candidate & (vec_ids != query_id))
        candidates = _contenders(vectors, squared_norms, candidates, query, k)
        distances = _compute_distances(vectors, candidates, query.astype(float))
        top_k = np.lexsort([vec_ids[candidates], distances])[:k]
        nearest.append(candidates[top_k])
        scores.append(distances[top_k])
    rows = np.concatenate(nearest)
    match_query_ids = np.repeat(query_ids, [len(indices) for indices in nearest])
    return pa.table(
        [
            match_query_ids,
            vec_ids[rows],
            np.concatenate(scores),
            shard["leaves"].take(rows),
        ],
        _MATCH_SCHEMA,
    )


def _contenders(
    vectors: np.ndarray,
    squared_norms: np.ndarray,
    rows: np.ndarray,
    query: np.ndarray,
    k: int,
) -> np.ndarray:
    """Prune the candidate `rows` to those that could be among the `k` nearest.

    Distances are estimated cheaply from dot products in the vectors' native precision. A row is
    pruned only if `k` others are nearer even under worst-case rounding error.
    """
    if len(rows) <= k:
        return rows
    batches = (
        rows[i : i + _RERANK_BATCH_SIZE]
        for i in range(0, len(rows), _RERANK_BATCH_SIZE)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norm_sums = squared_norms[rows] + np.square(query, dtype=float).sum()
        estimates = squared_norm_sums - 2 * np.concatenate(
            [vectors.take(batch, 0) @ query for batch in batches]
        )
    if not np.isfinite(estimates).all():
        return rows
    float_info = np.finfo(vectors.dtype)
    error_bounds = (
        4 * (len(query) + 2) * (squared_norm_sums * float_info.eps + float_info.tiny)
    )
    return rows[
        estimates - error_bounds <= np.partition(estimates + error_bounds, k - 1)[k - 1]
    ]


def _compute_distances(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    squared_distances = np.empty(len(rows))
    for start in range(0, len(rows), _RERANK_BATCH_SIZE):
        batch = slice(start, start + _RERANK_BATCH_SIZE)
        diffs = vectors.take(rows[batch], 0) - query
        np.einsum("vd,vd->v", diffs, diffs, out=squared_distances[batch])
    return np.sqrt(squared_distances)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(-1, width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
