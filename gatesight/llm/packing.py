"""Pack documents into training sequences using best-fit bin packing with conflicts.

A document is split into chunks only if it exceeds the context length. Two chunks conflict if they
share a source or a duplicate cluster, since attention across them would reward copying. Documents
are hash-partitioned into shards of bounded size, which spreads a dominant source or cluster evenly,
and each shard is packed by one task.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatesight.functions.columns import alias_columns
from gatesight.llm.blocks import Kernel, TextFunction, with_text_columns
from gatesight.llm.tokenizer import Tokenizer
from gatesight.operators.lookup import lookup
from gatesight.parallel import task_count
from gatesight.sources.scratch import materialize

CONTEXT_LENGTH = 2_048

_DOCUMENT_COLUMNS = ["doc_id", "source", "cluster"]
_PIECE_KEY_COLUMNS = ["key", "token_start"]
_PLACEMENT_SCHEMA = "sequence_id bigint, position int, token_start bigint, n_tokens int"
_SEQUENCES_PER_SHARD = 2**32


def pack(
    docs: DataFrame, context_length: int = CONTEXT_LENGTH, chunks_per_shard: int = 8_192
) -> DataFrame:
    """Assign documents (doc_id, source, cluster, n_tokens) to sequences, one row per chunk.

    A chunk covers `n_tokens` tokens of its document starting at `token_start`, and is placed at
    `position` in sequence `sequence_id`. Sequence ids are unique but not consecutive, and do not
    depend on how the input is partitioned.

    Every document gets an end token, so one with a null or zero count occupies a single token.
    A null source or cluster never conflicts. Duplicate rows are each packed separately.
    """
    if context_length < 1 or chunks_per_shard < 1:
        raise ValueError("the context length and the shard size must be positive")
    length = (F.greatest("n_tokens", F.lit(0)).cast("long") + 1).alias("length")
    distinct_df = docs.groupBy(*_DOCUMENT_COLUMNS, length).agg(
        F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "lengths")
    chunk_count_df = distinct_df.agg(
        F.sum(F.ceil(F.col("length") / context_length) * F.col("copies"))
    )
    num_shards = math.ceil((chunk_count_df.first()[0] or 1) / chunks_per_shard)

    # Distribute duplicate rows round-robin, starting at the shard the row hashes to.
    shard_offsets = F.explode(
        F.sequence(F.lit(0), F.least("copies", F.lit(num_shards)) - 1)
    )
    base_shard = F.pmod(F.xxhash64(*_DOCUMENT_COLUMNS, "length"), F.lit(num_shards))
    sharded_df = distinct_df.withColumn("turn", shard_offsets).select(
        *_DOCUMENT_COLUMNS,
        "length",
        ((base_shard + F.col("turn")) % num_shards).alias("shard"),
        F.ceil((F.col("copies") - F.col("turn")) / num_shards).alias("copies"),
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, key[0].as_py() * _SEQUENCES_PER_SHARD, context_length)

    schema = StructType(
        [
            *StructType.fromDDL(_PLACEMENT_SCHEMA),
            *sharded_df.select(*_DOCUMENT_COLUMNS).schema,
        ]
    )
    num_partitions = min(num_shards, task_count(docs.sparkSession))
    return (
        sharded_df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(
    placements: DataFrame,
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_token: int,
    context_length: int = CONTEXT_LENGTH,
    on: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build the sequences planned by `pack`: sequence_id, token_ids, doc_ids and positions.

    `docs` contains the texts whose tokens were counted, and `on` is the join key from chunks to
    texts. The join is null-safe, and duplicate rows are allowed. An error is raised if different
    texts share a key, or if a chunk has no text or does not match its planned length.
    """

    def make_kernel() -> Kernel:
        encode = tokenizer.encoder()

        def encode_chunks(text: str) -> list[tuple[int, list[int]]]:
            token_ids = [*encode(text), end_token]
            starts = range(0, len(token_ids), context_length)
            return [
                (start, token_ids[start : start + context_length]) for start in starts
            ]

        return lambda texts: {
            "pieces": [encode_chunks(text) for text in texts.to_pylist()]
        }

    schema = {"pieces": "array<struct<token_start: bigint, ids: array<int>>>"}
    join_key = F.to_json(F.struct(*on)).alias("key")
    encoded_df = with_text_columns(
        docs.select(join_key, "text"), "text", TextFunction(schema, make_kernel)
    )
    chunks_df = materialize(encoded_df.select("key", F.inline("pieces")), "pieces")
    if _has_duplicates(chunks_df):
        chunks_df = materialize(chunks_df.distinct(), "pieces")
        if _has_duplicates(chunks_df):
            raise ValueError(f"different texts have the same {' and '.join(on)}")

    joined_df = lookup(
        placements.withColumn("key", join_key),
        chunks_df,
        _PIECE_KEY_COLUMNS,
        "left",
        "sequence_id",
    )
    error_message = F.format_string(
        "document %s does not have the tokens that were planned", "doc_id"
    )
    has_expected_length = F.size("ids") == F.col("n_tokens")
    validated_ids = F.when(has_expected_length, F.col("ids")).otherwise(
        F.raise_error(error_message)
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", validated_ids.alias("ids")))
    )
    return joined_df.groupBy("sequence_id").agg(
        F.flatten(sorted_chunks["ids"]).alias("token_ids"),
        *alias_columns(
            doc_ids=sorted_chunks["doc_id"], positions=sorted_chunks["position"]
        ),
    )


def best_fit(
    sizes: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, position) for each item in order, using the tightest conflict-free bin."""
    bins_by_residual: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_bit, cluster_bit in zip(sizes, source_bits, cluster_bits):
        for i in range(bisect_left(bins_by_residual, (size,)), len(bins_by_residual)):
            residual, bin_id, source_mask, cluster_mask = bins_by_residual[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del bins_by_residual[i]
                break
        else:
            residual = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        yield bin_id, capacity - residual
        if residual > size:
            updated_bin = (
                residual - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
            insort(bins_by_residual, updated_bin)


def _has_duplicates(chunks_df: DataFrame) -> bool:
    return (
        not chunks_df.groupBy(*_PIECE_KEY_COLUMNS).count().filter("count > 1").isEmpty()
    )


def _pack_shard(shard: pa.Table, first_sequence_id: int, capacity: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in [*_DOCUMENT_COLUMNS, "length"]]
    )
    rows = np.repeat(np.arange(len(shard)), shard["copies"].to_numpy())
    lengths = shard["length"].to_numpy()
    chunk_counts = -(-lengths[rows] // capacity)
    rows = np.repeat(rows, chunk_counts)
    starts = (
        np.arange(len(rows))
        - np.repeat(chunk_counts.cumsum() - chunk_counts, chunk_counts)
    ) * capacity
    sizes = np.minimum(lengths[rows] - starts, capacity)

    # Pack the most common source first: it needs one bin per chunk, and if its short chunks came
    # last, every other bin would already be full. Otherwise, pack in order of decreasing size.
    source_codes = _factorize(shard["source"])[rows]
    most_common_source = np.bincount(
        source_codes[source_codes >= 0], minlength=1
    ).argmax()
    order = np.lexsort([-sizes, source_codes != most_common_source])
    chunks = shard.select(_DOCUMENT_COLUMNS).take(rows[order])
    starts = starts[order]
    sizes = sizes[order]
    conflict_masks = _build_conflict_masks(chunks["source"]), _build_conflict_masks(
        chunks["cluster"]
    )
    bin_ids, positions = np.array(
        list(best_fit(sizes.tolist(), *conflict_masks, capacity))
    ).T
    placement = {
        "sequence_id": first_sequence_id + bin_ids,
        "position": positions.astype(np.int32),
        "token_start": starts,
        "n_tokens": sizes.astype(np.int32),
    }
    return pa.table(placement | {name: chunks[name] for name in _DOCUMENT_COLUMNS})


def _build_conflict_masks(values: pa.ChunkedArray) -> list[int]:
    """Map each repeated value to its own single-bit mask, and unique values and nulls to 0."""
    codes = _factorize(values)
    repeated_codes = np.flatnonzero(np.bincount(codes[codes >= 0]) > 1).tolist()
    mask_by_code = {code: 1 << i for i, code in enumerate(repeated_codes)}
    return [mask_by_code.get(code, 0) for code in codes.tolist()]


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, with -1 for null."""
    return values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
