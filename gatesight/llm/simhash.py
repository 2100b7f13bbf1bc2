"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). It runs on deduplicated fingerprints and never reads the document text.
"""

from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records, alias_columns
from gatesight.llm.blocks import TextFunction, with_text_columns
from gatesight.llm.components import connected_components
from gatesight.llm.joins import salted_lookup, temp_column_name
from gatesight.llm.spans import array_literal
from gatesight.operators.lookup import lookup
from gatesight.operators.multisets import union_all
from gatesight.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def make_fingerprinter(shingle_words: int = SHINGLE_WORDS) -> TextFunction:
    """Build a text function for `fingerprint`, the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts, and tied bits are 0. A text with fewer than `shingle_words` words forms one shingle.
    A text that is null or has no words gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": [
                _compute_fingerprint(text, shingle_words) for text in encoded
            ]
        }

    return TextFunction({"fingerprint": "bigint"}, lambda: compute_fingerprints)


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `fingerprint` column; see `make_fingerprinter`."""
    return with_text_columns(docs, text, make_fingerprinter(shingle_words))


def with_components(df: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Label (doc_id, fingerprint) rows with their connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Adds `component_id`
    (minimum doc_id), `component_size` (row count) and `component_fingerprint` (minimum
    fingerprint). All rows are preserved, including duplicates. `component_id` is null only if every
    doc_id in the component is null. The input is materialized, so drop text columns first.
    """
    component_cols = ["component_id", "component_size", "component_fingerprint"]
    df = materialize(df.drop(*component_cols), "fingerprints")
    counts = df.groupBy("fingerprint").agg(
        *alias_columns(first=F.min("doc_id"), copies=F.count("*"))
    )
    counts = materialize(counts, "copies")

    star_edges = connected_components(
        find_hamming_edges(counts.select("fingerprint"), max_distance)
    )
    roots = star_edges.union(star_edges.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    members = counts.join(roots, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    members = members.withColumn(
        "component_fingerprint", F.coalesce("root", "fingerprint")
    )
    members = materialize(members, "members")
    components = members.groupBy("component_fingerprint").agg(
        *alias_columns(component_id=F.min("first"), component_size=F.sum("copies"))
    )
    labels = lookup(
        members, components, ["component_fingerprint"], spread_by="fingerprint"
    )
    labels = materialize(labels.select("fingerprint", *component_cols), "components")
    return salted_lookup(df, labels, "fingerprint", "left").select(
        *df.columns,
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        F.coalesce("component_fingerprint", "fingerprint").alias(
            "component_fingerprint"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id per component, leaving all columns unchanged."""
    key = temp_column_name("key")
    keyed_docs = docs.withColumn(key, F.concat_ws(":", "doc_id", F.xxhash64(text)))
    fingerprints = with_fingerprints(
        keyed_docs.select(key, "doc_id", text), text, shingle_words
    )
    members = with_components(fingerprints.drop(text), max_distance).filter(
        "component_size > 1"
    )
    members = materialize(members, "duplicates")
    candidates = members.filter(F.equal_null("doc_id", "component_id")).groupBy(
        "component_fingerprint"
    )
    canonical_keys = materialize(
        candidates.agg(F.min(key).alias(key), F.count("*").alias("rows")), "keepers"
    )

    keys_to_drop = (
        members.select(key)
        .distinct()
        .join(canonical_keys.filter("rows = 1"), key, "left_anti")
    )
    deduplicated = salted_lookup(
        keyed_docs, materialize(keys_to_drop, "unwanted"), key, "left_anti"
    )
    tied_keys = canonical_keys.filter("rows > 1").select(key)
    if not tied_keys.isEmpty():
        resolved_ties = salted_lookup(
            keyed_docs, tied_keys, key, "left_semi"
        ).dropDuplicates([key])
        deduplicated = deduplicated.unionByName(resolved_ties)
    return deduplicated.drop(key)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket: int = 32
) -> DataFrame:
    """Return edges that transitively connect any two distinct fingerprints within `max_distance`.

    Each bit segment has its own hash table. A fingerprint probes every value in a small Hamming
    ball around its segment value, and candidates are filtered by their full Hamming distance.
    Buckets with more than `max_bucket` entries are excluded from the tables, and their fingerprints
    are paired through midpoints instead. This preserves connectivity and bounds the work per
    fingerprint regardless of skew.
    """
    segments = _build_segments(max_distance)
    fingerprint = F.col("fingerprint")
    buckets = (
        {"segment": segment.number, "value": segment.of(fingerprint)}
        for segment in segments
    )
    entries = fingerprints.select(fingerprint.alias("other"), explode_records(buckets))
    bucket_cols = ["segment", "value"]
    hot_buckets = (
        entries.groupBy(*bucket_cols)
        .count()
        .filter(F.col("count") > max_bucket)
        .drop("count")
    )
    hot_buckets = materialize(hot_buckets, "full-buckets")

    # When both fingerprints are indexed, probing from the higher segment value is sufficient.
    probes = union_all(
        segment.probes(fingerprints, upwards=False) for segment in segments
    )
    if hot_buckets.isEmpty():
        return _filter_by_distance(probes.join(entries, bucket_cols), max_distance)
    hot_fingerprints = (
        lookup(entries, hot_buckets, bucket_cols, "left_semi", "other")
        .select("other")
        .distinct()
    )
    hot_fingerprints = materialize(hot_fingerprints.toDF("fingerprint"), "crowded")
    probes = union_all(
        [
            probes,
            *(segment.probes(hot_fingerprints, upwards=True) for segment in segments),
        ]
    )
    pairs = probes.join(
        lookup(entries, hot_buckets, bucket_cols, "left_anti", "other"), bucket_cols
    )
    return _filter_by_distance(
        union_all([pairs, _find_midpoint_pairs(hot_fingerprints, max_distance)]),
        max_distance,
    )


@dataclass(frozen=True)
class _Segment:
    number: int
    bits: range
    radius: int

    def of(self, fingerprint: Column) -> Column:
        shifted = F.shiftrightunsigned(fingerprint, self.bits.start)
        return shifted.bitwiseAND(2 ** len(self.bits) - 1)

    def probes(self, fingerprints: DataFrame, upwards: bool) -> DataFrame:
        """Return the Hamming ball values above each segment value if `upwards`, else the rest."""
        segment_value = self.of(F.col("fingerprint"))
        probe_value = segment_value.bitwiseXOR(F.col("flip"))
        exploded = fingerprints.withColumn(
            "flip", F.explode(_hamming_ball_masks(len(self.bits), self.radius))
        )
        return exploded.filter((probe_value > segment_value) == upwards).select(
            "fingerprint", *alias_columns(segment=F.lit(self.number), value=probe_value)
        )


def _build_segments(max_distance: int) -> list[_Segment]:
    """Split the bits so any pair within `max_distance` is within at least one segment's radius."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    count = max(2, max_distance // 2 + 1)
    radius, remainder = divmod(max_distance, count)
    segments = (
        _Segment(
            i,
            range(FINGERPRINT_BITS * i // count, FINGERPRINT_BITS * (i + 1) // count),
            radius - (i > remainder),
        )
        for i in range(count)
    )
    return [segment for segment in segments if segment.radius >= 0]


def _hamming_ball_masks(width: int, radius: int) -> Column:
    """Return an array of all `width`-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return array_literal(masks.view(np.int64), "bigint")


def _find_midpoint_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair the fingerprints around each candidate midpoint with the fingerprint nearest to it.

    Any two fingerprints within `max_distance` share a midpoint, and both are within `max_distance`
    of the fingerprint nearest to that midpoint.
    """
    fingerprint = F.col("fingerprint")
    exploded = fingerprints.withColumn(
        "flip",
        F.explode(_hamming_ball_masks(FINGERPRINT_BITS, (max_distance + 1) // 2)),
    )
    midpoint = fingerprint.bitwiseXOR(F.col("flip"))
    midpoint_window = Window.partitionBy(midpoint).orderBy(
        F.bit_count("flip"), fingerprint
    )
    return exploded.select(
        fingerprint, F.first(fingerprint).over(midpoint_window).alias("other")
    )


def _filter_by_distance(pairs: DataFrame, max_distance: int) -> DataFrame:
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return pairs.filter(distance.between(1, max_distance)).select(
        "fingerprint", "other"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - batch_start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
