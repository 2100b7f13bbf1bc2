"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Training runs FTRL-Proximal in parallel on shards of a labelled sample and averages their states
after each epoch. L1 regularization keeps the model small enough to serialize with scoring tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.llm.blocks import (
    CODE_POINT_DTYPE,
    Kernel,
    TextFunction,
    Words,
    iter_text_blocks,
    text_or_empty,
    with_text_columns,
)
from gatesight.llm.ftrl import Ftrl, sigmoid
from gatesight.llm.sampling import sample_per_class
from gatesight.llm.scripts import build_script_table
from gatesight.operators.lookup import lookup
from gatesight.sources.scratch import materialize

THRESHOLD = 0.3

# Offsets between paired words: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)

# Each word's prefix is also a feature, so that inflected forms share a weight.
_STEM_BYTES = 5 * CODE_POINT_DTYPE.itemsize

_FEATURE_BITS = 40
_FILTER_BITS = 22
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# Log-count ratios are smoothed with a document pseudocount, then scaled down to about 1.
_PRIOR_DOCS = 2.0
_RATIO_SCALE = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their nonzero weights when present, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    docs_per_class: int = 8_000,
    max_features: int = 2**18,
    epochs: int = 4,
    docs_per_shard: int = 3_000,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Fit a model on about `docs_per_class` documents from each of the toxic and clean classes.

    `labels` has columns doc_id and toxic (0 or 1). Null labels and ids are ignored, and a document
    with conflicting labels is treated as toxic. Training uses up to `max_features` of the most
    frequent features that occur in at least two toxic documents. Each is scaled by its log-count
    ratio between the classes, so discriminative features are learned first. If either class has no
    examples, the model predicts a constant score.
    """
    is_toxic = F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    doc_labels = labels.filter(F.isnotnull("doc_id")).groupBy("doc_id").agg(is_toxic)
    sample, sampling_rates = sample_per_class(doc_labels, "toxic", docs_per_class)
    texts = docs.select("doc_id", text_or_empty(text).alias("text"))
    examples = lookup(texts, sample, ["doc_id"], spread_by="text")
    examples = materialize(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )
    num_toxic, num_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if num_toxic in (0, num_examples):
        odds = (num_toxic + 0.5) / (num_examples - num_toxic + 2)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), math.log(odds))

    features, feature_values = _select_features(
        examples, num_toxic / num_examples, max_features
    )
    num_shards = math.ceil(num_examples / docs_per_shard)
    encoded = materialize(_encode_examples(examples, features, num_shards), "encoded")
    state = np.zeros((2, len(feature_values)))
    for _ in range(epochs):
        state = _train_averaged_epoch(
            encoded, num_shards, optimizer, feature_values, state
        )

    weights = optimizer.weights(*state) * feature_values
    nonzero_indices = np.flatnonzero(weights[:-1])
    bias_correction = math.log(sampling_rates[True] / sampling_rates[False])
    return ToxicityModel(
        features[nonzero_indices],
        weights[nonzero_indices],
        float(weights[-1]) - bias_correction,
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each full text, adding `score` (0 to 1) and `predicted` (1 if score >= `threshold`).

    A null or empty text has no features, so its score depends only on the bias.
    """

    def make_kernel() -> Kernel:
        indexer = _FeatureIndexer(model.features)

        def score(texts: pa.Array) -> dict:
            text_indices, feature_indices = indexer(texts)
            margins = (
                np.bincount(text_indices, model.weights[feature_indices], len(texts))
                + model.bias
            )
            return {"score": sigmoid(margins)}

        return score

    scored = with_text_columns(
        docs, text, TextFunction({"score": "double"}, make_kernel)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_char_classes() -> np.ndarray:
    char_classes = (build_script_table() > 0).astype(np.uint8)
    char_classes[ord("0") : ord("9") + 1] = 1
    return char_classes


def _hash_features(
    texts: pa.Array, char_classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for all occurrences of each feature type."""
    words = Words.of(pc.utf8_lower(texts), char_classes)

    def hash_words(vocabulary: pa.Array) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist())
        return np.fromiter(hashes, np.uint64, len(vocabulary))[words.entries]

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _FEATURE_BITS)).view(np.int64)

    unigram_hashes = hash_words(words.distinct)
    yield words.owners, truncate_hashes(unigram_hashes)
    yield words.owners, truncate_hashes(
        ~hash_words(pc.binary_slice(words.distinct, 0, _STEM_BYTES))
    )
    left_hashes = unigram_hashes
    for distance in _PAIR_DISTANCES:
        left_hashes = left_hashes * _HASH_FACTOR
        is_same_text = words.owners[:-distance] == words.owners[distance:]
        pair_hashes = left_hashes[:-distance] + unigram_hashes[distance:]
        yield words.owners[distance:][is_same_text], truncate_hashes(
            pair_hashes[is_same_text]
        )


def _deduplicate_per_text(
    occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(
        np.concatenate(
            [
                text_indices << _FEATURE_BITS | values
                for text_indices, values in occurrences
            ]
        )
    )
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], 2**_FEATURE_BITS)


class _FeatureIndexer:
    """Maps a block of texts to distinct (text index, feature index) pairs for known features."""

    def __init__(self, features: np.ndarray):
        self.classes = _build_char_classes()
        self.features = pa.array(features)
        self.may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self.may_be_known[features >> (_FEATURE_BITS - _FILTER_BITS)] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        candidates = [
            self._likely(*occurrences)
            for occurrences in _hash_features(texts, self.classes)
        ]
        text_indices, hashes = map(np.concatenate, zip(*candidates))
        feature_indices = pc.index_in(hashes, self.features).fill_null(-1).to_numpy()
        return _deduplicate_per_text(
            [
                (
                    text_indices[feature_indices >= 0],
                    feature_indices[feature_indices >= 0],
                )
            ]
        )

    def _likely(
        self, text_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidate_indices = np.flatnonzero(
            self.may_be_known[hashes >> (_FEATURE_BITS - _FILTER_BITS)]
        )
        return text_indices[candidate_indices], hashes[candidate_indices]


def _select_features(
    examples: DataFrame, toxic_fraction: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature hashes, sorted, and their values with 1 appended for the bias."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_classes = _build_char_classes()
        for block in (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        ):
            hashes, doc_counts = np.unique_counts(
                _deduplicate_per_text(_hash_features(block, char_classes))[1]
            )
            yield pa.record_batch({"feature": hashes, "docs": doc_counts})

    counts = examples.filter("toxic").mapInArrow(
        count_doc_frequencies, "feature bigint, docs bigint"
    )
    counts = (
        counts.groupBy("feature").agg(F.sum("docs").alias("docs")).filter("docs >= 2")
    )
    selected = (
        counts.orderBy(F.desc("docs"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    features = selected["feature"].to_numpy()
    toxic_counts = selected["docs"].to_numpy()

    clean_features = _encode_examples(examples.filter("NOT toxic"), features, 1).select(
        F.explode("places")
    )
    clean_features = clean_features.groupBy("col").count().toArrow()
    clean_counts = np.bincount(
        clean_features["col"].to_numpy(),
        clean_features["count"].to_numpy(),
        len(features),
    )
    ratios = (toxic_counts / toxic_fraction + _PRIOR_DOCS) / (
        clean_counts / (1 - toxic_fraction) + _PRIOR_DOCS
    )
    return features, np.append(np.abs(np.log(ratios)) / _RATIO_SCALE, 1.0)


def _encode_examples(
    examples: DataFrame, features: np.ndarray, num_shards: int
) -> DataFrame:
    """Encode each example as feature indices (`places`), and assign it a shard and a sort key."""

    def make_kernel() -> Kernel:
        indexer = _FeatureIndexer(features)

        def encode(texts: pa.Array) -> dict:
            text_indices, feature_indices = indexer(texts)
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            return {
                "places": pa.ListArray.from_arrays(
                    offsets, feature_indices.astype(np.int32)
                )
            }

        return encode

    encoded = with_text_columns(
        examples, "text", TextFunction({"places": "array<int>"}, make_kernel)
    )
    sort_key = F.xxhash64("text")
    shard = F.pmod(sort_key, F.lit(num_shards))
    return encoded.select(
        "toxic", "places", *alias_columns(order=sort_key, shard=shard)
    )


def _train_averaged_epoch(
    encoded: DataFrame,
    num_shards: int,
    optimizer: Ftrl,
    feature_values: np.ndarray,
    state: np.ndarray,
) -> np.ndarray:
    """Train on each shard for one epoch starting from `state`, and average the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, shard_state = shard.sort_by("order"), state.copy()
        indices_with_bias = (
            np.append(idx, len(feature_values) - 1)
            for idx in shard["places"].to_numpy()
        )
        labels = shard["toxic"].to_pylist()
        optimizer.learn(
            *shard_state,
            (
                (idx, feature_values[idx], label)
                for idx, label in zip(indices_with_bias, labels)
            ),
        )
        return pa.table({"shard": shard["shard"][:1], "state": [shard_state.tobytes()]})

    grouped = encoded.repartition(num_shards, "shard").groupBy("shard")
    states = sorted(
        grouped.applyInArrow(train_shard, "shard bigint, state binary").collect()
    )
    return np.mean([np.frombuffer(row.state) for row in states], axis=0).reshape(
        state.shape
    )
