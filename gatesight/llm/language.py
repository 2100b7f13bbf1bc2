"""Language identification with span-level labels for mixed-language text.

A word is a run of letters in a single script. The script restricts the candidates to languages that
use it, and those are scored with character n-grams. Viterbi decoding then finds the label sequence
that maximizes the total score, minus a penalty for each language switch.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.llm.blocks import (
    BLOCK_BYTES,
    CODE_POINT_DTYPE,
    Kernel,
    TextFunction,
    Words,
    iter_text_blocks,
    text_or_empty,
    with_text_columns,
)
from gatesight.llm.sampling import sample_per_class
from gatesight.llm.scripts import SCRIPT_COUNT, build_script_table
from gatesight.llm.viterbi import decode_best_runs

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 2**20

_MAX_NGRAM_LENGTH = 5
_HASH_FACTOR = np.uint32(0x9E3779B1)

# A language uses a script if that script accounts for more than this fraction of its words.
_MIN_SCRIPT_SHARE = 0.02

# Smoothing weight for mixing the mean of all languages into each language's n-gram frequencies.
_BACKGROUND_SHARE = 0.02

# A word's n-grams overlap, so their evidence is divided by this factor. The cap (in nats) limits
# how much one word, such as a foreign name, can penalize a language that uses its script.
_NGRAM_OVERLAP_FACTOR = 3.0
_MAX_WORD_EVIDENCE = 6.0

# Quantize scores to this step so that sums are exact and independent of block boundaries.
_SCORE_STEP = 1 / 16

# A block holds a score for each character and language, so more languages mean smaller blocks.
_SCORES_PER_BLOCK = 2**24

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "lang_spans": "array<struct<start: int, end: int, lang: string>>",
}


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per n-gram bucket and usage flags per script, with a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses_script: np.ndarray


def train(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 3_000,
    bucket_bits: int = 18,
) -> LanguageModel:
    """Train an n-gram model on a sample of about `docs_per_language` full texts per language.

    Rows without a language label are ignored, and texts are deduplicated.
    """
    labelled_df = docs.select(
        text_or_empty(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    sample_df, class_fractions = sample_per_class(
        labelled_df, "lang", docs_per_language
    )
    languages = tuple(sorted(class_fractions))
    num_buckets = 2**bucket_bits
    if num_buckets * len(languages) * np.float32().nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"with {len(languages)} languages, the model needs fewer bucket bits"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scripts = build_script_table()
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = sum(
                    _count_ngrams_and_scripts(block, scripts, bucket_bits)
                    for block in iter_text_blocks(texts)
                )
                nonzero_indices = np.flatnonzero(counts)
                flat_indices = nonzero_indices * len(languages) + languages.index(
                    language
                )
                yield pa.record_batch(
                    {"cell": flat_indices, "count": counts[nonzero_indices]}
                )

    totals = sample_df.mapInArrow(count_partition, "cell bigint, count double").groupBy(
        "cell"
    )
    totals = totals.agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((num_buckets + SCRIPT_COUNT, len(languages)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    ngram_counts = counts[:num_buckets]
    script_counts = counts[num_buckets:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(0, np.float64), 1)
    background = frequencies.sum(1, keepdims=True) / max(len(languages), 1)
    ratios = np.divide(
        frequencies, background, np.ones_like(frequencies), where=background > 0
    )
    weights = np.log(ratios + _BACKGROUND_SHARE).astype(np.float32)
    return LanguageModel(
        languages, weights, script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(0)
    )


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    switch_penalty: float = 12.0,
) -> DataFrame:
    """Add language prediction columns, based only on each document's full text.

    lang_spans: (start, end, lang) structs covering all words, with offsets in code points. Words
        in a script that no known language uses are labelled `UNDETERMINED`.
    lang_pred: the highest-scoring known language, or `UNDETERMINED` if the text is null or has no
        letters, or if the model has no languages. Ties resolve to the first in sorted order.
    score: the fraction of letters in spans of the predicted language, weighted by each span's
        confidence. Mixed, ambiguous and unknown-language texts score low.
    """

    def create_kernel() -> Kernel:
        return partial(_predict_languages, model, build_script_table(), switch_penalty)

    block_bytes = min(BLOCK_BYTES, _SCORES_PER_BLOCK // (len(model.languages) + 1))
    return with_text_columns(
        docs, text_col, TextFunction(_PREDICTION_FIELDS, create_kernel, block_bytes)
    )


def filter_identified_languages(
    predictions_df: DataFrame, min_score: float = 0.25
) -> DataFrame:
    """Keep `with_language` rows with a known language. The default allows a mix of up to three."""
    return predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _to_padded_code_points(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words as zero-delimited code points, and each leading zero's offset."""
    separator = bytes(CODE_POINT_DTYPE.itemsize)
    code_points = np.frombuffer(
        separator.join([b"", *words.distinct.to_pylist(), b""]), CODE_POINT_DTYPE
    )
    return code_points, np.flatnonzero(code_points == 0)[:-1]


def _hash_ngrams(code_points: np.ndarray, bucket_bits: int) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the bucket at each position (0 if it crosses a word boundary)."""
    size = len(code_points)
    padded = np.pad(code_points, (0, _MAX_NGRAM_LENGTH))
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        last_chars = padded[length - 1 :][:size]
        hashes = (hashes ^ (hashes >> 15) ^ last_chars) * _HASH_FACTOR
        yield (hashes >> (32 - bucket_bits)) * (
            within_word if length > 1 else last_chars != 0
        )
        if length > 1:
            within_word &= last_chars != 0


def _count_ngrams_and_scripts(
    texts: pa.Array, scripts: np.ndarray, bucket_bits: int
) -> np.ndarray:
    """Return the counts per n-gram bucket, followed by the word counts per script."""
    words = Words.of(pc.utf8_lower(texts), scripts)
    code_points, word_offsets = _to_padded_code_points(words)
    word_counts = np.bincount(words.entries, minlength=len(word_offsets))
    position_weights = np.append(word_counts, 0)[np.cumsum(code_points == 0) - 1]
    buckets_by_length = _hash_ngrams(code_points, bucket_bits)
    ngram_counts = sum(
        np.bincount(buckets, position_weights, 2**bucket_bits)
        for buckets in buckets_by_length
    )
    ngram_counts[0] = 0
    return np.append(
        ngram_counts,
        np.bincount(scripts[code_points[word_offsets + 1]], word_counts, SCRIPT_COUNT),
    )


def _score_words(
    model: LanguageModel, scripts: np.ndarray, words: Words, barred: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's per-language scores (`UNDETERMINED` last) and letter count."""
    code_points, word_offsets = _to_padded_code_points(words)
    bucket_bits = len(model.weights).bit_length() - 1
    evidence = sum(
        model.weights.take(buckets, 0)
        for buckets in _hash_ngrams(code_points, bucket_bits)
    )
    evidence = np.pad(
        np.add.reduceat(evidence, word_offsets) / _NGRAM_OVERLAP_FACTOR,
        [(0, 0), (0, 1)],
    )
    candidates = model.uses_script[scripts[code_points[word_offsets + 1]]]
    candidates = np.column_stack([candidates, ~candidates.any(1)])
    max_evidence = evidence.max(1, keepdims=True, where=candidates, initial=-np.inf)
    relative_scores = (
        np.rint(np.maximum(evidence - max_evidence, -_MAX_WORD_EVIDENCE) / _SCORE_STEP)
        * _SCORE_STEP
    )
    letter_counts = np.add.reduceat(
        np.strings.isalpha(code_points.view("<U1")), word_offsets, dtype=np.int64
    )
    return np.where(candidates, relative_scores, barred), letter_counts


def _predict_languages(
    model: LanguageModel, scripts: np.ndarray, penalty: float, texts: pa.Array
) -> Mapping[str, object]:
    words = Words.of(pc.utf8_lower(texts), scripts)
    scores, letter_counts = _score_words(
        model, scripts, words, barred=-2 * penalty - _MAX_WORD_EVIDENCE
    )
    scores = scores.take(words.entries, 0)
    letter_counts = letter_counts[words.entries]
    span_starts, states = decode_best_runs(
        scores, np.diff(words.owners, prepend=-1) > 0, penalty
    )

    span_scores = np.add.reduceat(scores, span_starts, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(1, keepdims=True))
    confidence = odds[np.arange(len(span_starts)), states] / odds.sum(1)
    doc_indices = words.owners[span_starts]
    letter_counts = np.add.reduceat(letter_counts, span_starts)
    num_languages = len(model.languages)
    support = np.zeros((len(texts), num_languages + 1))
    np.add.at(
        support,
        (doc_indices, states),
        letter_counts * confidence * (states < num_languages),
    )
    letters_per_doc = np.bincount(doc_indices, letter_counts, len(texts))

    labels = pa.array([*model.languages, UNDETERMINED])
    span_ends = np.append(span_starts, len(scores))[1:] - 1
    bounds = [
        pa.array(offsets, pa.int32())
        for offsets in (words.starts[span_starts], words.ends[span_ends])
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, labels.take(states)], ["start", "end", "lang"]
    )
    return {
        "lang_pred": labels.take(
            np.where(letters_per_doc > 0, support.argmax(1), num_languages)
        ),
        "score": support.max(1) / np.maximum(letters_per_doc, 1),
        "lang_spans": pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.offsets), spans
        ),
    }
