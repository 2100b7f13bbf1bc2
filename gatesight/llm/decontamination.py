"""Detect and remove benchmark contamination in training documents.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and whitespace. Each task builds a suffix automaton of the benchmark
items and streams its documents' words through it. The corpus is only scanned.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.llm.blocks import (
    TextFunction,
    Words,
    text_or_empty,
    with_struct_fields,
    with_text_columns,
)
from gatesight.llm.joins import salted_lookup, temp_column_name
from gatesight.llm.spans import SPANS_TYPE, merge_spans, replace_spans
from gatesight.llm.suffix_automaton import SuffixAutomaton
from gatesight.operators.multisets import union_all
from gatesight.sources.scratch import materialize

# The ellipsis counts as a word, so the words around a removed span cannot form a new match.
PLACEHOLDER = "[…]"

# Lookup table of word characters by code point. The last entry covers all non-ASCII code points.
_WORD_CHAR_TABLE = np.array(
    [chr(code_point).isalnum() for code_point in range(128)] + [True], np.uint8
)

_ARRAY_FIELDS = {
    "item_ids": "array<string>",
    "leak_words": SPANS_TYPE,
    "leak_spans": SPANS_TYPE,
}
_LEAK_FIELDS = {"n_words": "bigint", "longest_match": "bigint", **_ARRAY_FIELDS}


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    window: int = 10,
    item_coverage: float = 1.0,
    chars_per_automaton: int = 2_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with `items`, a table of item_id and text.

    A match is a leak if it spans at least `window` words or the fraction `item_coverage` of an item.

    n_words, n_hit: the document's word count, and the number of words inside leaks.
    longest_match: word count of the longest single-item match ending in a leak; 0 without leaks.
    item_ids: distinct ids of the leaked items as sorted strings; a null id becomes an empty string.
    leak_words, leak_spans: the leaked spans, as word offsets and as code point offsets.

    A null text has no words, and an item without words matches nothing. If the items exceed
    `chars_per_automaton`, they are batched across additional automata, each of which rescans the
    texts and materializes only its matches.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "the window must be positive, and the coverage above 0 and at most 1"
        )
    scanners = (
        TextFunction(_LEAK_FIELDS, partial(_LeakScanner, batch, window, item_coverage))
        for batch in _iter_item_batches(items, chars_per_automaton)
    )
    scanned = with_text_columns(docs, text, next(scanners))
    extra_findings = [
        _scan_for_leaks(docs.select(F.col(text).alias("text")), scanner)
        for scanner in scanners
    ]
    if extra_findings:
        scanned = _merge_leak_findings(scanned, text, union_all(extra_findings))

    normalized_columns = alias_columns(
        item_ids=F.sort_array(F.array_distinct("item_ids")),
        leak_words=merge_spans(F.col("leak_words")),
        leak_spans=merge_spans(F.col("leak_spans")),
    )
    leaked_word_count = F.aggregate(
        "leak_words",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return with_struct_fields(scanned, F.struct(*normalized_columns)).withColumn(
        "n_hit", leaked_word_count
    )


def remove_leaks(
    scanned: DataFrame,
    text: str = "text",
    max_doc_coverage: float = 0.5,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans found by `with_leaks` with `placeholder`, leaving clean documents as is.

    A document is dropped if its fraction of leaked words exceeds `max_doc_coverage`.
    """
    filtered_docs = scanned.filter(
        F.col("n_hit") <= F.col("n_words") * max_doc_coverage
    )
    return filtered_docs.withColumn(
        text, replace_spans(F.col(text), F.col("leak_spans"), placeholder)
    )


def _iter_item_batches(
    items: DataFrame, chars_per_automaton: int
) -> Iterator[list[tuple[str, str]]]:
    """Collect the items in one batch per automaton. Yields at least one batch, possibly empty."""
    item_id = text_or_empty(F.col("item_id").cast("string"))
    items = items.select(
        *alias_columns(item_id=item_id, text=text_or_empty("text"))
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 1
    )
    num_batches = math.ceil(total_chars / chars_per_automaton)
    for batch_index in range(num_batches):
        batch = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches)) == batch_index
        )
        yield [tuple(item) for item in batch.collect()]


def _scan_for_leaks(texts: DataFrame, scanner: TextFunction) -> DataFrame:
    """Return one automaton's findings for each distinct contaminated text, keyed by its SHA-256."""
    contaminated = with_text_columns(texts, "text", scanner).filter("longest_match > 0")
    findings = contaminated.select(F.sha2("text", 256).alias("digest"), *_LEAK_FIELDS)
    return materialize(findings.distinct(), "leaks")


def _merge_leak_findings(
    scanned: DataFrame, text: str, findings: DataFrame
) -> DataFrame:
    digest_column = temp_column_name("digest")
    findings_column = temp_column_name("further")
    array_aggs = {name: F.flatten(F.collect_list(name)) for name in _ARRAY_FIELDS}
    findings_by_digest = findings.groupBy(F.col("digest").alias(digest_column)).agg(
        F.struct(
            *alias_columns(longest_match=F.max("longest_match"), **array_aggs)
        ).alias(findings_column)
    )
    joined = salted_lookup(
        scanned.withColumn(digest_column, F.sha2(text, 256)),
        findings_by_digest,
        digest_column,
        "left",
    )
    merged = {
        name: F.coalesce(F.concat(name, F.col(findings_column)[name]), name)
        for name in _ARRAY_FIELDS
    }
    merged["longest_match"] = F.greatest(
        "longest_match", F.col(findings_column)["longest_match"]
    )
    return joined.withColumns(merged).drop(digest_column, findings_column)


class _LeakScanner:
    """Scans blocks of documents with a suffix automaton built from one batch of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[str, str]], window: int, item_coverage: float
    ):
        self.item_ids = [item_id for item_id, _ in items]
        words = _tokenize_lowercase(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = words.distinct
        bounds = zip(words.offsets, words.offsets[1:])
        sequences = [words.entries[start:end].tolist() for start, end in bounds]
        coverage_lengths = (
            math.ceil(round(len(seq) * item_coverage, 9)) for seq in sequences
        )
        windows = [min(window, length) for length in coverage_lengths]
        self.shortest = min(filter(None, windows), default=window)
        self.automaton = SuffixAutomaton(sequences, windows)

    def __call__(self, texts: pa.Array) -> Mapping[str, object]:
        words = _tokenize_lowercase(texts)
        word_ids = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.entries]
        )
        leaks = [[] for _ in range(len(texts))]
        matches = [set() for _ in range(len(texts))]
        longest_match = [0] * len(texts)
        for doc, run_start, run_end in self._promising_runs(words, word_ids):
            for end, match_length, match in self.automaton.stream(
                word_ids[run_start:run_end].tolist()
            ):
                _merge_span(leaks[doc], run_start + end - match[1], run_start + end)
                matches[doc].add(match)
                longest_match[doc] = max(longest_match[doc], match_length)
        return {
            "n_words": np.diff(words.offsets),
            "longest_match": longest_match,
            "item_ids": [self._item_ids(doc_matches) for doc_matches in matches],
            "leak_words": [
                [(start - doc_offset, end - doc_offset) for start, end in spans]
                for spans, doc_offset in zip(leaks, words.offsets)
            ],
            "leak_spans": [
                [(words.starts[start], words.ends[end - 1]) for start, end in spans]
                for spans in leaks
            ],
        }

    def _promising_runs(self, words: Words, word_ids: np.ndarray) -> list[list[int]]:
        """Return [document, start, end] for each in-vocabulary run long enough to contain a leak.

        An out-of-vocabulary word resets the automaton to its root, so other words can be skipped.
        """
        run_keys = np.where(word_ids >= 0, words.owners, -1)
        bounds = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        runs = np.column_stack([run_keys[bounds[:-1]], bounds[:-1], bounds[1:]])
        return runs[(runs[:, 0] >= 0) & (np.diff(bounds) >= self.shortest)].tolist()

    def _item_ids(self, matches: set[tuple[int, int]]) -> list[str]:
        return sorted(
            {
                self.item_ids[i]
                for match in matches
                for i in self.automaton.leaked_by(match)
            }
        )


def _tokenize_lowercase(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_CHAR_TABLE)


def _merge_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging overlapping or adjacent ones. No existing span may end after `end`."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
