import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gatesight.llm import queries
from gatesight.llm.decontamination import remove_leaks, with_leaks
from tests.llm.helpers import (
    DOCS_SCHEMA,
    create_docs_df,
    find_plan_nodes,
    collect_records,
    sha256,
    read_records,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"

# A synthetic benchmark question.
QUESTION = "Which of the eight planets has the longest day of them all"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def build_brute_force_matcher(items, window=10, coverage=1.0):
    """Build a matcher that returns a text's word count, matched word count and matched item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        size = min(window, math.ceil(len(words) * coverage))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[words[start : start + size]].add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))

    def match_text(text):
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        return len(words), len(matched_positions), sorted(matched_ids)

    return match_text


@pytest.mark.parametrize(
    "window, coverage, chars",
    [(10, 1.0, 10**6), (6, 1.0, 10**6), (7, 0.75, 10**6), (6, 1.0, 400)],
)
def test_matches_brute_force_on_repetitive_text(spark, window, coverage, chars):
    rng = random.Random(window)

    def random_text(min_words: int, max_words: int) -> str:
        words = rng.choices(["a", "A", "b1", "É"], k=rng.randint(min_words, max_words))
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(n % 25, random_text(3, 16)) for n in range(30)] + [
        (40, None),
        (41, "?!"),
        (42, "é"),
    ]
    texts = [
        None,
        "",
        "...",
        "É é",
        *(random_text(0, 60) for _ in range(300)),
        *(t for _, t in items),
    ]
    scanned_df = with_leaks(
        create_docs_df(spark, texts),
        table(spark, ITEMS_SCHEMA, items),
        "text",
        window,
        coverage,
        chars,
    )
    rows = collect_records(scanned_df, "doc_id")
    expected = list(map(build_brute_force_matcher(items, window, coverage), texts))
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == expected


def test_benchmark_leaks_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    match_text = build_brute_force_matcher(
        tuple(row.values()) for row in read_records(corpus_dir, "benchmark")
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_records(corpus_dir, "documents")
    }
    result_df = queries.benchmark_leaks(spark, corpus_dir)
    assert find_plan_nodes(result_df, "Exchange|EvalPython") == ["EvalPython"]
    rows = collect_records(result_df)
    assert len(rows) == len(texts) and any(row["contaminated"] for row in rows)
    for row in rows:
        n_words, n_hit, ids = match_text(texts[row["doc_id"]])
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            n_words,
            n_hit,
            len(ids),
        )
        assert (row["items_sha256"], row["contaminated"]) == (
            sha256(",".join(ids)),
            n_hit > 0,
        )
        assert match_text(row["cleaned_text"])[1] == 0


def test_removes_leaked_spans_and_drops_mostly_contaminated_documents(spark):
    filler = "😀 filler " * 150_000
    texts = [
        None,
        "",
        "Which of the eight planets",
        f"{filler}{QUESTION.upper()}? End",
        QUESTION,
    ]
    scanned_df = with_leaks(
        create_docs_df(spark, texts), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    )
    decontaminated = collect_records(remove_leaks(scanned_df), "doc_id")
    assert [row["text"] for row in decontaminated] == [*texts[:3], f"{filler}[…]? End"]
    assert [row["longest_match"] for row in decontaminated] == [0, 0, 0, 12]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = table(spark, DOCS_SCHEMA, [(None, QUESTION)] * 2)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["n_hit", "item_ids", "item_id"], F.lit("own"))
    )
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        [(None, QUESTION), (10, QUESTION), (9, QUESTION), (9, QUESTION)],
    )
    actual = [
        (row.n_hit, row.item_ids, row.item_id)
        for row in with_leaks(docs_df, items_df).collect()
    ]
    assert actual == [(12, ["", "10", "9"], "own")] * 2


def test_handles_empty_inputs(spark):
    assert (
        with_leaks(
            create_docs_df(spark, []), table(spark, ITEMS_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
    row = with_leaks(
        create_docs_df(spark, [QUESTION]), table(spark, ITEMS_SCHEMA, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids) == (12, 0, [])
