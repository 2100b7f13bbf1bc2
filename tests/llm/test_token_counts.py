import math
import os
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatesight.llm import queries, token_counts
from gatesight.llm.tokenizer import Tokenizer
from tests.llm.helpers import create_docs_df, collect_records, read_records, table

TEXT_FRAGMENTS = [
    "a",
    "é",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2029",
    "\x1f",
    "1",
    "!",
    "😀",
    "\0",
]


def load_pretrained_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.read(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def independent_encoder():
    """Return a reference encoder for the default vocabulary using a different library and file."""
    return load_pretrained_tokenizer("byte_bpe_50k.json").encoder()


@pytest.fixture(scope="module")
def encode():
    return Tokenizer.read().encoder()


@settings(deadline=None, database=None, max_examples=1_000)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_default_encoder_matches_reference(encode, independent_encoder, text):
    assert encode(text) == independent_encoder(text)


def test_default_encoder_matches_reference_on_long_repetitive_texts(
    encode, independent_encoder
):
    for text in (" " * 1_200_000 + "x", "ab" * 100_000, "word " * 100_000):
        assert encode(text) == independent_encoder(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_tokens_with_each_tokenizer_format(spark, name):
    texts = [None, "", "Two words", "<|endoftext|>", "Two words"]
    docs = create_docs_df(spark, texts).withColumn("n_tokens", F.lit("clash"))
    rows = collect_records(
        token_counts.with_token_counts(docs, load_pretrained_tokenizer(name)), "doc_id"
    )
    encode = load_pretrained_tokenizer(name).encoder()
    assert [row["n_tokens"] for row in rows] == [
        len(encode(text or "")) for text in texts
    ]
    assert rows[0]["n_tokens"] == 0 and rows[3]["n_tokens"] > 1


def test_token_length_histogram_on_sample_corpus(
    spark, corpus_dir, independent_encoder
):
    lengths = [
        len(independent_encoder(row["text"]))
        for row in read_records(corpus_dir, "documents")
    ]
    histogram = collect_records(queries.token_length_histogram(spark, corpus_dir))
    assert {row["n_tokens"]: row["n_docs"] for row in histogram} == Counter(lengths)
    for row in histogram:
        longer = [length for length in lengths if length > row["n_tokens"]]
        assert (row["docs_longer"], row["tokens_longer"]) == (len(longer), sum(longer))
        assert (row["total_docs"], row["total_tokens"]) == (len(lengths), sum(lengths))
        assert row["next_length"] == min(longer, default=None)
        assert row["quantile"] == pytest.approx(1 - len(longer) / len(lengths))
        assert row["truncated_tokens"] == sum(
            min(length, row["n_tokens"]) for length in lengths
        )


def test_length_quantiles_and_truncated_totals(spark):
    lengths = sorted(
        random.Random(4).choices([3, 3, 9, 255, 256, 257, 900, *range(5, 40)], k=100)
    )
    histogram = token_counts.length_histogram(
        table(spark, "n_tokens int", zip(lengths))
    )
    probabilities = [percentile / 100 for percentile in range(101)]
    assert sorted(
        token_counts.length_quantiles(histogram, probabilities).collect()
    ) == [
        (p, lengths[max(math.ceil(Fraction(str(p)) * 100), 1) - 1])
        for p in probabilities
    ]
    retained_totals = [
        sum(min(length, limit) for length in lengths) for limit in range(1_000)
    ]
    assert sorted(token_counts.truncated_totals(histogram, range(1_000)).collect()) == [
        (limit, sum(length > limit for length in lengths), total, sum(lengths) - total)
        for limit, total in enumerate(retained_totals)
    ]


def test_empty_input_returns_empty_histogram(spark):
    counts_df = token_counts.with_token_counts(
        create_docs_df(spark, []), Tokenizer.read()
    )
    assert token_counts.length_histogram(counts_df).count() == 0
