import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatesight.llm import packing, queries
from gatesight.llm.token_counts import with_token_counts
from gatesight.llm.tokenizer import Tokenizer
from tests.llm.helpers import (
    DOCS_SCHEMA,
    with_conflicting_columns,
    create_docs_df,
    collect_records,
    read_records,
    table,
)
from tests.support import force_skew_handling

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, cluster bigint, n_tokens bigint"


def assert_valid_packing(
    placements: list[dict], lengths: list[tuple], capacity: int
) -> float:
    """Assert that every token is packed once without conflicts and return the fill ratio."""
    expected = Counter(
        (doc_id, start, min(capacity, (n_tokens or 0) + 1 - start))
        for doc_id, n_tokens in lengths
        for start in range(0, (n_tokens or 0) + 1, capacity)
    )
    assert (
        Counter((p["doc_id"], p["token_start"], p["n_tokens"]) for p in placements)
        == expected
    )
    sequences = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk["position"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for chunks in sequences.values():
        *positions, used = accumulate(
            (chunk["n_tokens"] for chunk in chunks), initial=0
        )
        assert [chunk["position"] for chunk in chunks] == positions and used <= capacity
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in chunks if chunk[column] is not None]
            assert len(values) == len(set(values))
    return sum(chunk["n_tokens"] for chunk in placements) / (len(sequences) * capacity)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), *[st.sampled_from([0, 1, 2, 4])] * 2), min_size=1
    )
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        bins.append([])
        used, bin_index = max(
            (sum(other[0] for other in bin_items), -bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(other[0] for other in bin_items) + size <= 12
            and not any(source & other[1] or cluster & other[2] for other in bin_items)
        )
        bins[-bin_index].append((size, source, cluster))
        expected.append((-bin_index, used))
    assert list(packing.best_fit(*zip(*items), 12)) == expected


def test_handles_skewed_keys_nulls_and_duplicates_across_shards(spark):
    rng = random.Random(7)
    sources = ["hot"] * 5 + [None, *"abcdefghij"]
    rows = [
        (n, rng.choice(sources), rng.choice([0, None, n, n, n, n]), rng.randrange(150))
        for n in range(2_000)
    ]
    rows += [(None, None, None, None), (5_000, "a", 1, 0), (5_001, "a", 1, 100_000)]
    rows += [(5_002, "b", 2, 63), *[(5_003, None, None, 7)] * 1_000]
    docs_df = with_conflicting_columns(
        table(spark, TOKEN_COUNTS_SCHEMA, rows), "shard", "length", "copies", "position"
    )
    placements = collect_records(
        packing.pack(docs_df, 64, 500), "sequence_id", "position"
    )
    assert (
        assert_valid_packing(placements, [(row[0], row[3]) for row in rows], 64) > 0.95
    )
    copies_per_shard = Counter(
        p["sequence_id"] >> 32 for p in placements if p["doc_id"] == 5_003
    )
    assert max(copies_per_shard.values()) < 100
    repacked_df = packing.pack(docs_df.repartition(3), 64, 500)
    assert collect_records(repacked_df, "sequence_id", "position") == placements


def test_short_chunks_from_skewed_source_are_packed_with_other_documents(spark):
    rows = [(n, "hot", None, 9) if n < 50 else (n, None, None, 19) for n in range(150)]
    placements = collect_records(
        packing.pack(table(spark, TOKEN_COUNTS_SCHEMA, rows), 60)
    )
    assert len({chunk["sequence_id"] for chunk in placements}) == 50


def test_packed_documents_on_sample_corpus(spark, corpus_dir):
    encode = Tokenizer.read().encoder()
    docs = read_records(corpus_dir, "documents")
    placements = collect_records(queries.packed_documents(spark, corpus_dir))
    lengths = [(row["doc_id"], len(encode(row["text"]))) for row in docs]
    assert assert_valid_packing(placements, lengths, packing.CONTEXT_LENGTH) > 0.9
    clusters = {chunk["doc_id"]: chunk["cluster"] for chunk in placements}
    texts = {row["text"] for row in docs}
    assert (
        len({(row["text"], clusters[row["doc_id"]]) for row in docs})
        == len(texts)
        < len(docs)
    )


def test_documents_round_trip_through_assembled_sequences(spark):
    tokenizer, end_token = Tokenizer.read(), 50_256
    texts = [None, "", "one two three", "many words " * 20, "é😀"]
    docs_df = create_docs_df(spark, texts).withColumns(
        dict.fromkeys(["source", "cluster"], F.col("doc_id"))
    )
    placements_df = packing.pack(with_token_counts(docs_df, tokenizer), 16)
    sequences_df = packing.assemble_sequences(
        placements_df, docs_df, tokenizer, end_token, 16
    )
    tokens = {
        row["sequence_id"]: row["token_ids"] for row in collect_records(sequences_df)
    }
    reconstructed = [[] for _ in texts]
    for chunk in collect_records(placements_df, "token_start"):
        suffix = tokens[chunk["sequence_id"]][chunk["position"] :]
        reconstructed[chunk["doc_id"]] += suffix[: chunk["n_tokens"]]
    encode = tokenizer.encoder()
    assert reconstructed == [[*encode(text or ""), end_token] for text in texts]


def pack_docs(docs_df):
    unconstrained_df = docs_df.withColumns(
        dict.fromkeys(["source", "cluster"], F.lit(None).cast("long"))
    )
    return packing.pack(with_token_counts(unconstrained_df, Tokenizer.read()), 16)


def test_assembles_each_row_once_with_null_ids_and_skewed_duplicates(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, "many words " * 20),
        *[(3, "again and again")] * 60,
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows), "key", "pieces", "ids"
    )
    tokenizer = Tokenizer.read()
    with force_skew_handling(spark):
        sequences = collect_records(
            packing.assemble_sequences(pack_docs(docs_df), docs_df, tokenizer, -1, 16)
        )
    encode = tokenizer.encoder()
    expected = Counter(token for _, text in rows for token in [*encode(text or ""), -1])
    assert Counter(token for row in sequences for token in row["token_ids"]) == expected
    assert max(len(row["token_ids"]) for row in sequences) == 16


def test_rejects_documents_that_do_not_match_placements(spark):
    placements_df = pack_docs(create_docs_df(spark, ["one two"]))
    tokenizer = Tokenizer.read()

    def assemble(*rows):
        packing.assemble_sequences(
            placements_df, table(spark, DOCS_SCHEMA, rows), tokenizer, -1, 16
        ).collect()

    with pytest.raises(ValueError, match="the same doc_id"):
        assemble((0, "one two"), (0, "two one"))
    for row in [(0, "one"), (1, "one two")]:
        with pytest.raises(PySparkException, match="tokens that were planned"):
            assemble(row)


def test_handles_empty_input(spark):
    assert packing.pack(table(spark, TOKEN_COUNTS_SCHEMA, [])).count() == 0
