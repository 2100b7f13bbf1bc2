import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from gatesight.llm import queries, simhash
from gatesight.llm.components import connected_components
from tests.llm.helpers import (
    DOCS_SCHEMA,
    create_docs_df,
    collect_records,
    read_records,
    table,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int) -> set[tuple]:
    return {
        (left_id, right_id)
        for left_id, left_hash in fingerprints.items()
        for right_id, right_hash in fingerprints.items()
        if left_id < right_id
        and ((left_hash ^ right_hash) % 2**64).bit_count() <= max_distance
    }


def generate_clustered_fingerprints() -> list[int]:
    rng = random.Random(11)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted({value - 2**64 * (value >> 63) for value in fingerprints})


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É é\xa0x\x1fy z",
        "a b c d",
        "a\vb\fc\rd e" * 9,
    ]
    texts.append("again and " * 40_000 + "no more")
    rows = collect_records(
        simhash.with_fingerprints(create_docs_df(spark, texts)), "doc_id"
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_match_brute_force_pairs(spark, distance):
    values = generate_clustered_fingerprints()
    edges = simhash.find_hamming_edges(
        table(spark, "fingerprint bigint", zip(values)), distance, 10**6
    )
    actual = {tuple(sorted(edge)) for edge in edges.collect()}
    assert actual == find_near_duplicate_pairs(dict(zip(values, values)), distance)


@pytest.mark.parametrize("distance, max_bucket", [(1, 2), (2, 0), (2, 3), (3, 3)])
def test_oversized_buckets_preserve_connectivity(spark, distance, max_bucket):
    values = generate_clustered_fingerprints()
    fingerprints = table(spark, "fingerprint bigint", zip(values))
    edges = simhash.find_hamming_edges(fingerprints, distance, max_bucket)
    actual = {tuple(sorted(edge)) for edge in edges.collect()}
    expected = find_near_duplicate_pairs(dict(zip(values, values)), distance)
    assert actual <= expected
    assert find_connected_components(values, actual) == find_connected_components(
        values, expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(12)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(200, 400)]
        + [(5, 5)]
    )
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(300)]
    roots = connected_components(
        table(spark, "one bigint, other bigint", edges + edges)
    )
    expected = find_connected_components(range(1_000), edges)
    assert sorted(roots.collect()) == [
        (n, root) for n, root in expected.items() if n != root
    ]


def test_transitive_near_duplicates_use_min_doc_id_as_component_id(spark):
    values = generate_clustered_fingerprints()
    fingerprints = dict(
        enumerate(random.Random(13).sample(values + values[:99], len(values) + 99))
    )
    components_df = simhash.with_components(
        table(spark, "doc_id int, fingerprint bigint", fingerprints.items())
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    sizes = Counter(expected.values())
    actual = components_df.select("doc_id", "component_id", "component_size").collect()
    assert sorted(actual) == [
        (doc_id, root, sizes[root]) for doc_id, root in expected.items()
    ]
    assert len(sizes) < len(values)


def test_simhash_components_on_sample_corpus(spark, corpus_dir):
    docs = read_records(corpus_dir, "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in docs}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    rows = queries.simhash_components(spark, corpus_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(components.values())) < len(docs)


def test_deduplication_keeps_one_row_per_component_with_forced_salting(
    spark, large_scale
):
    long_text = " ".join(f"word{n}" for n in range(3_000))
    rows = [(n, "a text with very many copies") for n in range(100, 400)]
    rows += [(2, long_text), (1, long_text + " more"), (4, None), (3, ""), (None, "")]
    rows += [(5, "a repeated row")] * 200 + [
        (5, "its id again"),
        *[(None, "no id at all")] * 2,
    ]
    conflicting_columns = dict.fromkeys(
        ["fingerprint", "component_id", "rows"], F.lit("own")
    )
    docs = table(spark, DOCS_SCHEMA, rows).withColumns(conflicting_columns)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        tuple(row.values())[:3]
        for row in collect_records(deduplicated_df, "doc_id", "text")
    ] == [
        (1, long_text + " more", "own"),
        (3, "", "own"),
        (5, "a repeated row", "own"),
        (5, "its id again", "own"),
        (100, "a text with very many copies", "own"),
        (None, "no id at all", "own"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(create_docs_df(spark, [])).count() == 0
