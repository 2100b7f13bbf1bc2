"""All credentials in these tests are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from gatesight.llm import queries, secret_model, secret_scan
from tests.llm.helpers import (
    create_docs_df,
    find_plan_nodes,
    collect_records,
    sha256,
    read_records,
    table,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}

IDENTIFIERS = """
    getElementsByTagName internationalization MAXIMUM_RETRY_ATTEMPTS user_profile_picture_url
    /usr/local/lib/python3 NullPointerException backup-2024-11-30-final HttpServletRequestWrapper
    Donaudampfschifffahrt kubernetes-dashboard XMLHttpRequestUpload quarterly_report_2023
    antidisestablishmentarianism setBackgroundColorForState ---------------- com/example/widgets
""".split()


def find_reference_secrets(text: str | None, whole: bool = False) -> list[tuple]:
    secrets = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


@pytest.fixture(scope="module")
def model(session, corpus_dir):
    docs = queries.read(session, corpus_dir, "documents")
    return secret_model.train(secret_model.build_training_samples(docs))


def scan(spark, model, texts) -> list[list[tuple]]:
    rows = collect_records(
        secret_scan.with_secrets(create_docs_df(spark, texts), model), "doc_id"
    )
    return [[tuple(secret.values()) for secret in row["secrets"]] for row in rows]


def test_rules_match_reference_regexes(spark, model):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["0123abcd", "0123abcd", "ABCDEFG", "x.y", "token="]
    rng = random.Random(5)
    texts = [None, "", "token=token = abcdefghijklmnop", "AKIA" + "0" * 16]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    for text, secrets in zip(texts, scan(spark, model, texts)):
        assert [
            secret for secret in secrets if secret[0] != secret_scan.RANDOM_KIND
        ] == find_reference_secrets(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys(spark, model, alphabet):
    rng = random.Random(6)
    keys = ["é " + "".join(rng.choices(alphabet, k=24)) + "." for _ in range(300)]
    assert sum(
        ("random", 2, 26) in secrets for secrets in scan(spark, model, keys)
    ) >= 0.95 * len(keys)


def test_does_not_flag_unseen_identifiers(spark, model):
    findings = zip(IDENTIFIERS, scan(spark, model, IDENTIFIERS))
    assert [name for name, secrets in findings if secrets] == []


def test_score_sign_matches_training_labels(spark):
    rows = [("abab", True), ("aaaa", False), (None, True), ("", False), ("bbbb", None)]
    trained_model = secret_model.train(
        table(spark, "sample string, is_random boolean", rows)
    )
    scores = spark.range(1).select(
        *(trained_model.score(F.lit(text)) for text in ("ababab", "aaaaaa", "z"))
    )
    random_score, non_random_score, unseen_score = scores.first()
    assert random_score > 0 > non_random_score and unseen_score == 0


def test_secret_spans_on_sample_corpus(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(corpus_dir, "documents")
    }
    result = queries.secret_spans(spark, corpus_dir)
    assert not find_plan_nodes(result, "Python|Arrow|Exchange")
    rows = collect_records(result)
    assert len(rows) == len(texts) and any("random" in row["spans"] for row in rows)
    for row in rows:
        expected = find_reference_secrets(texts[row["doc_id"]], whole=True)
        serialized_spans = [":".join(map(str, secret)) for secret in expected]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in expected)
            for kind in REFERENCE_RULES
        )
        assert bool(row["spans"]) == bool(expected)


def test_secret_spans_include_assignment_key_name(spark, tmp_path):
    fragments = [
        "token",
        "ApiKey",
        "to\N{KELVIN SIGN}en",
        "=",
        " : ",
        "'",
        "\0",
        "\r\n",
        "😀",
        "AKIA",
    ]
    fragments += [
        "\ufeff",
        "\ufffd",
        "e\u0301",
        "0123abcd",
        "01234567",
        "ABCDEFG",
        "PASSWD=",
    ]
    rng = random.Random(7)
    texts = ['😀 token = "0123456789abcdef"', "password = elevenchars", None, ""]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    create_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_records(queries.secret_spans(spark, str(tmp_path)), "doc_id")

    assert rows[0]["base_sha256"] == sha256("assign:2:27,hex:11:27")
    assert [row["n_assign"] for row in rows[:4]] == [1, 0, 0, 0]
    for text, row in zip(texts, rows, strict=True):
        serialized_spans = (
            ":".join(map(str, secret))
            for secret in find_reference_secrets(text, whole=True)
        )
        assert row["base_sha256"] == sha256(",".join(serialized_spans))


def test_redaction_handles_edge_cases_and_long_texts(spark, model):
    texts = [None, "", "clean", 'é token = "0123456789abcdef0123" é']
    texts.append("é 0123456789abcdef" * 30_000)
    docs = create_docs_df(spark, texts).withColumn("secrets", F.lit("clash"))
    redacted = secret_scan.redact(secret_scan.with_secrets(docs.union(docs), model))
    expected = [None, "", "clean", 'é token = "[SECRET]" é', "é [SECRET]" * 30_000]
    assert [row["text"] for row in collect_records(redacted, "doc_id")[::2]] == expected


def test_empty_input_returns_no_rows(spark):
    docs = create_docs_df(spark, [])
    trained_model = secret_model.train(secret_model.build_training_samples(docs))
    assert secret_scan.with_secrets(docs, trained_model).count() == 0
