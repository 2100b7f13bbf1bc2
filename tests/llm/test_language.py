import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatesight.llm import language, queries, viterbi
from tests.llm.helpers import (
    create_docs_df,
    find_plan_nodes,
    collect_records,
    read_records,
    table,
)

LABELLED_SCHEMA = "lang string, text string"

# Synthetic training sentences.
SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft dann nach Hause",
    "en": "the quick brown fox jumps over the lazy dog and then runs all the way home",
    "hi": "तेज़ भूरी लोमड़ी आलसी कुत्ते के ऊपर कूदती है",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку",
    "zh": "敏捷的棕色狐狸跳过了懒狗",
}


def best_path_score(scores: np.ndarray, penalty: float) -> float:
    totals = scores[0]
    for step_scores in scores[1:]:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0.5, 4.0, 60.0])
@pytest.mark.parametrize("lane_steps", [3, 128])
def test_viterbi_finds_best_path_for_each_sequence(monkeypatch, penalty, lane_steps):
    monkeypatch.setattr(viterbi, "LANE_STEPS", lane_steps)
    rng = np.random.default_rng(8)
    scores = rng.integers(-6, 1, (3_000, 4)).astype(np.float32)
    scores[1_000:1_700] = 0
    bounds = [0, 1, 2, 128, 131, 900, 2_999, 3_000]
    is_sequence_start = np.isin(np.arange(len(scores)), bounds)
    run_starts, states = viterbi.decode_best_runs(scores, is_sequence_start, penalty)
    full_path = np.repeat(states, np.diff(run_starts, append=len(scores)))
    assert set(bounds[:-1]) <= set(run_starts)
    for start, end in zip(bounds, bounds[1:]):
        path = full_path[start:end]
        total = scores[np.arange(start, end), path].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )
        assert total == best_path_score(scores[start:end], penalty)


@pytest.fixture(scope="module")
def model(session):
    rows = [*SENTENCES.items(), *SENTENCES.items(), (None, "unlabelled"), ("en", None)]
    return language.train(table(session, LABELLED_SCHEMA, rows))


def detect_languages(spark, model, texts) -> list[dict]:
    docs_df = create_docs_df(spark, texts).withColumns(
        dict.fromkeys(["score", "lang"], F.lit("clash"))
    )
    return collect_records(language.with_language(docs_df, model), "doc_id")


def test_detects_language_spans_in_multilingual_text(spark, model):
    parts = {**SENTENCES, "und": "γειά σου"}
    text = "😀 " + ". ".join(parts.values())
    (row,) = detect_languages(spark, model, [text])
    spans = [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ]
    assert spans == list(parts.items())
    assert row["lang_pred"] == "de" and 0.25 < row["score"] < 0.4


def test_single_foreign_word_does_not_switch_language(spark, model):
    (row,) = detect_languages(
        spark, model, ["THE QUICK FOX JUMPS schnelle OVER THE LAZY DOG"]
    )
    assert [span["lang"] for span in row["lang_spans"]] == ["en"] and row[
        "score"
    ] > 0.99


def test_handles_edge_case_texts(spark, model):
    non_alphabetic = [None, "", "12 + 34 😀", "\N{COMBINING ACUTE ACCENT}"]
    rows = detect_languages(
        spark, model, [*non_alphabetic, "γειά", "the dog " * 200_000, "лиса" * 100_000]
    )
    assert [(row["lang_pred"], round(row["score"], 2)) for row in rows] == [
        *[("und", 0)] * len(non_alphabetic),
        ("de", 0),
        ("en", 1),
        ("ru", 1),
    ]


def test_handles_empty_inputs(spark, model):
    assert detect_languages(spark, model, []) == []
    (row,) = detect_languages(
        spark, language.train(table(spark, LABELLED_SCHEMA, [])), ["some words"]
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(corpus_dir, "documents")
    }
    result_df = queries.document_languages(spark, corpus_dir)
    assert not find_plan_nodes(result_df, "Exchange")
    rows = collect_records(result_df, "doc_id")
    held_out_ids = [row["doc_id"] for row in rows if row["held_out"]]
    assert held_out_ids == sorted(
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98 and all(0 <= row["score"] <= 1 for row in rows)

    relabelled = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs_df = queries.read(spark, corpus_dir, "documents").withColumn(
        "lang", relabelled
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_records(queries.document_languages(spark, str(tmp_path)), "doc_id")
        == rows
    )
