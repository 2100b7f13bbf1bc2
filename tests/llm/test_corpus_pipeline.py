"""Tests for the corpus pipeline. The test documents and the credential are synthetic."""

import random

import pytest

import corpus_pipeline
from gatesight.llm.queries import read
from gatesight.llm.tokenizer import DEFAULT_END_TOKEN, Tokenizer
from tests.llm.helpers import (
    with_conflicting_columns,
    collect_records,
    read_records,
    table,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def run_on(spark, corpus_dir, tmp_path):
    """Provide a function that runs the pipeline on given rows and returns each stage's output."""

    def run_pipeline(rows) -> list[list[dict]]:
        docs_df = with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, rows),
            "score",
            "secrets",
            "fingerprint",
            "cluster",
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        read(spark, corpus_dir, "benchmark").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        corpus_pipeline.write_training_set(spark, str(tmp_path), str(tmp_path / "out"))
        stage_dirs = [tmp_path / "out" / name for name, _ in corpus_pipeline.STAGES]
        stage_dfs = [spark.read.parquet(str(stage_dir)) for stage_dir in stage_dirs]
        assert all(df.dtypes == docs_df.dtypes[:5] for df in stage_dfs[:-1])
        return [collect_records(df) for df in stage_dfs]

    return run_pipeline


def test_each_stage_removes_only_expected_content(run_on, corpus_dir):
    def generate_text(seed: int, n_words: int = 300) -> str:
        syllables = ["the", "on", "ing", "er", "an", "st", "re", "ly", " ", " ", " "]
        return "".join(random.Random(seed).choices(syllables, k=5 * n_words))

    texts = {
        1: generate_text(1),
        2: generate_text(2, 40_000),
        3: f'{generate_text(3)} password = "correct-horse-battery" and so on',
        4: None,
        5: "",
        6: "12 34 !?",
        7: "κείμενο σε άγνωστη γλώσσα",
        8: generate_text(1).upper(),
        9: generate_text(2, 40_000) + " the end",
        10: f"{generate_text(10)} {read_records(corpus_dir, 'benchmark')[0]['text']}",
    }
    rows = [
        (n, text, "en" if n < 4 else None, "web", len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(11), None, None, None)]
    language_filtered, deduplicated, decontaminated, redacted, placements = run_on(rows)

    def get_doc_ids(stage: list[dict]) -> list[int]:
        return sorted(row["doc_id"] or 0 for row in stage)

    assert get_doc_ids(language_filtered) == [0, 1, 1, 2, 3, 8, 9, 10]
    assert get_doc_ids(deduplicated) == [0, 1, 2, 3, 10]
    assert get_doc_ids(decontaminated) == get_doc_ids(redacted) == [0, 1, 2, 3]
    (changed,) = [row for row in redacted if row not in decontaminated]
    assert changed["text"] == f'{generate_text(3)} password = "[SECRET]" and so on'
    assert changed["n_chars"] == len(changed["text"])
    encode = Tokenizer.read().encoder()
    for row in redacted:
        n_packed = sum(
            chunk["n_tokens"]
            for chunk in placements
            if chunk["doc_id"] == row["doc_id"]
        )
        assert n_packed == len(encode(row["text"])) + 1


def test_unlabelled_corpus_retains_documents_with_text(run_on):
    stages = run_on(
        [(1, "no language is given", None, "web", 20), (2, None, None, None, None)]
    )
    assert [[row["doc_id"] for row in stage] for stage in stages] == [[1]] * 5


def test_handles_empty_corpus(run_on):
    assert run_on([]) == [[]] * 5


def test_sequences_and_report_are_correct_with_duplicate_ids_after_restart(
    spark, run_on, tmp_path
):
    texts = [
        "one text under this id",
        "and quite another beside it",
        "no id at all",
        "nor here",
    ]
    rows = [
        (n, text, None, None, len(text)) for n, text in zip([1, 1, None, None], texts)
    ]
    *_, placements = run_on([*rows, rows[0], (2, None, None, None, None)])
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == placements

    output_dir = tmp_path / "out"
    files_before_restart = sorted((output_dir / "secret_scan").iterdir())
    outputs = corpus_pipeline.write_training_set(
        spark, str(tmp_path), str(output_dir), "best_fit_packing"
    )
    assert sorted((output_dir / "secret_scan").iterdir()) == files_before_restart
    assert [
        row["n_docs"] for row in collect_records(outputs["stage_report"], "step")
    ] == [6, 5, 4, 4, 4]
    (sequence,) = collect_records(outputs["sequences"])
    bounds = [*sequence["positions"], None]
    encode = Tokenizer.read().encoder()
    chunks = [
        sequence["token_ids"][start:end] for start, end in zip(bounds, bounds[1:])
    ]
    assert sorted(chunks) == sorted(
        [*encode(text), DEFAULT_END_TOKEN] for text in texts
    )


def test_restart_requires_upstream_stage_outputs(spark, corpus_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="language_id"):
        corpus_pipeline.write_training_set(
            spark, corpus_dir, str(tmp_path), "secret_scan"
        )
