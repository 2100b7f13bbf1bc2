"""All toxic examples in these tests are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatesight.llm import queries, toxicity
from gatesight.llm.ftrl import Ftrl
from tests.llm.helpers import (
    create_docs_df,
    find_plan_nodes,
    collect_records,
    read_records,
    table,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, texts) -> list[float]:
    docs = create_docs_df(spark, texts).withColumns(
        dict.fromkeys(["score", "predicted"], F.lit("clash"))
    )
    rows = collect_records(toxicity.with_toxicity(docs, model), "doc_id")
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    return [row["score"] for row in rows]


def test_ftrl_matches_published_per_coordinate_update():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.7, l2=0.1)
    rng = np.random.default_rng(9)
    examples = [
        (rng.permutation(6)[:3], rng.random(3), rng.integers(2)) for _ in range(200)
    ]
    z, n = [0.0] * 6, [0.0] * 6
    for indices, values, label in examples:
        soft_thresholded = {
            i: math.copysign(0.7, z[i]) - z[i] for i in indices if abs(z[i]) > 0.7
        }
        weights = [
            soft_thresholded.get(i, 0) / (2 + 2 * n[i] ** 0.5 + 0.1) for i in indices
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, value, weight in zip(indices, values, weights):
            gradient = error * value
            z[i] += gradient - 2 * ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) * weight
            n[i] += gradient**2
    state = np.zeros((2, 6))
    learner.learn(*state, examples)
    assert state == pytest.approx(np.array([z, n]))


def test_held_out_recall_and_precision_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_records(data_dir, "labels")}
    result = queries.toxicity_scores(spark, data_dir)
    assert not find_plan_nodes(result, "Exchange")
    rows = collect_records(result)
    assert len(rows) == len(read_records(data_dir, "documents"))
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] for row in eval_rows if labels[row["doc_id"]]]) > 0.9
    )
    assert (
        np.mean([labels[row["doc_id"]] for row in eval_rows if row["predicted"]]) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    rows = collect_records(queries.toxicity_scores(spark, corpus_dir), "doc_id")
    is_held_out = F.col("doc_id").isin(
        [row["doc_id"] for row in rows if row["held_out"]]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = queries.read(spark, corpus_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read(spark, corpus_dir, "documents").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_records(queries.toxicity_scores(spark, str(tmp_path)), "doc_id") == rows
    )


def test_sharded_training_learns_sparse_skip_gram_model(spark):
    rng = random.Random(10)

    def generate_filler(count: int) -> str:
        return " ".join(f"w{rng.randrange(300)}" for _ in range(count))

    texts = [
        (
            f"turnip {generate_filler(19)} you"
            if n % 5
            else f"{generate_filler(9)} you {generate_filler(1)} turnip {generate_filler(9)}"
        )
        for n in range(600)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(601)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    docs = create_docs_df(spark, [*texts, None])
    labels = table(spark, LABELS_SCHEMA, label_rows + label_rows)
    model = toxicity.train(docs.union(docs), labels, docs_per_shard=200)
    assert 0 < len(model.features) < 300
    eval_texts = ["You utter TURNIP!", "a turnip is what I cooked for you", None, ""]
    eval_texts.append("calm words " * 200_000 + "you old turnip")
    toxic_score, benign_score, null_score, empty_score, long_toxic_score = scores(
        spark, model, eval_texts
    )
    assert (
        min(toxic_score, long_toxic_score) > 0.8
        and benign_score < 0.1
        and 0 < null_score == empty_score < 1
    )


@pytest.mark.parametrize("marks", [[], [(0, 0)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_constant_score(spark, marks):
    model = toxicity.train(
        create_docs_df(spark, ["one text", "another"]),
        table(spark, LABELS_SCHEMA, marks),
    )
    (score,) = set(scores(spark, model, ["one text", "another", None]))
    assert 0 < score < 1 and scores(spark, model, []) == []
