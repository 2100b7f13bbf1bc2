import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gatesight.llm import blocks, spans
from gatesight.llm.sampling import sample_at_most, sample_per_class
from tests.llm.helpers import create_docs_df, find_plan_nodes, collect_records, table


def test_find_all_returns_code_point_offsets(spark):
    rng = random.Random(1)
    texts = [
        "",
        *("".join(rng.choices("ab é😀\n", k=rng.randrange(60))) for _ in range(200)),
    ]
    matches_df = create_docs_df(spark, texts).withColumn(
        "found", spans.find_all(F.col("text"), "a+b?")
    )
    for row in collect_records(matches_df):
        expected = [
            (*match.span(), match[0]) for match in re.finditer("a+b?", row["text"])
        ]
        assert [tuple(span.values()) for span in row["found"]] == expected


def test_replace_spans_merges_overlapping_nested_and_adjacent_spans(spark):
    rng = random.Random(2)
    text = "a\N{BYTE ORDER MARK}😀é" * 8
    cases = [
        [
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(27), k=rng.randrange(7))
        ]
        for _ in range(200)
    ]
    df = table(
        spark, f"text string, cuts {spans.SPANS_TYPE}", [(text, case) for case in cases]
    )
    for row in collect_records(
        df.withColumn("left", spans.replace_spans(F.col("text"), F.col("cuts"), "#"))
    ):
        covered = {i for span in row["cuts"] for i in range(span["start"], span["end"])}
        masked = "".join("#" if i in covered else char for i, char in enumerate(text))
        assert row["left"] == re.sub("#+", "#", masked)


def test_blocks_preserve_text_boundaries_and_order():
    texts = ["abc", "", "x" * 35, "defg", "hijklm", ""]
    text_blocks = [
        block.to_pylist() for block in blocks.iter_text_blocks(pa.array(texts), 10)
    ]
    assert sum(text_blocks, []) == texts and len(text_blocks) == 3


def test_use_small_batches_preserves_explicit_session_config(spark):
    session, (overridden_key, unset_key) = spark.newSession(), blocks.SMALL_BATCH_CONF
    session.conf.set(overridden_key, "999")
    blocks.use_small_batches(session)
    assert [session.conf.get(overridden_key), session.conf.get(unset_key)] == [
        "999",
        blocks.SMALL_BATCH_CONF[unset_key],
    ]


def test_words_do_not_cross_text_boundaries():
    char_classes = np.array(
        [chr(code_point).isalpha() for code_point in range(256)], np.uint8
    )
    words = blocks.Words.of(pa.array(["ab é", "", "ab", "!"]), char_classes)
    assert words.offsets.tolist() == [0, 2, 2, 3, 3]
    assert list(zip(words.starts, words.ends, words.entries)) == [
        (0, 2, 0),
        (3, 4, 1),
        (0, 2, 0),
    ]


def test_text_udf_runs_once_and_overwrites_existing_columns(spark):
    df = table(
        spark, "text string, SIZE string, `a.b` int", [("abc", "x", 1), (None, "y", 2)]
    )

    def compute_sizes(texts):
        return {"size": [len(text) for text in texts.to_pylist()]}

    size_function = blocks.TextFunction({"size": "int"}, lambda: compute_sizes)
    result = blocks.with_text_columns(df, "text", size_function).filter("size < 3")
    assert len(find_plan_nodes(result, "ArrowEvalPython")) == 1
    assert collect_records(result) == [{"text": None, "a.b": 2, "size": 0}]


def test_samples_are_bounded_and_ignore_partitioning_and_duplicates(spark):
    df = spark.range(9_000).select(
        F.greatest("id", F.lit(3_000)).alias("value"),
        (F.col("id") >= 8_990).alias("rare"),
    )
    assert (
        sample_at_most(df, 50).collect()
        == sample_at_most(df.repartition(3), 50).collect()
    )
    assert sample_at_most(df, 50).distinct().count() == 50
    sample, fractions = sample_per_class(df, "rare", 300)
    class_counts = dict(sample.groupBy("rare").count().collect())
    assert (
        class_counts[True] == 10
        and fractions[True] == 1
        and 150 < class_counts[False] < 300
    )


def test_class_with_only_duplicates_is_sampled(spark):
    df = spark.range(100_000).select(
        (F.col("id") % 3).alias("value"), F.lit("a").alias("label")
    )
    assert sample_per_class(df, "label", 1_000)[0].count() == 3
