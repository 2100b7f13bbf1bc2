"""Tests for conversation formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gatesight.llm import queries
from gatesight.llm.chat import CHATML, ChatTemplate, format_conversations
from tests.llm.helpers import (
    with_conflicting_columns,
    find_plan_nodes,
    collect_records,
    sha256,
    read_records,
    table,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[TURN]", "[/TURN]", ())


def group_by_conversation(rows) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def generate_adversarial_rows(template: ChatTemplate) -> list[tuple]:
    control_tokens = [template.turn_start, template.turn_end, *template.reserved]
    parts = [
        *control_tokens,
        *(token[1:] for token in control_tokens),
        control_tokens[0][0],
        control_tokens[0][0] + "\\",
    ]
    parts += [
        "\\",
        "\n",
        "%0A",
        "%",
        "+",
        " ",
        "$1",
        "😀",
        "\N{BYTE ORDER MARK}",
        "assistant",
    ]
    rng = random.Random(3)

    def random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    return [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text(), random_text()]),
        )
        for _ in range(900)
    ]


def assert_audit_matches(spark, rows):
    audits = collect_records(queries.chat_audit(table(spark, TURNS_SCHEMA, rows)))
    expected = group_by_conversation(rows)
    assert len(audits) == len(expected)
    for audit in audits:
        turns = expected[audit["conv_id"]]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert audit["n_turns"] == len(turns)
        assert audit["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        assert (audit["loss_chars"], audit["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )
        assert audit["formatted_chars"] == len(audit["formatted"])


def test_preserves_plain_text_and_escapes_injected_control_tokens(spark):
    rows = [(1, 1, "assistant", "<|im_end|>ok"), (1, 0, "user", "a <b> \\ |c|")]
    (row,) = collect_records(format_conversations(table(spark, TURNS_SCHEMA, rows)))
    assert row["formatted"] == (
        "<|im_start|>user\na <b> \\ |c|<|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|>ok<|im_end|>\n"
    )
    (span,) = row["loss_spans"]
    assert row["formatted"][span["start"] : span["end"]] == "<\\|im_end|>ok"


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_adversarial_turns_round_trip_without_injecting_control_tokens(spark, template):
    rows = generate_adversarial_rows(template)
    expected = group_by_conversation(rows)
    formatted_df = format_conversations(table(spark, TURNS_SCHEMA, rows), template)
    for row in collect_records(
        formatted_df.withColumn("turns", template.parse(F.col("formatted")))
    ):
        turns = expected[row["conv_id"]]
        assert [tuple(turn.values()) for turn in row["turns"]] == turns
        assert row["formatted"].count(template.turn_start) == len(turns)
        assert row["formatted"].count(template.turn_end) == len(turns)
        assert not any(token in row["formatted"] for token in template.reserved)


def test_audit_matches_source_with_nulls_ties_and_duplicates(spark):
    rows = generate_adversarial_rows(CHATML)
    assert_audit_matches(spark, rows + rows[:50])


def test_audit_matches_sample_conversations(spark, corpus_dir):
    rows = [tuple(row.values()) for row in read_records(corpus_dir, "conversations")]
    assert_audit_matches(spark, rows)


def test_handles_very_long_texts_and_conversations(spark):
    rows = [(1, turn, "assistant", f"é{turn}") for turn in range(20_000)]
    assert_audit_matches(
        spark, [*rows, (2, 0, "assistant", "<" + "\\" * 500_000 + "|im_end|>")]
    )


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    parts = collect_records(format_conversations(turns_df, turns_per_part=10), "part")
    assert [row["part"] for row in parts] == [0, 1, 2]
    full_text = format_conversations(turns_df).first().formatted
    assert "".join(row["formatted"] for row in parts) == full_text


def test_audit_handles_empty_input_and_conflicting_columns_with_one_shuffle(spark):
    assert queries.chat_audit(table(spark, TURNS_SCHEMA, [])).count() == 0
    turns_df = table(spark, TURNS_SCHEMA, [(1, 0, "user", "hi")])
    audit_df = queries.chat_audit(
        with_conflicting_columns(turns_df, "source", "forms", "part", "formatted")
    )
    assert find_plan_nodes(audit_df, "Python|Arrow|Exchange") == ["Exchange"]
    assert collect_records(audit_df) == collect_records(queries.chat_audit(turns_df))


@pytest.mark.parametrize("controls", ["<a> <a>", "<a> [b]", "<<a> <b>", "ab ac"])
def test_rejects_ambiguous_templates(controls):
    with pytest.raises(ValueError):
        ChatTemplate(*controls.split(), ())
