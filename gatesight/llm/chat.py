"""Chat formatting that is proved by a round trip, in built-in functions only.

The grammar of a formatted conversation is

    conversation = { turn_start, role, newline, text, turn_end, newline }

Each turn is rendered, read back by the parser and compared with its source. If the two differ, it
is escaped further until they are identical, so no text can forge a turn or end one early.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import eval_once
from gatesight.llm.blocks import text_or_empty, with_struct_fields
from gatesight.llm.spans import let, prefix_scan, span


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format; `reserved` ones mark no turn but are escaped too.

    All must open with the same punctuation mark, and hold it nowhere else, so that none can
    overlap another. A control string is escaped by a backslash after that mark.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        shape = re.compile(rf"(?=[^\w\s\\%+*.-]){self._opener}[^{self._opener}\\\n]+")
        if self.turn_start == self.turn_end or not all(
            map(shape.fullmatch, self._controls)
        ):
            raise ValueError(
                f"these control strings cannot be told apart: {self._controls}"
            )

    def escape(self, text: Column) -> Column:
        """Add a backslash to each control string, and to each one that looks escaped already."""
        return F.regexp_replace(
            text, rf"({self._opener})(?=\\*(?:{self._tails}))", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        return F.regexp_replace(
            text, rf"({self._opener})\\(?=\\*(?:{self._tails}))", "$1"
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text as structs of role and text; null for a malformed turn.

        Like a tokenizer, the parser takes every unescaped control string at its word.
        """

        def read(block: Column, body: Column) -> Column:
            return F.when(
                (block == F.concat(body, F.lit(self.closing))) & body.contains("\n"),
                let(
                    F.split(body, "\n", 2),
                    lambda parts: _make_turn(
                        F.try_url_decode(parts[0]), self.unescape(parts[1])
                    ),
                ),
            )

        def read_block(block: Column) -> Column:
            up_to_control = F.split(block, f"{self._opener}(?:{self._tails})", 2)[0]
            return let(up_to_control, lambda body: read(block, body))

        blocks = F.split(formatted, re.escape(self.turn_start))
        return F.transform(F.filter(blocks, lambda _, number: number > 0), read_block)

    def render(self, turn: Column) -> Column:
        """The least escaped form of a turn that the parser reads back as just that turn."""

        def if_faithful(role: Column, text: Column) -> Column:
            whole = F.concat(
                F.lit(self.turn_start), role, F.lit("\n"), text, F.lit(self.closing)
            )
            return let(
                whole, lambda form: F.when(self.parse(form) == F.array(turn), form)
            )

        return F.coalesce(
            if_faithful(turn.role, turn.text),
            if_faithful(turn.role, self.escape(turn.text)),
            if_faithful(F.url_encode(turn.role), self.escape(turn.text)),
        )

    @property
    def closing(self) -> str:
        """What follows the text of a turn."""
        return f"{self.turn_end}\n"

    @property
    def _controls(self) -> list[str]:
        return [self.turn_start, self.turn_end, *self.reserved]

    @property
    def _opener(self) -> str:
        return re.escape(self.turn_start[:1])

    @property
    def _tails(self) -> str:
        return "|".join(re.escape(control[1:]) for control in self._controls)


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of conv_id, turn, role and text as rows of conv_id, part, formatted, loss_spans.

    `loss_spans` is the loss mask: the text of each turn of a `loss_roles` role within `formatted`.
    A null role or text is empty. Rows without a turn number come last, ties go by role and then by
    text, a repeated row is a turn of its own, and rows without a conv_id form one conversation.

    A row of the result is one training example, and must fit in a task. Where a conversation can
    run away, `turns_per_part` continues it in a new `part` after so many turn numbers.
    """
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    said = _make_turn(text_or_empty("role"), text_or_empty("text"))
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", said.alias("said")))
    )
    gathered = turns.groupBy("conv_id", part.alias("part")).agg(
        in_order["said"].alias("source")
    )

    source, forms = F.col("source"), F.col("forms")
    rendered = gathered.withColumn(
        "forms", eval_once(F.transform(source, template.render))
    )

    def proved(whole: Column) -> Column:
        complaint = F.format_string(
            "conversation %s does not survive the round trip", "conv_id"
        )
        return F.when(template.parse(whole) == source, whole).otherwise(
            F.raise_error(complaint)
        )

    def text_span(form: Column, end: Column) -> Column:
        return span(
            end - F.length(form) + F.instr(form, "\n"), end - len(template.closing)
        )

    texts = F.zip_with(
        forms, prefix_scan(F.transform(forms, lambda form: F.length(form))), text_span
    )
    example = F.struct(
        let(F.array_join(forms, ""), proved).alias("formatted"),
        F.filter(texts, lambda _, at: source[at].role.isin(*loss_roles)).alias(
            "loss_spans"
        ),
    )
    return with_struct_fields(rendered, example).drop("source", "forms")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
