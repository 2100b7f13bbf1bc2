"""Find and redact credentials, in built-in functions only and without a shuffle.

Rules find secrets of a known shape. Any other long token is a secret if the Markov model of random
strings explains it much better than the model of ordinary identifiers (see `secret_model`).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import alias_columns
from gatesight.llm.blocks import with_struct_fields
from gatesight.llm.secret_model import ALPHABET, RandomnessModel
from gatesight.llm.spans import find_all, replace_spans, span

RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

# The JVM looks listed characters up in one bit set, where it would try ranges one after another.
_TOKEN_CHARACTER = f"[{re.escape(ALPHABET)}]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the `group` that ends a match of `pattern`, if it has `min_length`.

    `hint` is a cheaper pattern that every text with such a secret matches. Other texts are spared
    the full pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    def matches(self, text: Column, whole: bool = False) -> Column:
        """The spans of the secrets, or of the `whole` matches that hold them.

        A match whose group is too short still uses up its text.
        """

        def secret(match: Column) -> Column:
            value = F.regexp_extract(match.value, self.pattern, self.group)
            length = F.length(value if self.group else match.value)
            return span(
                match.start if whole else match.end - length, match.end, length=length
            )

        if self.hint:
            text = F.when(text.rlike(self.hint), text).otherwise("")
        secrets = F.transform(find_all(text, self.pattern), secret)
        return F.filter(secrets, lambda each: each.length >= self.min_length)


# The values of assigned credentials, cloud access key ids and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        hint=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def with_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_token_length: int = 16,
    min_log_ratio: float = 14.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: structs of kind, start and end, by start and then in the order of the rules.

    Positions count code points from 0, the end excluded. Spans of different kinds may overlap. The
    model's finds have the kind `RANDOM`; at the default threshold, fewer than one in a million
    tokens that follow the ordinary model are among them. A null or empty text has no secrets.

    A rule's span is the secret alone, as redaction needs it. With `whole_matches` it is all that
    the rule matched, so that a report also covers the name to which a credential is assigned.
    """
    whole = F.coalesce(text, F.lit(""))
    tokens = find_all(whole, f"{_TOKEN_CHARACTER}{{{min_token_length},}}")
    found = [(rule.kind, rule.matches(whole, whole_matches)) for rule in rules]
    found.append(
        (
            RANDOM_KIND,
            F.filter(tokens, lambda each: model.score(each.value) >= min_log_ratio),
        )
    )

    def sortable(precedence: int, kind: str, spans: Column) -> Column:
        def entry(each: Column) -> Column:
            secret = F.struct(
                *alias_columns(kind=F.lit(kind), start=each.start, end=each.end)
            )
            return F.struct(each.start, F.lit(precedence), secret.alias("secret"))

        return F.transform(spans, entry)

    entries = F.concat(
        *(sortable(precedence, *kind) for precedence, kind in enumerate(found))
    )
    return with_struct_fields(
        docs, F.struct(F.sort_array(entries)["secret"].alias("secrets"))
    )


def redact(
    scanned: DataFrame, text: str = "text", placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace what `with_secrets` found. Texts without secrets, null ones too, stay as they are."""
    return scanned.withColumn(
        text, replace_spans(F.col(text), F.col("secrets"), placeholder)
    )
