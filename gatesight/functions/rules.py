"""Normal bounds for each feature, and rules that generate anomaly score explanations."""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatesight.functions.columns import null_as_false
from gatesight.functions.numbers import round_half_up

# Each feature's dashboard label and the upper bound of its normal range.
NORMAL_BOUNDS = {
    "hour_deviation": ("Hour deviation (z-score)", 1.0),
    "access_count_ratio": ("Access count ratio vs. baseline", 1.5),
    "distinct_resources_ratio": ("Distinct resources ratio", 6.0),
    "bytes_ratio": ("Bytes ratio vs. baseline", 2.0),
    "geo_change_score": ("Geo change score (0–2)", 0.0),
    "failed_attempt_count": ("Failed auth attempts (24h)", 1.0),
    "is_first_time_resource": ("First-time resource (0/1)", 0.0),
    "is_rare_action": ("Rare action score (0–1)", 0.5),
}

LARGE_TRANSFER_RATIO = 5
FAILED_ATTEMPTS_THRESHOLD = 5


class Rule(NamedTuple):
    """A feature threshold rule. `{}` in `wording` is the value rounded to `decimals` places."""

    name: str
    feature: str
    test: Callable[[Column, float], Column]
    limit: float
    wording: str
    decimals: int = 0

    def fires(self) -> Column:
        """Check whether the rule fires; false if the feature is null."""
        return null_as_false(self.test(F.col(self.feature), self.limit))

    def phrase(self) -> Column:
        """Return the rule's formatted message for the event, or null if it does not fire."""
        prefix, placeholder, suffix = self.wording.partition("{}")
        value_parts = (
            [_format_plain_number(F.col(self.feature), self.decimals)]
            if placeholder
            else []
        )
        return F.when(
            self.fires(), F.concat(F.lit(prefix), *value_parts, F.lit(suffix))
        )


# Rule thresholds and message templates, in the order they appear in an explanation.
RULES = (
    Rule(
        "odd_hour",
        "hour_deviation",
        operator.gt,
        2,
        "login hour is {}σ from their norm",
        1,
    ),
    Rule(
        "large_transfer",
        "bytes_ratio",
        operator.gt,
        LARGE_TRANSFER_RATIO,
        "transferred {}× their usual bytes",
    ),
    Rule(
        "quick_country_change",
        "geo_change_score",
        operator.ge,
        2,
        "logged in from a new country within 2h of a previous login",
    ),
    Rule(
        "country_change",
        "geo_change_score",
        operator.eq,
        1,
        "logged in from an unusual country",
    ),
    Rule(
        "many_failures",
        "failed_attempt_count",
        operator.ge,
        FAILED_ATTEMPTS_THRESHOLD,
        "{} failed auth attempts in 24h",
    ),
    Rule(
        "new_resource",
        "is_first_time_resource",
        operator.eq,
        1,
        "accessed a resource they've never touched before",
    ),
    Rule(
        "rare_action",
        "is_rare_action",
        operator.gt,
        0.9,
        "performed an action they almost never do",
    ),
    Rule(
        "high_activity",
        "access_count_ratio",
        operator.gt,
        3,
        "{}× their normal activity rate",
        1,
    ),
)

# The explanation prefix, and the fallback text used when no rule fires.
EXPLANATION_PREFIX = "This event was flagged because the user "
FALLBACK_EXPLANATION = "No single feature dominates — flagged by the combination."


def count_fired_rules() -> Column:
    """Count the rules that fire on the event."""
    return sum(rule.fires().cast("int") for rule in RULES)


def build_explanation() -> Column:
    """Build a one-sentence explanation from the messages of the rules that fire."""
    reasons = F.concat_ws("; ", *(rule.phrase() for rule in RULES))
    sentence = F.concat(F.lit(EXPLANATION_PREFIX), reasons, F.lit("."))
    return F.when(count_fired_rules() > 0, sentence).otherwise(FALLBACK_EXPLANATION)


def _format_plain_number(value: Column, decimals: int) -> Column:
    """Format a positive number without separators or an exponent; integers keep all digits."""
    rounded = round_half_up(value, decimals)
    formatted = F.format_string(f"%.{decimals}f", rounded)
    return (
        formatted
        if decimals
        else F.coalesce(rounded.try_cast("bigint").cast("string"), formatted)
    )
