"""Predicates, derived columns and sort keys for events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatesight.functions.columns import explode_records
from gatesight.functions.numbers import EXACT_SUM_TYPE
from gatesight.functions.times import start_of_week, utc_date
from gatesight.schema import FEATURES, identity_columns

NORMAL_TYPE = "none"


def has_user_and_timestamp() -> Column:
    """Check that the row has the user id and timestamp required for a user's history."""
    return F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()


def is_login() -> Column:
    """Check whether the event is a VPN login."""
    return F.col("source") == "vpn"


def is_failed_sign_in() -> Column:
    """Check whether the event is a failed application sign-in."""
    return (F.col("source") == "app") & F.col("status").eqNullSafe("fail")


def is_transfer() -> Column:
    """Check whether the event is a file access with a non-null size."""
    return (F.col("source") == "file") & F.col("bytes").isNotNull()


def transferred_bytes() -> Column:
    """Return the transfer size as a decimal for exact summation; null for other events."""
    return F.when(is_transfer(), F.col("bytes").cast(EXACT_SUM_TYPE))


def is_labelled_anomaly() -> Column:
    """Check whether the event is labelled as an anomaly; false if the label is null."""
    return F.col("is_anomaly").eqNullSafe(True)


def event_date() -> Column:
    """Return the event's UTC date."""
    return utc_date("event_ts").alias("event_date")


def event_week() -> Column:
    """Return the Monday of the event's UTC week."""
    return start_of_week(utc_date("event_ts")).alias("event_week")


def padded_id(sequence_col: str) -> Column:
    """Zero-pad the sequence number to at least six digits without truncating longer values."""
    digits = F.col(sequence_col).cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(6)), "0")


def score_desc_sort_keys(
    tiebreaker: str = "event_id", score: Column | None = None
) -> list[Column | str]:
    """Return ascending sort keys that order by highest score, then by lowest `tiebreaker`."""
    return [F.negative("anomaly_score" if score is None else score), tiebreaker]


def ranking_order(scored: DataFrame) -> list[Column | str]:
    """Return `score_desc_sort_keys` for this table, breaking ties by event number, not by text."""
    return score_desc_sort_keys(identity_columns(scored.columns)[0])


def model_inputs() -> list[Column]:
    """Return the eight features as model inputs: cast to double, with nulls filled with 0."""
    return [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in FEATURES
    ]


def unpivot_features() -> Column:
    """Unpivot each event into eight (`feature`, `feature_value`) rows."""
    return explode_records(
        {"feature": name, "feature_value": F.col(name).cast("double")}
        for name in FEATURES
    )
