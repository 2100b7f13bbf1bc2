"""Join a large, possibly skewed table to a lookup table with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatesight.operators.slicing import Slicing

MAX_BROADCAST_BYTES_SETTING = "spark.gatesight.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_SALTS = 4_096


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "event_id",
) -> DataFrame:
    """Run a skew-aware `df.join(lookup_df, on, how)`: inner, left, left semi or left anti.

    `lookup_df` is scanned to measure its size, so materialize it first if it is expensive. A small
    lookup table is broadcast. Otherwise rows with skewed keys are salted by the hash of
    `spread_by`, and only the lookup rows for those keys are replicated for every salt.
    """
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    if _get_file_size_bytes(lookup_df) <= int(max_bytes) and _size_as_json(
        lookup_df
    ) <= int(max_bytes):
        return df.join(F.broadcast(lookup_df), list(on), how)
    slicing = Slicing.plan(df, on, [spread_by])
    if not slicing.cut_count:
        return df.join(lookup_df, list(on), how)
    salt_count = F.when(
        slicing.in_cut_group, min(slicing.cut_count, _MAX_SALTS)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _get_file_size_bytes(df: DataFrame) -> int:
    """Return the total file size if `df` is a plain file scan, otherwise 0. Reads no data."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        int(plan.stats().sizeInBytes()) if plan.nodeName() == "LogicalRelation" else 0
    )


def _size_as_json(df: DataFrame) -> int:
    """Return the JSON-serialized size in bytes, which unlike file size ignores compression."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
