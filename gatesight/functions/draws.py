"""Deterministic random draws derived by hashing a row's key columns.

Unlike `rand`, the results are stable across row orderings, partitionings and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniform draw in [0, 1). Draws for different salts or keys are independent."""
    hash_value = F.xxhash64(F.xxhash64(F.lit(f"{seed}/{salt}"), *key_columns))
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_to_index(draw: Column, size: Column | int) -> Column:
    """Map a uniform draw to an index in [0, size)."""
    return F.floor(draw * size)


def pick_element(draw: Column, choices: Column) -> Column:
    """Select an array element using a uniform draw; null if the array is empty."""
    return F.get(choices, uniform_to_index(draw, F.size(choices)).cast("int"))
