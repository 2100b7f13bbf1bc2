"""Rounding, safe division and statistical moments from running sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A busy account's byte total can overflow bigint, and a double sum depends on summation order.
EXACT_SUM_TYPE = "decimal(38,0)"

# Doubles at or above this magnitude have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def round_half_up(value: Column, decimals: int = 0) -> Column:
    """Compute floor(value * 10^decimals + 0.5) / 10^decimals as a double, at any magnitude."""
    scale = 10.0**decimals
    shifted = value * scale + 0.5
    return (
        F.when(F.abs(shifted) < _DOUBLE_INTEGER_THRESHOLD, F.floor(shifted)).otherwise(
            shifted
        )
        / scale
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null on division by zero or null input."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def mean_from_sum(sum_col: str, count_col: str) -> Column:
    """Compute the mean from a sum and a count; null if the count is 0."""
    return F.try_divide(F.col(sum_col).cast("double"), count_col)


def sample_stddev_from_sums(sum_col: str, sum_sq_col: str, count_col: str) -> Column:
    """Compute the sample standard deviation from the sum and sum of squares; null if count < 2."""
    n, sum_x, sum_sq = (
        F.col(name).cast("double") for name in (count_col, sum_col, sum_sq_col)
    )
    return F.sqrt(
        F.try_divide(F.greatest(n * sum_sq - sum_x * sum_x, F.lit(0.0)), n * (n - 1))
    )


def null_as_zero(total: Column | str) -> Column:
    """Coalesce a null total, such as a sum over no rows, to 0."""
    return F.coalesce(total, F.lit(0))


def clip_lower(lower_bound: float, value: Column) -> Column:
    """Clip the value to at least `lower_bound`; nulls also become `lower_bound`."""
    return F.greatest(F.lit(lower_bound), value)
