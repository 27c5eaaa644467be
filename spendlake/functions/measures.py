"""Metric calculations shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary slightly with row order, so monetary amounts are compared at this scale.
MONEY_DECIMALS = 9


def total(amount: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def spend_or_zero(spend: Column | str) -> Column:
    """Return a raw record's spend, replacing null and NaN with 0."""
    return F.coalesce(F.nanvl(spend, F.lit(0.0)), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount to the scale used for ranking and comparison."""
    return F.round(amount, MONEY_DECIMALS)


def valid_duration() -> Column:
    """Return `duration_s`, or null if it is negative (the end time precedes the start time)."""
    return F.when(F.col("duration_s") >= 0, F.col("duration_s"))


def bin_width(span: Column, num_bins: int) -> Column:
    """Return the smallest bin width that covers `span` in `num_bins` bins.

    The width is 1, 2 or 5 times a power of ten, and defaults to 1 if no such width exists.
    """
    min_width = span / num_bins
    exponent = F.floor(F.log10(min_width)).cast("string")
    # Parsing the string 5e-3 gives the double nearest to 0.005; 5 * pow(10, -3) may not.
    widths = [
        F.concat(F.lit(f"{factor}e"), exponent).cast("double")
        for factor in (1, 2, 5, 10, 20)
    ]
    return F.coalesce(
        *(F.when(width >= min_width, width) for width in widths), F.lit(1.0)
    )
