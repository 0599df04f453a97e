"""Aggregates and ratios. On empty input, counts are 0 and means and rates are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, try_divide, try_multiply, when


def total(count: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty input."""
    return coalesce(F.sum(count), lit(0))


def any_match(condition: Column | str) -> Column:
    """Return whether any row satisfies the condition; never null."""
    return coalesce(bool_or(condition), lit(False))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, ignoring null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0.

    Multiplying first incurs only one floating-point rounding, preserving exact ties for ``round`` and ``bround``.
    """
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Like ``percent``, but return 0 instead of null, for metrics displayed as 0 on empty input."""
    return coalesce(percent(numerator, denominator), lit(0.0))
