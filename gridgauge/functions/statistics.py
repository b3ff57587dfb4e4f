"""Aggregates and ratios that return null on degenerate input instead of errors or numeric noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Means of equal values can differ by floating-point error. Treat smaller relative ranges as zero.
_ROUNDING_TOLERANCE = 1e-12


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def count_at_least(value: Column, threshold: float) -> Column:
    """Count a group's values at or above the threshold, ignoring nulls."""
    return count(when(value >= threshold, 1))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def has_variance(value: Column) -> Column:
    """Return whether a group's values differ by more than floating-point error."""
    return F.max(value) - F.min(value) > _ROUNDING_TOLERANCE * F.max(F.abs(value))


def correlation(x: Column, y: Column) -> Column:
    """Compute Pearson's r over a group's complete pairs; null if either variable is constant."""
    x, y = _complete_pairs(x, y)
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variance(x) & has_variance(y), try_divide(covar_pop(x, y), stddev_product)
    )


def slope(x: Column, y: Column) -> Column:
    """Compute a group's least-squares slope of y on x; null if x is constant."""
    x, y = _complete_pairs(x, y)
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def _complete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x), when(x.isNotNull(), y)
