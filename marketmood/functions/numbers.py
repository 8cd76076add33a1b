"""Numeric expressions that return null for invalid input instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

_DECIMAL = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return finite_or_null(when(text.rlike(_DECIMAL), text).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def varies(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Unlike variance, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(left: Column, right: Column) -> Column:
    """Compute Pearson's r per group, or null if either column is constant (where ``corr`` raises in ANSI mode)."""
    r = try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(
        varies(left) & varies(right), when(F.abs(r) > 1, signum(r)).otherwise(r)
    )
