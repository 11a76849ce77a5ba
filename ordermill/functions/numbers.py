"""Arithmetic on counts and monetary amounts: exact where possible, with no division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return `dividend / divisor` as a double, or null if `divisor` is 0."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return safe_divide(part, total) * 100


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Compute exact floor division (toward negative infinity). The divisor must be positive."""
    return F.call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "int"
    )


def ceil_divide(dividend: Column, divisor: Column) -> Column:
    """Compute exact ceiling division. The divisor must be positive."""
    return -floor_divide(-dividend, divisor)


def round_half_away(value: Column, scale: int) -> Column:
    """Round a double as a decimal, half away from zero: 23 / 160 * 100 gives 14.38.

    As a double, that result is just below 14.375; the cast removes the floating-point error.
    """
    return F.round(value.cast("decimal(28,12)"), scale)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return `amount / count` rounded once to cents, half away from zero; 0 if `count` is 0."""
    cents = floor_divide(F.abs(amount) * 200 + count, count * 2)
    signed_cents = F.when(count == 0, 0).when(amount < 0, -cents).otherwise(cents)
    return (signed_cents.cast("decimal(19,0)") / 100).cast("decimal(19,2)")


def safe_log1p(value: Column) -> Column:
    """Return `ln(1 + value)`, treating null and negative values as 0."""
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))
