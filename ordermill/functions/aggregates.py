"""Aggregates whose result does not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import null_to_zero


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(value))


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the lowest `order_by`."""
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def last_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the highest `order_by`."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))
