"""Predicates for delivered, late and pending orders. They never evaluate to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.times import DAY, elapsed_floor

# Order statuses for which no further delivery is expected.
TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")


def is_late(delivered: Column, estimated: Column) -> Column:
    """Check whether delivery is strictly after the estimate, e.g. 01:00 vs. 00:00 the same day."""
    return F.coalesce(delivered > estimated, F.lit(False))


def is_pending(delivered: Column, status: Column) -> Column:
    """Check whether an order has no delivery timestamp and a null or non-terminal status."""
    return delivered.isNull() & (status.isNull() | ~status.isin(*TERMINAL_STATUSES))


def delivery_measures(
    status: Column, purchased: Column, delivered: Column, estimated: Column
) -> dict[str, Column]:
    """Return delivery time in whole days and the three 0/1 flags, for `withColumns`."""
    return {
        "delivery_days": elapsed_floor(purchased, delivered, DAY),
        "is_delivered": delivered.isNotNull().cast("int"),
        "is_late": is_late(delivered, estimated).cast("int"),
        "is_pending": is_pending(delivered, status).cast("int"),
    }
