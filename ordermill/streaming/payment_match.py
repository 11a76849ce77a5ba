"""Match newly created orders with their subsequent payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import (
    MICROSECOND,
    descending_time_key,
    interval,
    time_bucket,
)
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.keys import materialize_distinct_keys
from ordermill.operators.ordered import OrderedRows, min_before, sum_before
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.operators.skew import HotKeys
from ordermill.operators.versions import is_deletion
from ordermill.scratch import materialize
from ordermill.sources.warehouse import Warehouse

PAYMENT_WINDOW = timedelta(hours=24)

_MATCH_SCHEMA = (
    "change_no bigint, order_id string, created_at timestamp_ntz, payment_count bigint, "
    "first_payment_at timestamp_ntz"
)
_EVENT_SCHEMA = (
    "order_id string, changed_at timestamp_ntz, change_no bigint, payment_sequential int, "
    "is_order boolean"
)


class OrderPaymentMatch(IncrementalTable):
    """Maintain `order_payment_match`: each `created` order version and its subsequent payments.

    A stream-stream outer join would need a watermark and would delay unpaid orders until it has
    passed. Instead, an order is written immediately and updated when a matching payment arrives.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "order_payment_match", ["order_id"])
        self._events = self.helper(
            "events", ["order_id"], lambda: create_empty_df(self.spark, _EVENT_SCHEMA)
        )

    def starting_rows(self) -> DataFrame:
        return create_empty_df(self.spark, _MATCH_SCHEMA)

    def revise(
        self, order_versions: DataFrame, payment_versions: DataFrame
    ) -> list[TableUpdate]:
        created_orders = order_versions.filter(F.col("order_status") == "created")
        new_events = (
            stack([created_orders, payment_versions])
            .filter(~is_deletion() & F.col("order_id").isNotNull())
            .withColumn("is_order", F.col("order_status").isNotNull())
            .select(*self._events.schema.names)
        )
        affected_keys = materialize_distinct_keys("order_id", new_events)
        events = materialize(
            self._events.lookup(affected_keys).union(new_events).distinct()
        )
        return [
            TableUpdate(self._events, affected_keys, events),
            TableUpdate(self.table, affected_keys, _match_payments(events)),
        ]


def _match_payments(events: DataFrame) -> DataFrame:
    """Count payments per order version in one reverse-chronological pass, avoiding a range join."""
    payments = events.filter(~F.col("is_order"))
    events_with_deltas = stack([events, _payment_coverage_deltas(payments)])
    running_aggregates = OrderedRows.of(
        events_with_deltas.withColumn(
            "newest_first", descending_time_key(F.col("changed_at"))
        ),
        group=["order_id"],
        order=["newest_first", "is_order", "change_no", "payment_sequential"],
        split=bool(HotKeys(events, "order_id")),
    ).with_running(
        payment_count=sum_before(F.col("step")),
        next_payment=min_before(F.when(~F.col("is_order"), F.col("changed_at"))),
    )
    return running_aggregates.rows.filter("is_order").select(
        "change_no",
        "order_id",
        F.col("changed_at").alias("created_at"),
        "payment_count",
        F.when(F.col("payment_count") > 0, F.col("next_payment")).alias(
            "first_payment_at"
        ),
    )


def _payment_coverage_deltas(payments: DataFrame) -> DataFrame:
    """Return +1/-1 deltas where each payment starts and stops matching, in reverse time order.

    A payment version matches orders created up to `PAYMENT_WINDOW` before it. Intervals with the
    same `payment_sequential` are clipped so that they do not overlap, which makes the running sum
    a distinct count of payments.
    """
    payment_key = ["order_id", "payment_sequential"]
    previous_payment_at = F.lag("last").over(
        Window.partitionBy(*payment_key).orderBy("last")
    )
    exclusive_lower_bound = F.col("first") - interval(PAYMENT_WINDOW + MICROSECOND)

    def build_delta(time_col: str, delta: int) -> Column:
        return F.struct(F.col(time_col).alias("changed_at"), F.lit(delta).alias("step"))

    return (
        payments.groupBy(
            *payment_key, time_bucket(F.col("changed_at"), PAYMENT_WINDOW).alias("slot")
        )
        .agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
        .withColumn("until", F.greatest(exclusive_lower_bound, previous_payment_at))
        .select(
            *payment_key,
            F.inline(F.array(build_delta("last", 1), build_delta("until", -1))),
        )
    )
