"""Alerts for pending orders that are past their estimated delivery date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.delivery import is_pending
from ordermill.functions.times import HOUR, elapsed_floor, parse_time, time_literal
from ordermill.jobs.incremental import merged
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.keys import materialize_distinct_keys, anti_join_keys
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.operators.versions import is_deletion, filter_keyed_rows
from ordermill.schemas import LINE_NO, ORDERS
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

_ORDER_SCHEMA = "order_id string, order_status string, estimated_at timestamp_ntz"
_VERSION_SCHEMA = "changed_at timestamp_ntz, change_no bigint, is_deleted boolean"


def _tracked_order_columns() -> list[Column]:
    """Return the order ID, status and estimated delivery time (null unless pending) columns."""
    pending = is_pending(
        parse_time("order_delivered_customer_date"), F.col("order_status")
    )
    estimated_at = F.when(pending, parse_time("order_estimated_delivery_date"))
    return [
        F.col("order_id"),
        F.col("order_status"),
        estimated_at.alias("estimated_at"),
    ]


class OverdueAlerts(IncrementalTable):
    """Maintains `overdue_alerts` from the order feed. Event time is the maximum `changed_at` seen.

    Each batch raises alerts for orders that become overdue as event time advances, even if they are
    not in the batch. It also raises, updates or clears alerts for the orders it changes.
    """

    def __init__(self, warehouse: Warehouse, exports: Exports):
        super().__init__(warehouse, "overdue_alerts", ["order_id"])
        self.exports = exports
        self._orders = self.helper("orders", ["order_id"], self._pending_orders)

    def starting_rows(self) -> DataFrame:
        return create_empty_df(self.spark, _ORDER_SCHEMA)

    def revise(self, order_versions: DataFrame) -> list[TableUpdate]:
        versions, metrics = materialize_with_metrics(
            order_versions.select(
                *_tracked_order_columns(), "changed_at", "change_no", "is_deleted"
            ),
            latest=F.max("changed_at"),
        )
        prev_event_time = self._clock()
        self.marks["clock"] = max(
            prev_event_time, metrics["latest"] or prev_event_time
        ).isoformat()
        changed_ids = materialize_distinct_keys("order_id", versions)
        orders_update = merged(self._orders, versions, changed_ids, ORDERS)

        estimated_at = F.col("estimated_at")
        not_yet_due = self._orders.read().filter(
            estimated_at >= time_literal(prev_event_time)
        )
        alerts = materialize(
            stack(
                [orders_update.rows, anti_join_keys(not_yet_due, changed_ids)]
            ).filter(~is_deletion() & (estimated_at < time_literal(self._clock())))
        )
        return [
            orders_update,
            TableUpdate(
                self.table, changed_ids.union(alerts.select("order_id")), alerts
            ),
        ]

    def current(self) -> DataFrame:
        """Return the open alerts, with whole hours overdue as of the current event time."""
        self._load()
        hours_overdue = elapsed_floor(
            F.col("estimated_at"), time_literal(self._clock()), HOUR
        )
        return self.stored.read().withColumn("hours_overdue", hours_overdue)

    def _clock(self) -> datetime:
        """Return the current event time, initially `datetime.min` so that no order is overdue."""
        return datetime.fromisoformat(self.marks.get("clock", datetime.min.isoformat()))

    def _pending_orders(self) -> DataFrame:
        """Return exported orders that may become overdue. Any change beats their null version."""
        orders = filter_keyed_rows(self.exports.orders, ORDERS).select(
            *_tracked_order_columns(), LINE_NO
        )
        pending = (
            deduplicate_by_key(orders, ORDERS.key)
            .drop(LINE_NO)
            .dropna(subset="estimated_at")
        )
        return materialize(
            stack([pending, create_empty_df(self.spark, _VERSION_SCHEMA)])
        )
