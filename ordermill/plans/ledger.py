"""The order ledger: one row per order, without duplicates or fan-out. Most analyses build on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.delivery import delivery_measures
from ordermill.functions.numbers import null_to_zero
from ordermill.operators.skew import salted_join
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from ordermill.sources.exports import Exports


def deduplicate_orders(exports: Exports) -> DataFrame:
    """Return the first row for each order, with parsed timestamps and delivery measures."""
    orders = deduplicate_export(exports, ORDERS).select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("shipped_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_at"),
    )
    return orders.withColumns(
        delivery_measures(
            status=F.col("order_status"),
            purchased=F.col("purchased_at"),
            delivered=F.col("delivered_at"),
            estimated=F.col("estimated_at"),
        )
    )


def deduplicate_customers(exports: Exports) -> DataFrame:
    """Return the unique customer ID and region from the first row for each `customer_id`."""
    return deduplicate_export(exports, CUSTOMERS).select(
        "customer_id", "customer_unique_id", F.col("customer_state").alias("region")
    )


def item_totals(exports: Exports) -> DataFrame:
    """Aggregate item count, total price and total freight by order."""
    return (
        deduplicate_export(exports, ITEMS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            total("price").alias("price_total"),
            total("freight_value").alias("freight_total"),
        )
    )


def paid_totals(exports: Exports) -> DataFrame:
    """Count and sum deduplicated payments by order."""
    return (
        deduplicate_export(exports, PAYMENTS)
        .groupBy("order_id")
        .agg(F.count("*").alias("payment_count"), total("payment_value").alias("paid"))
    )


def join_order_items(orders: DataFrame, exports: Exports) -> DataFrame:
    """Inner join deduplicated items to `orders`, which must be unique on `order_id`."""
    salting = exports.hot_ids(ITEMS).by("order_item_id")
    return salted_join(
        deduplicate_export(exports, ITEMS), orders, "order_id", "inner", salting
    )


def join_order_payments(orders: DataFrame, exports: Exports) -> DataFrame:
    """Inner join deduplicated payments to `orders`, which must be unique on `order_id`."""
    salting = exports.hot_ids(PAYMENTS).by("payment_sequential")
    return salted_join(
        deduplicate_export(exports, PAYMENTS), orders, "order_id", "inner", salting
    )


def order_ledger(
    exports: Exports,
    *,
    customer: bool = True,
    items: bool = True,
    payments: bool = True,
) -> DataFrame:
    """Enrich each order with its unique customer ID, region, item totals and payment totals.

    Setting a flag to False skips reading that export and omits its columns.
    """
    ledger = deduplicate_orders(exports)
    # Run these joins first, while the orders are still partitioned by `order_id`.
    if items:
        ledger = _with_totals(ledger, item_totals(exports))
    if payments:
        ledger = _with_totals(ledger, paid_totals(exports))
    if customer:
        salting = exports.hot(ORDERS, "customer_id").by("order_id")
        ledger = salted_join(
            ledger, deduplicate_customers(exports), "customer_id", "left", salting
        )
    return ledger


def _with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    zero_filled = {
        name: null_to_zero(name) for name in totals.columns if name != "order_id"
    }
    return orders.join(totals, "order_id", "left").withColumns(zero_filled)
