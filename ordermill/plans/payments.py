"""Payment reconciliation, allocation and breakdown by payment type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import null_to_zero, percent
from ordermill.operators.allocation import allocate
from ordermill.operators.skew import salted_join
from ordermill.plans.ledger import paid_totals, join_order_payments, deduplicate_orders
from ordermill.plans.sales import sales_month
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import ITEMS, LINE_NO
from ordermill.sources.exports import Exports


def payment_reconciliation(ledger: DataFrame) -> DataFrame:
    """Classify each order by reconciling its payments against price plus freight, to the cent."""
    amount_due = F.col("price_total") + F.col("freight_total")
    difference = F.col("paid") - amount_due
    status = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(F.col("payment_count") == 0, "no_payments")
        .when(difference == 0, "balanced")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return ledger.select(
        "order_id",
        amount_due.alias("amount_due"),
        F.col("paid").alias("amount_paid"),
        difference.alias("difference"),
        status.alias("verdict"),
    )


def payment_allocation(exports: Exports) -> DataFrame:
    """Allocate each order's payments to its items pro rata by price plus freight.

    The allocations sum exactly to the amount paid in cents.
    """
    cost = null_to_zero("price") + null_to_zero("freight_value")
    columns = [*ITEMS.key, "product_id", "seller_id"]
    hot_keys = exports.hot_ids(ITEMS)
    items = salted_join(
        deduplicate_export(exports, ITEMS),
        paid_totals(exports),
        "order_id",
        "left",
        hot_keys.by(LINE_NO),
    ).select(
        *columns,
        LINE_NO,
        (null_to_zero("paid") * 100).cast("long").alias("amount"),
        (F.greatest(cost, F.lit(0)) * 100).cast("long").alias("weight"),
    )
    return allocate(items, hot_keys, LINE_NO).select(
        *columns, F.col("share").alias("allocated_cents")
    )


def payment_mix(exports: Exports) -> DataFrame:
    """Summarize payments, orders, sales share and installments by purchase month and payment type."""
    order_months = (
        deduplicate_orders(exports).select("order_id", sales_month()).dropna()
    )
    month_total = F.sum("total_paid").over(Window.partitionBy("sales_month"))
    return (
        join_order_payments(order_months, exports)
        .groupBy("sales_month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("payment_value").alias("total_paid"),
            F.avg("payment_installments").alias("avg_installments"),
        )
        .select(
            "sales_month",
            "payment_type",
            "payment_count",
            "order_count",
            "total_paid",
            percent(F.col("total_paid"), month_total).alias("percent_of_month"),
            "avg_installments",
        )
    )
