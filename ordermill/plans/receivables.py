"""Installment plans and the monthly receivables schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import null_to_zero
from ordermill.functions.times import explode_months
from ordermill.operators.shapes import stack
from ordermill.plans.ledger import join_order_payments, deduplicate_orders
from ordermill.plans.sales import sales_month
from ordermill.scratch import materialize
from ordermill.sources.exports import Exports


def installment_plans(exports: Exports) -> DataFrame:
    """Aggregate payment count, cents `sold` and cents due `monthly` by purchase month and `term`.

    `term` is in months; a payment whose term is null or below 1 is due immediately. Each payment's
    monthly amount is rounded toward zero. Payments with no matching order, or whose order has no
    purchase timestamp, are excluded.
    """
    order_months = (
        deduplicate_orders(exports).select("order_id", sales_month()).dropna()
    )
    cents = (null_to_zero("payment_value") * 100).cast("long")
    return (
        join_order_payments(order_months, exports)
        .withColumn("term", F.greatest("payment_installments", F.lit(1)))
        .groupBy("sales_month", "term")
        .agg(
            F.count("*").alias("payments"),
            F.sum(cents).alias("sold"),
            F.sum(F.call_function("div", cents, F.col("term"))).alias("monthly"),
        )
    )


def installment_receivables(exports: Exports) -> DataFrame:
    """Compute cents sold, due and outstanding for each month from the first to last installment.

    The first installment is due in the purchase month and includes the rounding remainder. To avoid
    exploding into one row per installment, each plan emits a positive delta in its first month and
    a negative delta after its last. The running sum then covers one row per calendar month.
    """
    plans = materialize(installment_plans(exports))
    first_month = F.col("sales_month")
    last_month = F.add_months("sales_month", F.col("term") - 1)
    remainder = (F.col("sold") - F.col("monthly") * F.col("term")).alias("remainder")
    starts = plans.select(
        first_month.alias("cash_month"), "payments", "monthly", "sold", remainder
    )
    ends = plans.select(
        F.add_months(last_month, 1).alias("cash_month"),
        *[(-F.col(name)).alias(name) for name in ("payments", "monthly")],
    )
    calendar = plans.agg(
        F.min(first_month).alias("first"), F.max(last_month).alias("last")
    ).select(
        explode_months(F.col("first"), F.col("last")).alias("cash_month"),
        F.lit(True).alias("shown"),
    )
    monthly_deltas = (
        stack([starts, ends, calendar])
        .groupBy("cash_month")
        .agg(
            *[
                total(name).alias(name)
                for name in ("payments", "monthly", "sold", "remainder")
            ],
            F.bool_or("shown").alias("shown"),
        )
        .filter("shown")
    )
    window = Window.orderBy("cash_month")
    return monthly_deltas.select(
        "cash_month",
        F.col("sold").alias("sold_cents"),
        F.sum("payments").over(window).alias("installment_count"),
        (F.sum("monthly").over(window) + F.col("remainder")).alias("due_cents"),
    ).withColumn(
        "outstanding_cents",
        F.sum(F.col("sold_cents") - F.col("due_cents")).over(window),
    )
