"""Seller performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import null_to_zero, percent, safe_divide
from ordermill.operators.shapes import stack
from ordermill.operators.skew import salted_join
from ordermill.plans.ledger import join_order_items, order_ledger, deduplicate_orders
from ordermill.plans.payments import payment_allocation
from ordermill.plans.sales import sales_month
from ordermill.schemas import ITEMS, MONEY_TOTAL
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.sources.exports import Exports

BACKFIT_ITERATIONS = 10


def seller_scorecard(exports: Exports) -> DataFrame:
    """Aggregate sales, items shipped after their deadline and late deliveries by seller."""
    return (
        join_order_items(deduplicate_orders(exports), exports)
        .groupBy("seller_id", "order_id", "is_delivered", "is_late")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.count_if(F.col("shipped_at") > F.col("shipping_limit_date")).alias(
                "shipped_late"
            ),
        )
        .filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("order_count"),
            total("price").alias("revenue"),
            total("freight").alias("freight"),
            F.sum("shipped_late").alias("shipped_late_items"),
            F.sum("is_delivered").alias("delivered_orders"),
            F.sum("is_late").alias("late_orders"),
        )
        .withColumn(
            "percent_late",
            null_to_zero(percent(F.col("late_orders"), F.col("delivered_orders"))),
        )
    )


def seller_receipts(exports: Exports) -> DataFrame:
    """Sum allocated payments by seller and purchase month, without join fan-out.

    Items missing a seller, order or purchase timestamp are grouped under null to preserve totals.
    """
    order_months = deduplicate_orders(exports).select("order_id", sales_month())
    salting = exports.hot_ids(ITEMS).by("order_item_id")
    cents = F.sum(F.col("allocated_cents").cast("decimal(19,0)"))
    return (
        salted_join(
            payment_allocation(exports), order_months, "order_id", "left", salting
        )
        .groupBy("seller_id", "sales_month")
        .agg(
            F.count("*").alias("item_count"),
            (cents / 100).cast(MONEY_TOTAL).alias("received"),
        )
    )


def delivery_delay_effects(
    exports: Exports, sweeps: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Estimate delivery days per seller adjusted for region, and per region adjusted for seller.

    Fits days = mean + seller effect + region effect by backfitting: each sweep re-estimates the
    seller effects, then the region effects. Orders are read once and pre-aggregated to a count and
    a sum per seller and region, so even the largest seller has only one row per region.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    orders = order_ledger(exports, items=False, payments=False)
    seller_region_totals, metrics = materialize_with_metrics(
        join_order_items(
            orders.select("order_id", "region", "delivery_days").dropna(), exports
        )
        .select("order_id", "seller_id", "region", "delivery_days")
        .dropna()
        .distinct()
        .groupBy("seller_id", "region")
        .agg(F.count("*").alias("orders"), F.sum("delivery_days").alias("days")),
        mean=safe_divide(F.sum("days"), F.sum("orders")),
    )
    mean = F.lit(metrics["mean"]).cast("double")
    window = Window.partitionBy("seller_id")

    def sum_residuals(effect_column: str) -> Column:
        return F.sum(F.col("days") - F.col("orders") * (mean + F.col(effect_column)))

    def fit_seller_effects(with_region_effects: DataFrame) -> DataFrame:
        effect = sum_residuals("region_effect").over(window) / F.sum("orders").over(
            window
        )
        return with_region_effects.withColumn("seller_effect", effect)

    region_effect = sum_residuals("seller_effect") / F.sum("orders")
    # Cache the totals partitioned by seller to avoid reshuffling them on every sweep.
    by_seller = seller_region_totals.repartition("seller_id").persist()
    fitted = fit_seller_effects(by_seller.withColumn("region_effect", F.lit(0.0)))
    for _ in range(sweeps - 1):
        regions = materialize(
            fitted.groupBy("region").agg(region_effect.alias("region_effect"))
        )
        fitted = fit_seller_effects(by_seller.join(regions, "region"))
    by_seller.unpersist()

    def summarize_factor(factor: str, column: str, effect: Column) -> DataFrame:
        return fitted.groupBy(
            F.lit(factor).alias("factor"), F.col(column).alias("member")
        ).agg(
            F.sum("orders").alias("observation_count"),
            (mean + effect).alias("adjusted_days"),
        )

    return stack(
        [
            summarize_factor("seller", "seller_id", F.max("seller_effect")),
            summarize_factor("region", "region", region_effect),
        ]
    )
