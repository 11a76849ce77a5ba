"""Queries over the stored tables for the four dashboard panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import last_non_null
from ordermill.functions.display import warning_band
from ordermill.functions.numbers import percent, round_half_away
from ordermill.functions.times import month_start
from ordermill.operators.shapes import stack

TOP_CUSTOMERS = 10

# (yellow, red) warning thresholds for the percentages of late and pending orders.
LATE_BANDS = (10, 20)
PENDING_BANDS = (2, 5)


def sales_sort_order(label_col: str = "customer_unique_id") -> list[Column]:
    """Return the sort order for all sales listings: sales descending, then label ascending."""
    return [F.desc("total_sales"), F.asc(label_col)]


def monthly_totals(orders_df: DataFrame) -> DataFrame:
    """Sum `payment_value` by purchase month. Months with no rows are omitted."""
    return (
        orders_df.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("time"))
        .agg(F.sum("payment_value").alias("total_sales"))
    )


def monthly_sales(raw_orders: DataFrame) -> DataFrame:
    """Return monthly sales in chronological order.

    The denormalized table repeats each payment once per order item, so these totals overcount.
    See `sales.monthly_overcount` for a comparison with the true totals.
    """
    return monthly_totals(raw_orders).orderBy("time")


def top_customers(sales_summary: DataFrame, top_n: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top customers by lifetime sales."""
    customers_df = sales_summary.select("customer_unique_id", "total_sales")
    return customers_df.orderBy(sales_sort_order()).limit(top_n)


def region_totals(sales_summary: DataFrame) -> DataFrame:
    """Sum lifetime sales by region, excluding customers with a null region."""
    known_region_df = sales_summary.filter(F.col("region").isNotNull())
    return known_region_df.groupBy("region").agg(
        F.sum("total_sales").alias("total_sales")
    )


def revenue_by_region(sales_summary: DataFrame) -> DataFrame:
    """Return sales per region in descending order."""
    return region_totals(sales_summary).orderBy(sales_sort_order("region"))


def revenue_share(sales_summary: DataFrame) -> DataFrame:
    """Compute each region's percentage of sales. The global window has only one row per region."""
    grand_total = F.sum("total_sales").over(Window.partitionBy())
    share = percent(F.col("total_sales"), grand_total)
    return region_totals(sales_summary).withColumn("percent_share", share)


def delivery_report(delivery_performance: DataFrame) -> DataFrame:
    """Return rounded delivery metrics and warning bands per region, most deliveries first."""
    return (
        delivery_performance.select(
            "region",
            "delivered_count",
            "pending_count",
            round_half_away(F.col("avg_delivery_days"), 1).alias("avg_delivery_days"),
            round_half_away(F.col("percent_late"), 2).alias("percent_late"),
            round_half_away(F.col("percent_pending"), 2).alias("percent_pending"),
        )
        .withColumn("late_band", warning_band(F.col("percent_late"), *LATE_BANDS))
        .withColumn(
            "pending_band", warning_band(F.col("percent_pending"), *PENDING_BANDS)
        )
        .orderBy(F.desc("delivered_count"), "region")
    )


def _to_panel_rows(
    panel_name: str, df: DataFrame, label_col: str, amount_col: str = "total_sales"
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        F.col(label_col).cast("string").alias("label"),
        F.col(amount_col).alias("amount"),
    )


def all_panels(
    raw_orders: DataFrame, sales_summary: DataFrame, delivery_performance: DataFrame
) -> DataFrame:
    """Union all four panels as label and amount rows, numbered in display order per panel."""
    panels_df = stack(
        [
            _to_panel_rows("monthly_sales", monthly_totals(raw_orders), "time"),
            _to_panel_rows(
                "top_customers", top_customers(sales_summary), "customer_unique_id"
            ),
            _to_panel_rows("revenue_by_region", region_totals(sales_summary), "region"),
            _to_panel_rows(
                "delivery_report", delivery_performance, "region", "delivered_count"
            ),
        ]
    )
    sort_key = F.when(F.col("panel") != "monthly_sales", F.col("amount"))
    panel_window = Window.partitionBy("panel").orderBy(sort_key.desc(), "label")
    row_no = F.row_number().over(panel_window).cast("long")
    return panels_df.select("panel", row_no.alias("row_no"), "label", "amount")


def last_panel_values(sales_summary: DataFrame) -> DataFrame:
    """Return the last row with non-null sales from each sales-ranked panel."""
    entry = F.when(F.col("total_sales").isNotNull(), F.struct("label", "total_sales"))
    last_entry = last_non_null(entry, F.struct(-F.col("total_sales"), "label")).alias(
        "last"
    )
    panels = {
        "top_customers": top_customers(sales_summary),
        "revenue_by_region": region_totals(sales_summary),
    }
    return stack(
        df.toDF("label", "total_sales")
        .agg(last_entry)
        .select(F.lit(name).alias("panel"), "last.*")
        for name, df in panels.items()
    )
