"""Sales over time and by region.

Windows run on data pre-aggregated by day or month, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import null_to_zero, percent, safe_divide
from ordermill.functions.times import (
    date_literal,
    explode_days,
    explode_months,
    month_start,
)
from ordermill.operators.shapes import stack
from ordermill.operators.skew import salted_join
from ordermill.plans.dashboard import monthly_totals
from ordermill.plans.ledger import order_ledger
from ordermill.plans.tables import orders_with_payment_totals
from ordermill.schemas import LINE_NO, ORDERS
from ordermill.scratch import materialize_with_metrics
from ordermill.sources.exports import Exports

WEEK_DAYS = 7
ACTIVE_DAYS = 28


def sales_month() -> Column:
    """Return the first day of an order's purchase month."""
    return month_start(F.col("purchased_at")).alias("sales_month")


def sales_day() -> Column:
    """Return an order's purchase date."""
    return F.col("purchased_at").cast("date").alias("sales_day")


def grouping_level() -> Column:
    """Label each row's grain in a cube over region and month."""
    return F.lit(["region_month", "region", "month", "all"])[F.grouping_id()].alias(
        "grain"
    )


def monthly_overcount(exports: Exports) -> DataFrame:
    """Compare monthly sales from the order facts with the dashboard's and report the difference.

    Both totals are computed without join fan-out: an order's payments are multiplied by its number
    of customer rows for the order facts, and by its number of items for the dashboard.
    """
    row_counts = exports.customers.groupBy("customer_id").agg(
        F.count("*").alias("copies")
    )
    salting = exports.hot(ORDERS, "customer_id").by(LINE_NO)
    facts = salted_join(
        orders_with_payment_totals(exports), row_counts, "customer_id", "left", salting
    ).withColumn(
        "payment_value", F.col("payment_value") * F.coalesce("copies", F.lit(1))
    )
    dashboard_orders = order_ledger(exports, customer=False).select(
        F.col("purchased_at").alias("order_purchase_timestamp"),
        (F.col("paid") * F.greatest("item_count", F.lit(1))).alias("payment_value"),
    )
    return (
        monthly_totals(facts)
        .join(
            monthly_totals(dashboard_orders).toDF("time", "dashboard_sales"),
            "time",
            "left",
        )
        .withColumn("dashboard_sales", null_to_zero("dashboard_sales"))
        .withColumn("overcount", F.col("dashboard_sales") - F.col("total_sales"))
    )


def sales_rollup(ledger: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and sales by region and month.

    The result includes subtotals and a grand total.
    """
    return (
        ledger.select("region", sales_month(), "customer_unique_id", "paid")
        .cube("region", "sales_month")
        .agg(
            grouping_level(),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_unique_id").alias("customer_count"),
            F.sum("paid").alias("total_sales"),
        )
        .select(
            "grain",
            "region",
            "sales_month",
            "order_count",
            "customer_count",
            "total_sales",
        )
        .withColumn(
            "avg_order_value", safe_divide(F.col("total_sales"), F.col("order_count"))
        )
    )


def monthly_growth(ledger: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales per region, with running totals and percentage growth."""
    monthly_sales, date_bounds = materialize_with_metrics(
        ledger.dropna(subset=["region", "purchased_at"])
        .groupBy("region", sales_month())
        .agg(F.sum("paid").alias("total_sales")),
        last=F.max("sales_month"),
    )
    months = explode_months(F.col("first"), date_literal(date_bounds["last"]))
    calendar = (
        monthly_sales.groupBy("region")
        .agg(F.min("sales_month").alias("first"))
        .select("region", months.alias("sales_month"))
    )
    region_window = Window.partitionBy("region").orderBy("sales_month")

    def compute_growth(lag_months: int) -> Column:
        prior_sales = F.lag("total_sales", lag_months).over(region_window)
        return percent(F.col("total_sales") - prior_sales, prior_sales)

    return (
        calendar.join(monthly_sales, ["region", "sales_month"], "left")
        .withColumn("total_sales", null_to_zero("total_sales"))
        .withColumns(
            {
                "running_sales": F.sum("total_sales").over(region_window),
                "month_growth": compute_growth(1),
                "year_growth": compute_growth(12),
            }
        )
    )


def trailing_sales(ledger: DataFrame) -> DataFrame:
    """Compute daily sales, rolling 7- and 28-day totals, and exact 28-day active customer counts.

    Each purchase day starts an activity interval that ends at the customer's next purchase day or
    after 28 days, whichever is first. A customer's intervals never overlap, so counting intervals
    counts each customer once and avoids a distinct count per window.
    """
    next_day = F.lead("sales_day").over(
        Window.partitionBy("customer_unique_id").orderBy("sales_day")
    )
    daily_sales, date_bounds = materialize_with_metrics(
        ledger.dropna(subset="purchased_at")
        .groupBy("customer_unique_id", sales_day())
        .agg(F.count("*").alias("orders"), F.sum("paid").alias("sales"))
        .withColumn(
            "active_days",
            F.least(F.datediff(next_day, "sales_day"), F.lit(ACTIVE_DAYS)),
        )
        .groupBy("sales_day", "active_days")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("sales").alias("sales"),
            F.count("customer_unique_id").alias("people"),
        ),
        last=F.max("sales_day"),
    )
    last_day = date_literal(date_bounds["last"])
    calendar = daily_sales.agg(F.min("sales_day").alias("first")).select(
        explode_days(F.col("first"), last_day).alias("sales_day")
    )
    age_days = F.col("age")
    exploded_sales = (
        daily_sales.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_DAYS - 1)))
        )
        .withColumn("sales_day", F.date_add("sales_day", age_days))
        .filter(F.col("sales_day") <= last_day)
    )
    return (
        stack([calendar, exploded_sales])
        .groupBy("sales_day")
        .agg(
            total(F.when(age_days == 0, F.col("orders"))).alias("order_count"),
            total(F.when(age_days == 0, F.col("sales"))).alias("total_sales"),
            total(F.when(age_days < WEEK_DAYS, F.col("sales"))).alias("sales_7d"),
            total("sales").alias("sales_28d"),
            total(F.when(age_days < F.col("active_days"), F.col("people"))).alias(
                "customers_28d"
            ),
        )
    )
