"""Queries for the dashboard panels."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import dashboard
from ordermill.plans.tables import TABLES
from ordermill.queries.inputs import query, stored_table, table
from ordermill.session import run_concurrently


@query
def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales from the wide table, where each payment is counted once per item."""
    return dashboard.monthly_sales(stored_table(spark, folder, "raw_orders"))


@query
def top_customers(
    spark: SparkSession, folder: str, count: int = dashboard.TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by lifetime sales (ten by default)."""
    return dashboard.top_customers(stored_table(spark, folder, "sales_summary"), count)


@query
def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sum customer lifetime sales by region, in descending order of revenue."""
    return dashboard.revenue_by_region(stored_table(spark, folder, "sales_summary"))


@query
def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's percentage of total revenue."""
    return dashboard.revenue_share(table(spark, folder, "sales_summary"))


@query
def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return rounded delivery metrics per region, with green, yellow or red warning bands."""
    return dashboard.delivery_report(
        stored_table(spark, folder, "delivery_performance")
    )


@query
def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Register the three stored tables as temp views and compute all four panels from them."""
    table_dfs = run_concurrently(
        spark, *[partial(stored_table, spark, folder, name) for name in TABLES]
    )
    for name, df in zip(TABLES, table_dfs):
        df.createOrReplaceTempView(name)
    return dashboard.all_panels(*map(spark.table, TABLES))


@query
def last_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last value of each of the two ranked panels, for single-value displays."""
    return dashboard.last_panel_values(stored_table(spark, folder, "sales_summary"))
