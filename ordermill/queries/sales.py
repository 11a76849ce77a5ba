"""Sales by time, region, payment type, product and seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import payments, products, receivables, sales, sellers, sketches
from ordermill.queries.inputs import load_ledger, output_warehouse, query
from ordermill.sources.exports import read_exports


@query
def monthly_sales_order_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales without the item fan-out, and how much the dashboard overcounts."""
    return sales.monthly_overcount(read_exports(spark, folder))


@query
def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up orders, customers and sales by region and month, with subtotals and a grand total."""
    return sales.sales_rollup(load_ledger(spark, folder, payments=True))


@query
def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales per region, with a running total and MoM and YoY growth."""
    return sales.monthly_growth(load_ledger(spark, folder, payments=True))


@query
def trailing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily sales with rolling 7-day and 28-day totals and 28-day active customers."""
    return sales.trailing_sales(load_ledger(spark, folder, payments=True))


@query
def installment_receivables(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales, installments due and outstanding receivables, exact to the cent."""
    return receivables.installment_receivables(read_exports(spark, folder))


@query
def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items, exact to the cent."""
    return payments.payment_allocation(read_exports(spark, folder))


@query
def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly sales by payment type, with installment counts."""
    return payments.payment_mix(read_exports(spark, folder))


@query
def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in orders, with their lift."""
    return products.products_bought_together(read_exports(spark, folder).order_items)


@query
def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of any size among products bought in the same order."""
    return products.frequent_baskets(read_exports(spark, folder).order_items)


@query
def approx_active_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store customer sketches per region and month, and estimate active customers for each rollup."""
    table = output_warehouse(spark, output).table("customer_sketches")
    sketches_df = table.store(sketches.customer_sketches(load_ledger(spark, folder)))
    return sketches.active_customer_estimates(sketches_df)


@query
def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of order value per region."""
    return sketches.order_value_quantiles(load_ledger(spark, folder, payments=True))


@query
def seller_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly customer payments for each seller's items, exact to the cent."""
    return sellers.seller_receipts(read_exports(spark, folder))


@query
def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes for inventory planning."""
    return products.product_abc_classes(read_exports(spark, folder))
