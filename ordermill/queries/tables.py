"""Queries that build tables from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs import star_schema
from ordermill.plans import ledger, tables
from ordermill.queries.inputs import output_warehouse, query
from ordermill.sources.exports import read_exports


@query
def raw_orders(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the wide table of orders joined to their customer, items and payments."""
    df = tables.raw_orders(read_exports(spark, folder, extra_columns=True))
    return output_warehouse(spark, output).table("raw_orders").store(df)


@query
def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order row with its customer, payment total, delivery days and flags."""
    return tables.order_facts(read_exports(spark, folder))


@query
def sales_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the lifetime order count and sales of each unique customer."""
    df = tables.sales_summary(read_exports(spark, folder))
    return output_warehouse(spark, output).table("sales_summary").store(df)


@query
def delivery_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the delivery time, late delivery and pending order metrics for each region."""
    df = tables.delivery_performance(read_exports(spark, folder))
    return output_warehouse(spark, output).table("delivery_performance").store(df)


@query
def order_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one row per order, without duplicates or join fan-out, for downstream analyses."""
    df = ledger.order_ledger(read_exports(spark, folder))
    stored_df = output_warehouse(spark, output).table("order_ledger").store(df)
    return stored_df.select(
        "order_id",
        "customer_unique_id",
        "region",
        "order_status",
        "purchased_at",
        "delivered_at",
        "estimated_at",
        "item_count",
        "payment_count",
        "price_total",
        "freight_total",
        "paid",
        "delivery_days",
        "is_late",
        "is_pending",
    )


@query
def star_schema_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load item and payment facts and dimensions with stable surrogate keys, and read them back."""
    warehouse = output_warehouse(spark, output)
    star_schema.load_star_schema(read_exports(spark, folder), warehouse)
    return star_schema.read_denormalized_facts(warehouse)
