"""Queries that run each refresh and dashboard transformation in isolation on the full exports.

Use them to trace an unexpected metric back to its source rows: most return a transformation's
input alongside its output. They all use the same functions that build the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import display, times
from ordermill.jobs.refresh import refresh
from ordermill.operators import ranks
from ordermill.operators.shapes import conform_to_schema, stack
from ordermill.plans import dashboard, endpoints, tables
from ordermill.queries.inputs import output_warehouse, query, stored_table, table
from ordermill.schemas import ITEMS, LINE_NO, ORDERS, SALES_RECORD, SOURCES
from ordermill.sources.exports import read_exports

PERSON_KEY = "customer_unique_id"
PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def _select_order_columns(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    return tables.orders_with_delivery_metrics(read_exports(spark, folder)).select(
        LINE_NO, "order_id", *columns
    )


def _select_raw_order_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return table(spark, folder, "raw_orders").select(
        *ITEMS.key, "payment_sequential", *columns
    )


def _people(spark: SparkSession, folder: str, *columns: Column | str) -> DataFrame:
    return table(spark, folder, "sales_summary").select(PERSON_KEY, *columns)


def _regions(spark: SparkSession, folder: str, *columns: Column | str) -> DataFrame:
    return table(spark, folder, "delivery_performance").select("region", *columns)


def _select_report_columns(
    spark: SparkSession, folder: str, *columns: Column | str
) -> DataFrame:
    report_df = dashboard.delivery_report(table(spark, folder, "delivery_performance"))
    return report_df.select("region", *columns)


# Extract and load


@query
def extract_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and non-null IDs in each export. Raise if an export is missing."""
    exports = read_exports(spark, folder)
    return stack(
        exports[source].agg(
            F.lit(source.name).alias("source_name"),
            F.count("*").alias("row_count"),
            F.count(source.key[0]).alias("rows_with_id"),
        )
        for source in SOURCES
    )


@query
def scan_table(
    spark: SparkSession, folder: str, name: str = "sales_summary"
) -> DataFrame:
    """Return all rows of a stored table."""
    return stored_table(spark, folder, name)


@query
def overwrite_table(
    spark: SparkSession,
    folder: str,
    name: str = "delivery_performance",
    output: str | None = None,
) -> DataFrame:
    """Rebuild just one of the three tables, overwriting its schema and data."""
    df = tables.TABLES[name](read_exports(spark, folder, extra_columns=True))
    return output_warehouse(spark, output).table(name).store(df)


@query
def load_row_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the refresh and return each table's row count, collected during the write."""
    row_counts = refresh(spark, folder, output_warehouse(spark, output))
    return spark.createDataFrame(
        list(row_counts.items()), "table_name string, row_count bigint"
    )


# Row-level transformations


@query
def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wide table's six parsed timestamp columns; invalid values become null."""
    return _select_raw_order_columns(spark, folder, *ORDERS.times, *ITEMS.times)


@query
def month_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month that each order row's sales are attributed to."""
    return _select_order_columns(
        spark, folder, PURCHASED, times.month_start(F.col(PURCHASED)).alias("time")
    )


@query
def delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order row's elapsed days from purchase to delivery, rounded down."""
    return _select_order_columns(spark, folder, PURCHASED, DELIVERED, "delivery_days")


@query
def flag_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Flag delivered order rows. The flag is independent of the order status."""
    return _select_order_columns(
        spark, folder, "order_status", DELIVERED, "is_delivered"
    )


@query
def flag_late(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order rows delivered strictly after their estimated delivery date."""
    return _select_order_columns(spark, folder, DELIVERED, ESTIMATED, "is_late")


@query
def flag_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Flag order rows that are still pending delivery."""
    return _select_order_columns(spark, folder, "order_status", DELIVERED, "is_pending")


@query
def flag_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 0/1 flags that are summed into the delivered, late and pending counts."""
    return _select_order_columns(spark, folder, "is_delivered", "is_late", "is_pending")


@query
def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order rows with a valid purchase timestamp, which feed the sales trend."""
    return _select_order_columns(spark, folder, PURCHASED).dropna(subset=PURCHASED)


@query
def fill_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return post-join price, freight and payment, with 0 for a missing amount, item or payment."""
    return _select_raw_order_columns(spark, folder, *tables.MONEY_COLUMNS)


@query
def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer rows with `customer_state` renamed to `region`, as in the reports."""
    return read_exports(spark, folder).customers.withColumnRenamed(
        "customer_state", "region"
    )


# Joins and deduplication


@query
def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return a column from each deduplicated export per order, item number and payment number."""
    return _select_raw_order_columns(
        spark, folder, "order_status", "customer_state", "product_id", "payment_type"
    )


@query
def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Left join order rows to all matching customer rows, adding their unique ID and state."""
    exports = read_exports(spark, folder)
    joined_df = tables.with_customer_rows(exports.orders, exports)
    return joined_df.select(
        LINE_NO, "order_id", "customer_id", PERSON_KEY, "customer_state"
    )


@query
def join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Left join orders to their items, keeping orders that have none."""
    exports = read_exports(spark, folder)
    joined_df = tables.with_items(tables.deduplicate_export(exports, ORDERS), exports)
    return joined_df.select(
        "order_id", "order_status", "order_item_id", "product_id", "price"
    )


@query
def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return every item-payment pair per order, showing the wide table's join fan-out."""
    raw_orders_df = table(spark, folder, "raw_orders")
    return raw_orders_df.select(*ITEMS.key, "payment_sequential", "payment_value")


@query
def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all payment rows by order ID."""
    return tables.payment_totals(read_exports(spark, folder).order_payments)


@query
def join_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order row to its order's payment total, without fan-out."""
    orders_df = tables.orders_with_payment_totals(read_exports(spark, folder))
    return orders_df.select(LINE_NO, "order_id", "payment_value")


# Aggregations by unique customer


@query
def first_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer ID and region selected for each unique customer."""
    return _people(spark, folder, "customer_id", "region")


@query
def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's exact distinct order count."""
    return _people(spark, folder, "total_orders")


@query
def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime payment total."""
    return _people(spark, folder, "total_sales")


@query
def last_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest valid purchase timestamp."""
    return _people(spark, folder, "last_order_date")


@query
def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's average order value, or 0 if they have no orders."""
    return _people(spark, folder, "total_sales", "total_orders", "avg_order_value")


@query
def project_columns(
    spark: SparkSession, folder: str, columns: str = "region,total_sales"
) -> DataFrame:
    """Select columns from the sales summary, reading only the exports they depend on."""
    return _people(spark, folder, *columns.split(","))


@query
def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the sales summary to the response schema, failing on nulls in required fields."""
    return conform_to_schema(table(spark, folder, "sales_summary"), SALES_RECORD)


# Aggregations by region and month


@query
def group_non_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows and distinct orders per region, excluding rows with a null region."""
    totals_df = tables.delivery_totals(read_exports(spark, folder))
    return totals_df.select("region", "fact_rows", "total_orders")


@query
def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's delivered, pending and late counts."""
    return _regions(spark, folder, "delivered_count", "pending_count", "total_late")


@query
def mean_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's mean of whole delivery days, or null if no duration is known."""
    return _regions(spark, folder, "avg_delivery_days")


@query
def safe_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's late and pending percentages, or 0 when the denominator is zero."""
    return _regions(spark, folder, "percent_late", "percent_pending")


@query
def sum_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the order rows' payment totals by purchase month, before the customer and item joins."""
    return dashboard.monthly_totals(
        tables.orders_with_payment_totals(read_exports(spark, folder))
    )


@query
def sum_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sum customer lifetime sales by region."""
    return dashboard.region_totals(table(spark, folder, "sales_summary"))


@query
def filter_region(spark: SparkSession, folder: str, region: str = "SP") -> DataFrame:
    """Return a region's customers and their sales; an unknown region returns no rows."""
    return endpoints.in_region(_people(spark, folder, "region", "total_sales"), region)


@query
def has_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For each state in the customer export, flag whether that region has sales summary rows."""
    states_df = read_exports(spark, folder).customers.select(
        F.col("customer_state").alias("region")
    )
    regions_df = stack([states_df, _people(spark, folder, "region")]).dropna(
        subset="region"
    )
    return regions_df.groupBy("region").agg((F.count(PERSON_KEY) > 0).alias("has_rows"))


# Sorting and pagination


@query
def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `sum_by_month` totals in chronological order."""
    return dashboard.monthly_sales(
        tables.orders_with_payment_totals(read_exports(spark, folder))
    )


@query
def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions by descending delivered count, as in the delivery report."""
    return _select_report_columns(spark, folder, "delivered_count")


@query
def top_k(
    spark: SparkSession, folder: str, measure: str = "total_orders", count: int = 10
) -> DataFrame:
    """Return the top `count` customers by a sales summary measure, breaking ties by lowest ID."""
    return (
        _people(spark, folder, measure)
        .orderBy(F.desc(measure), PERSON_KEY)
        .limit(count)
    )


@query
def paginate(
    spark: SparkSession,
    folder: str,
    page: int = 2,
    page_size: int = ranks.MAX_PAGE_SIZE,
) -> DataFrame:
    """Return one page of customers from the sales listing."""
    customers_df = _people(spark, folder, "total_sales")
    return ranks.paginate(customers_df, dashboard.sales_sort_order(), page, page_size)


# Display formatting


@query
def round_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Round each region's average delivery days to one decimal place and its percentages to two."""
    return _select_report_columns(
        spark, folder, "avg_delivery_days", "percent_late", "percent_pending"
    )


@query
def threshold_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's rounded percentages with their warning bands."""
    return _select_report_columns(
        spark, folder, "percent_late", "late_band", "percent_pending", "pending_band"
    )


@query
def abbreviate_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's abbreviated ID, for looking up rows in the formatted report."""
    return _people(spark, folder, display.short_id(F.col(PERSON_KEY)).alias("short_id"))


@query
def default_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's region label, using a placeholder if the region is missing."""
    region_label = display.label_or_placeholder(F.col("region"))
    return _people(spark, folder, "region", region_label.alias("shown"))


@query
def format_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Format each customer's total sales as currency."""
    formatted_sales = display.currency(F.col("total_sales"))
    return _people(spark, folder, "total_sales", formatted_sales.alias("shown"))


@query
def format_date(
    spark: SparkSession, folder: str, pattern: str = display.SHORT_DATE
) -> DataFrame:
    """Format each customer's last order date for display."""
    formatted_date = display.short_date(F.col("last_order_date"), pattern)
    return _people(spark, folder, "last_order_date", formatted_date.alias("shown"))
