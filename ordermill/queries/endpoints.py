"""Responses and exports for the services that read the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.ranks import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from ordermill.plans import endpoints
from ordermill.queries.inputs import output_warehouse, query, stored_table, table
from ordermill.schemas import DELIVERY_RECORD, SALES_RECORD
from ordermill.sources import files
from ordermill.sources.json_records import read_records, write_records


@query
def sales_page(
    spark: SparkSession, folder: str, page: int = 1, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of customers, sorted by sales."""
    return endpoints.sales_page(
        stored_table(spark, folder, "sales_summary"), page, page_size
    )


def third_sales_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers ranked 21 to 30 by sales, the first page after the top-twenty report."""
    return sales_page(spark, folder, page=3, page_size=10)


@query
def sales_all_pages(
    spark: SparkSession, folder: str, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return every customer's rank and page number in the sales listing."""
    return endpoints.sales_all_pages(table(spark, folder, "sales_summary"), page_size)


@query
def sales_for_region(spark: SparkSession, folder: str, region: str = "SP") -> DataFrame:
    """Return all customers in a region; a region with no customers is reported as not found."""
    return endpoints.sales_for_region(
        stored_table(spark, folder, "sales_summary"), region
    )


@query
def sales_display(spark: SparkSession, folder: str) -> DataFrame:
    """Return a formatted report of the top twenty customers by sales."""
    return endpoints.sales_display(stored_table(spark, folder, "sales_summary"))


@query
def delivery_all_regions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export unrounded delivery metrics for all regions as JSON records, and return the records."""
    output_path = files.join(output_warehouse(spark, output).root, "delivery_records")
    df = endpoints.delivery_all_regions(
        stored_table(spark, folder, "delivery_performance")
    )
    write_records(df, DELIVERY_RECORD, output_path)
    return read_records(spark, DELIVERY_RECORD, output_path)


@query
def export_json_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export every customer's sales as JSON lines, and return the lines."""
    output_path = files.join(output_warehouse(spark, output).root, "sales_records")
    write_records(
        stored_table(spark, folder, "sales_summary"), SALES_RECORD, output_path
    )
    customer_unique_id = F.get_json_object("value", "$.customer_unique_id")
    return (
        spark.read.text(output_path)
        .select(customer_unique_id, "value")
        .toDF("customer_unique_id", "record")
    )
