"""Queries that read each source's CSV files as typed rows, including the source file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import parse_time_columns
from ordermill.queries.inputs import query
from ordermill.schemas import CUSTOMERS, ITEMS, LINE_NO, ORDERS, PAYMENTS, Source
from ordermill.sources.csv_files import read_csv_files
from ordermill.sources.exports import with_iso_times


def _scan(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    df = with_iso_times(read_csv_files(spark, folder, source).rows(source), source)
    return df.withColumns(parse_time_columns(source.times)).drop(LINE_NO)


@query
def scan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customer CSV files, preserving the raw values."""
    return _scan(spark, folder, CUSTOMERS)


@query
def scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order CSV files and parse their five timestamp columns."""
    return _scan(spark, folder, ORDERS)


@query
def scan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the item CSV files and parse the numeric, monetary and shipping limit columns."""
    return _scan(spark, folder, ITEMS)


@query
def scan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Read the payment CSV files and parse the numeric and monetary columns."""
    return _scan(spark, folder, PAYMENTS)
