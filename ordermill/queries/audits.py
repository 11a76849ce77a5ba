"""Data quality checks and financial reconciliations for the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.quarantine import quarantine_lines, quarantine_orders
from ordermill.plans import audits, payments, sketches
from ordermill.queries.inputs import load_ledger, output_warehouse, query
from ordermill.sources.csv_files import read_csv_files
from ordermill.sources.exports import FEED_TABLES, read_changes, read_exports


@query
def csv_file_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Check each CSV file for header drift and malformed lines, and quarantine those lines."""
    return quarantine_lines(
        read_csv_files(spark, folder), output_warehouse(spark, output)
    )


@query
def order_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine order rows that would distort the summaries, and pass valid rows through."""
    return quarantine_orders(
        read_exports(spark, folder), output_warehouse(spark, output)
    )


@query
def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, cardinality, skew and length for every export column."""
    return audits.source_profile(read_exports(spark, folder))


@query
def timestamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the timestamps that the refresh parses to null, and report the range of valid ones."""
    return audits.timestamp_audit(read_exports(spark, folder))


@query
def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in each export, distinguishing exact duplicates from conflicting rows."""
    return audits.duplicate_audit(read_exports(spark, folder))


@query
def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find the rows that the refresh's joins drop or leave unmatched."""
    return audits.orphan_rows(read_exports(spark, folder))


@query
def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the wide table's item-by-payment fan-out and how much deduplication reduces it."""
    return audits.join_fanout_audit(read_exports(spark, folder))


@query
def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the payment export total with the sales summary total."""
    return audits.sales_reconciliation(read_exports(spark, folder))


@query
def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's payments with its item prices and freight."""
    orders = load_ledger(spark, folder, customer=False, items=True, payments=True)
    return payments.payment_reconciliation(orders)


@query
def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customer, order, product and seller keys account for a large share of rows."""
    return sketches.hot_key_estimates(read_exports(spark, folder))


@query
def feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each change feed redelivers and how far out of order versions arrive."""
    return audits.feed_audit(
        dict(zip(FEED_TABLES.values(), read_changes(spark, folder)))
    )
