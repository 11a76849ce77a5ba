"""Queries that apply change feeds to stored tables and derive history from the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.backfill import MonthlyRawOrders
from ordermill.jobs.incremental import IncrementalSalesSummary
from ordermill.jobs.upsert import MergedExport
from ordermill.plans import history, restatements
from ordermill.plans.tables import sales_summary
from ordermill.queries.inputs import output_warehouse, query
from ordermill.schemas import ORDERS, PAYMENTS, Source
from ordermill.sources.exports import read_changes, read_exports, read_versions


def _upsert(
    spark: SparkSession, folder: str, output: str | None, source: Source
) -> DataFrame:
    merged = MergedExport(
        output_warehouse(spark, output), read_exports(spark, folder), source
    )
    merged.apply(read_versions(spark, folder, source))
    return merged.current()


@query
def orders_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into a stored order table."""
    return _upsert(spark, folder, output, ORDERS)


@query
def payments_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving, restated and deleted payments into a stored payment table."""
    return _upsert(spark, folder, output, PAYMENTS)


@query
def sales_summary_incremental(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored sales summary for the affected customers only."""
    summary = IncrementalSalesSummary(
        output_warehouse(spark, output), read_exports(spark, folder)
    )
    summary.apply(*read_changes(spark, folder))
    return summary.current()


@query
def raw_orders_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rewrite only the wide table's purchase month partitions affected by the changes."""
    monthly_orders = MonthlyRawOrders(
        output_warehouse(spark, output), read_exports(spark, folder)
    )
    return monthly_orders.backfill(*read_changes(spark, folder))


@query
def refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers whose sales summary row differs after applying the changes."""
    exports = read_exports(spark, folder)
    updated = exports.updated(*read_changes(spark, folder))
    return history.summary_changes(sales_summary(exports), sales_summary(updated))


@query
def order_status_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store one validity period per order and status."""
    periods = history.order_status_history(
        read_exports(spark, folder).orders, read_versions(spark, folder, ORDERS)
    )
    return output_warehouse(spark, output).table("order_status_history").store(periods)


@query
def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and elapsed hours of each order status transition."""
    return history.status_transitions(order_status_history(spark, folder))


@query
def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily restatements of monthly figures from new, late, updated and deleted rows."""
    exports = read_exports(spark, folder)
    return restatements.sales_restatements(exports, *read_changes(spark, folder))
