"""Delivery time, backlog and seller performance queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import delivery, sellers
from ordermill.queries.inputs import load_ledger, query
from ordermill.sources.exports import read_exports


@query
def delivery_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery time, late delivery rate and backlog by region and month."""
    return delivery.delivery_trend(load_ledger(spark, folder))


@query
def delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and tail percentiles of delivery days per region."""
    return delivery.delivery_percentiles(load_ledger(spark, folder))


@query
def fulfilment_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hours that orders spend in approval, handling and transit per region."""
    return delivery.fulfilment_stage_times(load_ledger(spark, folder))


@query
def pending_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical daily counts of open and overdue orders per region."""
    return delivery.pending_backlog_daily(load_ledger(spark, folder))


@query
def overdue_orders(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return pending orders past their estimated delivery date, with the revenue at risk."""
    return delivery.overdue_orders(load_ledger(spark, folder, payments=True), as_of)


@query
def late_delivery_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compare repurchase rate and time to repurchase after late and on-time deliveries."""
    return delivery.late_delivery_repurchase(load_ledger(spark, folder))


@query
def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sales, missed shipping deadlines and late deliveries per seller."""
    return sellers.seller_scorecard(read_exports(spark, folder))


@query
def delivery_delay_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate seller and region effects on delivery days, each controlling for the other."""
    return sellers.delivery_delay_effects(read_exports(spark, folder))


@query
def promise_calibration(
    spark: SparkSession, folder: str, target_percent: int = 95
) -> DataFrame:
    """Compute the day offset that each region's delivery estimates need to meet an on-time target."""
    return delivery.promise_calibration(load_ledger(spark, folder), target_percent)
