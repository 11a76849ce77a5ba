"""Customer rankings, scores, cohorts and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import customers, history
from ordermill.queries.inputs import load_ledger, query, table
from ordermill.sources.exports import read_exports


@query
def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers per region and their share of regional sales."""
    return customers.top_customers_by_region(table(spark, folder, "sales_summary"))


@query
def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative sales share of the top 1, 2, ... 100 percent of customers."""
    return customers.revenue_concentration(table(spark, folder, "sales_summary"))


@query
def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(table(spark, folder, "sales_summary"))


@query
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer retention and spend for each first-purchase month cohort."""
    return customers.cohort_retention(load_ledger(spark, folder, payments=True))


@query
def customer_region_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions that each customer ordered from over time."""
    return history.customer_region_history(load_ledger(spark, folder, payments=True))


@query
def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve identities by clustering `customer_unique_id` values that share customer records."""
    return customers.identity_clusters(read_exports(spark, folder).customers)
