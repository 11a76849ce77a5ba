"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.shapes import stack
from ordermill.plans.sales import grouping_level, sales_month
from ordermill.schemas import ITEMS, ORDERS, PAYMENTS, Source
from ordermill.sources.exports import Exports

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_REGISTERS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# With this many counters, the count error is below 0.1% of all rows. A 0.75% threshold therefore
# reports every value with a frequency of at least 1% and none below 0.5%, so at most 200 values
# can qualify.
MAX_TRACKED_VALUES = 10_000
MIN_REPORTED_SHARE = 0.0075
MAX_HOT_VALUES = 200
KEY_COLUMNS = (
    (ORDERS, "customer_id"),
    (ITEMS, "order_id"),
    (ITEMS, "product_id"),
    (ITEMS, "seller_id"),
    (PAYMENTS, "order_id"),
)


def customer_sketches(ledger: DataFrame) -> DataFrame:
    """Count orders and build a HyperLogLog sketch of customers per region and month."""
    return (
        ledger.select("region", sales_month(), "customer_unique_id")
        .dropna()
        .groupBy("region", "sales_month")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_unique_id", HLL_LG_REGISTERS).alias("people"),
        )
    )


def active_customer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge `customer_sketches` to estimate distinct customers in a cube over region and month."""
    return (
        sketches.cube("region", "sales_month")
        .agg(
            grouping_level(),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("customer_estimate"),
        )
        .select("grain", "region", "sales_month", "order_count", "customer_estimate")
    )


def order_value_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate quantiles of the amount paid per region; each is a value observed in that region."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantiles = F.percentile_approx(
        F.col("paid").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        ledger.dropna(subset="region")
        .groupBy("region")
        .agg(F.count("*").alias("order_count"), quantiles.alias("order_value"))
        .withColumn("percent", F.lit(list(QUANTILE_PERCENTS)))
        .select(
            "region", "order_count", F.inline(F.arrays_zip("percent", "order_value"))
        )
        .select("region", "percent", "order_count", "order_value")
    )


def hot_key_estimates(exports: Exports) -> DataFrame:
    """Find customer, order, product and seller keys in roughly 1% or more of a table's rows."""

    def find_hot_keys(source: Source, column: str) -> DataFrame:
        top_k = F.expr(
            f"approx_top_k({column}, {MAX_HOT_VALUES}, {MAX_TRACKED_VALUES})"
        )
        return (
            exports[source]
            .dropna(subset=column)
            .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
            .select(
                F.lit(f"{source.table}.{column}").alias("key_column"),
                F.inline("top").alias("key_value", "row_estimate"),
                "total_rows",
            )
            .filter(F.col("row_estimate") >= MIN_REPORTED_SHARE * F.col("total_rows"))
        )

    return stack(find_hot_keys(source, column) for source, column in KEY_COLUMNS)
