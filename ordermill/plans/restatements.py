"""Daily restatements of monthly order counts and sales, derived from the change feeds.

Daily snapshots are never rebuilt. Each key is compacted to one event per day on which it changed,
and each event retracts the order's previous contribution and adds its new one. Every window
partition therefore holds at most two rows per calendar day, regardless of how many versions or
payments an order has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.numbers import null_to_zero
from ordermill.functions.times import month_start, parse_time
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys, repartition_unless_skewed
from ordermill.operators.versions import is_deletion, filter_keyed_rows
from ordermill.schemas import LINE_NO, MONEY_TOTAL, ORDERS, PAYMENTS, Source
from ordermill.sources.exports import Exports

# Null for snapshot rows, so they sort before all changes.
CHANGE_DAY = "change_day"


def sales_restatements(
    exports: Exports, order_versions: DataFrame, payment_versions: DataFrame
) -> DataFrame:
    """Return each month's end-of-day order count, sales and deltas for every day either changed.

    A payment counts only while its order exists, and is reattributed if the order's month changes.
    """
    month = month_start(parse_time("order_purchase_timestamp"))
    order_months = _daily_values(exports, order_versions, ORDERS, month).select(
        "order_id", CHANGE_DAY, F.struct(F.col("value").alias("month")).alias("placed")
    )
    events = stack([order_months, _daily_payment_deltas(exports, payment_versions)])

    order_window = Window.partitionBy("order_id").orderBy(
        CHANGE_DAY, F.isnull("placed")
    )
    before, after = (
        order_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    running_window = Window.partitionBy("sales_month").orderBy(CHANGE_DAY)
    return (
        events.select(
            CHANGE_DAY,
            F.array(
                _signed_contribution(before, -1), _signed_contribution(after, 1)
            ).alias("entries"),
        )
        .select(CHANGE_DAY, F.inline("entries"))
        .dropna(subset="sales_month")
        .groupBy(CHANGE_DAY, "sales_month")
        .agg(
            F.sum("orders").alias("order_change"), F.sum("sales").alias("sales_change")
        )
        .select(
            CHANGE_DAY,
            "sales_month",
            F.sum("order_change").over(running_window).alias("order_count"),
            F.sum("sales_change").over(running_window).alias("total_sales"),
            "order_change",
            "sales_change",
        )
        .filter(
            F.isnotnull(CHANGE_DAY)
            & ((F.col("order_change") != 0) | (F.col("sales_change") != 0))
        )
    )


def _daily_values(
    exports: Exports, versions: DataFrame, source: Source, value: Column
) -> DataFrame:
    """Return each key's snapshot `value` and its latest value per change day (null if deleted)."""
    rows = filter_keyed_rows(stack([exports[source], versions]), source).select(
        *source.key,
        F.col("changed_at").cast("date").alias(CHANGE_DAY),
        F.when(~is_deletion(), value).alias("value"),
        "changed_at",
        "change_no",
        LINE_NO,
    )
    hot_keys = exports.hot_ids(source) or HotKeys(versions, "order_id", nulls=False)
    sort_order = [F.desc("changed_at"), F.desc("change_no"), LINE_NO]
    return deduplicate_by_key(
        repartition_unless_skewed(rows, hot_keys), [*source.key, CHANGE_DAY], sort_order
    )


def _daily_payment_deltas(exports: Exports, payment_versions: DataFrame) -> DataFrame:
    """Compute the daily net change in each order's payment total."""
    previous_value = F.lag("value").over(
        Window.partitionBy(*PAYMENTS.key).orderBy(CHANGE_DAY)
    )
    return (
        _daily_values(exports, payment_versions, PAYMENTS, F.col("payment_value"))
        .withColumn("gain", null_to_zero("value") - null_to_zero(previous_value))
        .groupBy("order_id", CHANGE_DAY)
        .agg(F.sum("gain").alias("gain"))
    )


def _signed_contribution(window: WindowSpec, sign: int) -> Column:
    """Return an order's contribution to its month's totals over `window`, multiplied by `sign`."""
    return F.struct(
        F.last("placed", ignorenulls=True).over(window)["month"].alias("sales_month"),
        F.lit(sign).alias("orders"),
        (null_to_zero(F.sum("gain").over(window)).cast(MONEY_TOTAL) * sign).alias(
            "sales"
        ),
    )
