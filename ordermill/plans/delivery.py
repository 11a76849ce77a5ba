"""Delivery speed and reliability metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import ceil_divide, floor_divide, percent, safe_divide
from ordermill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    descending_time_key,
    date_literal,
    explode_days,
    elapsed,
    elapsed_micros,
    elapsed_floor,
    interval,
    time_literal,
)
from ordermill.operators.ordered import OrderedRows, min_before
from ordermill.operators.ranks import value_at_rank, rank_distinct_values
from ordermill.plans.sales import sales_month
from ordermill.plans.tables import delivery_percentages
from ordermill.scratch import materialize_with_metrics

PERCENTILES = (50, 90, 99)
REPURCHASE_WINDOW = timedelta(days=90)

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}


def delivery_trend(ledger: DataFrame) -> DataFrame:
    """Aggregate delivery time, lateness and backlog by region and purchase month."""
    return (
        ledger.dropna(subset=["region", "purchased_at"])
        .groupBy("region", sales_month())
        .agg(
            F.count("*").alias("total_orders"),
            F.count("delivered_at").alias("delivered_count"),
            F.sum("is_pending").alias("pending_count"),
            F.sum("is_late").alias("total_late"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
        .select("*", *delivery_percentages())
    )


def _rank_days_by_region(ledger: DataFrame, days: Column) -> DataFrame:
    """Rank the distinct values of `days` within each region, like `rank_distinct_values`.

    A plain window is sufficient because whole-day durations have low cardinality.
    """
    region_window = Window.partitionBy("region")
    return (
        ledger.select("region", days.alias("days"))
        .dropna()
        .groupBy("region", "days")
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "rows_before",
            F.sum("rows").over(region_window.orderBy("days")) - F.col("rows"),
        )
        .withColumn("group_rows", F.sum("rows").over(region_window))
    )


def _days_percentile(percentile: int) -> Column:
    return value_at_rank(
        F.col("days"), ceil_divide(F.col("group_rows") * percentile, F.lit(100))
    )


def delivery_percentiles(ledger: DataFrame) -> DataFrame:
    """Compute exact delivery time percentiles per region from a histogram of whole days."""
    return (
        _rank_days_by_region(ledger, F.col("delivery_days"))
        .groupBy("region")
        .agg(
            F.sum("rows").alias("order_count"),
            F.min("days").alias("min_days"),
            *[_days_percentile(pct).alias(f"p{pct}_days") for pct in PERCENTILES],
            F.max("days").alias("max_days"),
        )
    )


def promise_calibration(ledger: DataFrame, target_percent: int) -> DataFrame:
    """Find the fewest whole days to add to each region's estimates to meet the on-time target.

    A negative result means the region's delivery estimates could be that many days earlier.
    """
    if not 1 <= target_percent <= 100:
        raise ValueError(f"target_percent must be from 1 to 100, not {target_percent}")
    days_late = -elapsed_floor(F.col("delivered_at"), F.col("estimated_at"), DAY)
    on_time_count = total(F.when(F.col("days") <= 0, F.col("rows")))
    return (
        _rank_days_by_region(ledger, days_late)
        .groupBy("region")
        .agg(
            F.sum("rows").alias("order_count"),
            percent(on_time_count, F.sum("rows")).alias("percent_on_time"),
            _days_percentile(target_percent).alias("days_to_add"),
        )
    )


def fulfilment_stage_times(ledger: DataFrame) -> DataFrame:
    """Compute mean and exact median hours per region and stage, excluding negative durations."""
    stages = [
        F.struct(
            F.lit(name).alias("stage"),
            elapsed_micros(*map(F.col, bounds)).alias("micros"),
        )
        for name, bounds in STAGES.items()
    ]
    duration_counts = (
        ledger.select("region", F.inline(F.array(*stages)))
        .dropna()
        .groupBy("region", "stage", "micros")
        .agg(F.count("*").alias("rows"))
        .withColumn("forward", F.col("micros") >= 0)
    )
    is_valid, rows, group_size = map(F.col, ("forward", "rows", "group_rows"))
    hours = F.when(is_valid, F.col("micros") / (HOUR // MICROSECOND))
    median_low = value_at_rank(hours, ceil_divide(group_size, F.lit(2)))
    median_high = value_at_rank(hours, floor_divide(group_size, F.lit(2)) + 1)
    return (
        rank_distinct_values(duration_counts, ["region", "stage", "forward"], "micros")
        .groupBy("region", "stage")
        .agg(
            F.sum(rows).alias("order_count"),
            total(F.when(~is_valid, rows)).alias("reversed_count"),
            safe_divide(F.sum(hours * rows), F.sum(F.when(is_valid, rows))).alias(
                "avg_hours"
            ),
            ((median_low + median_high) / 2).alias("median_hours"),
        )
    )


def pending_backlog_daily(ledger: DataFrame) -> DataFrame:
    """Count open and overdue orders per region at the end of each historical day.

    Each order emits a +1 delta on the day it opens or becomes due and a -1 delta on the day it is
    delivered, so the cost does not depend on how long orders stay open.
    """
    purchased, delivered, estimated = (
        F.col(name).cast("date")
        for name in ("purchased_at", "delivered_at", "estimated_at")
    )
    due = F.when(estimated.isNotNull(), F.greatest(purchased, estimated))

    def is_open_after(day: Column) -> Column:
        return (day.isNotNull() & (delivered.isNull() | (delivered > day))).cast("int")

    def make_delta(
        day: Column, opened: Column, overdue: Column, is_purchase: bool = False
    ) -> Column:
        return F.struct(
            day.alias("backlog_day"),
            opened.alias("opened"),
            overdue.alias("overdue"),
            F.lit(is_purchase).alias("is_purchase"),
        )

    deltas = F.array(
        make_delta(purchased, is_open_after(purchased), F.lit(0), is_purchase=True),
        make_delta(due, F.lit(0), is_open_after(due)),
        make_delta(delivered, -is_open_after(purchased), -is_open_after(due)),
    )
    purchase_day = F.when(F.col("is_purchase"), F.col("backlog_day"))
    daily_deltas, date_bounds = materialize_with_metrics(
        ledger.dropna(subset=["region", "purchased_at"])
        .filter(delivered.isNotNull() | (F.col("is_pending") == 1))
        .select("region", F.inline(deltas))
        .groupBy("region", "backlog_day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            F.max("is_purchase").alias("is_purchase"),
        ),
        first=F.min(purchase_day),
        last=F.max(purchase_day),
    )
    days = explode_days(
        date_literal(date_bounds["first"]), date_literal(date_bounds["last"])
    )
    running_window = Window.partitionBy("region").orderBy("backlog_day")
    return (
        daily_deltas.select("region")
        .distinct()
        .withColumn("backlog_day", days)
        .join(daily_deltas, ["region", "backlog_day"], "left")
        .fillna(0, ["opened", "overdue"])
        .select(
            "region",
            "backlog_day",
            F.sum("opened").over(running_window).alias("open_orders"),
            F.sum("overdue").over(running_window).alias("overdue_orders"),
        )
    )


def overdue_orders(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return pending orders with an estimated delivery before `as_of`, and the amount paid."""
    cutoff = time_literal(as_of)
    return ledger.filter(
        (F.col("is_pending") == 1) & (F.col("estimated_at") < cutoff)
    ).select(
        "order_id",
        "customer_unique_id",
        "region",
        "order_status",
        "estimated_at",
        elapsed_floor(F.col("estimated_at"), cutoff, DAY).alias("days_overdue"),
        "paid",
    )


def late_delivery_repurchase(
    ledger: DataFrame, within: timedelta = REPURCHASE_WINDOW
) -> DataFrame:
    """Compare repurchase rate and time to repurchase after late and on-time deliveries.

    Only deliveries at least `within` before the latest purchase are included, so each has a full
    observation window. Purchases and deliveries are scanned once in reverse chronological order to
    avoid a self-join.
    """
    time = F.col("time")
    is_purchase = F.col("is_purchase")
    has_region_and_estimate = (
        F.col("region").isNotNull() & F.col("estimated_at").isNotNull()
    )
    events = (
        ledger.withColumn("is_purchase", F.explode(F.lit([True, False])))
        .filter(
            is_purchase
            | (has_region_and_estimate & F.col("customer_unique_id").isNotNull())
        )
        .select(
            "customer_unique_id",
            F.when(is_purchase, F.col("purchased_at"))
            .otherwise(F.col("delivered_at"))
            .alias("time"),
            "is_purchase",
            F.xxhash64("order_id").alias("tiebreak"),
            F.when(~is_purchase, F.struct("region", "is_late", "purchased_at")).alias(
                "order"
            ),
        )
        .filter(time.isNotNull())
        .withColumn("newest_first", descending_time_key(time))
    )
    ordered = OrderedRows.of(
        events, ["customer_unique_id"], ["newest_first", "is_purchase", "tiebreak"]
    )
    # An order whose delivery precedes its purchase must not count as its own repurchase, so each
    # purchase also stores the timestamp of the following purchase as a fallback.
    fallback_time = F.coalesce("then", time_literal(datetime.max)).alias("then")
    with_next = ordered.with_running(
        then=min_before(F.when(is_purchase, time))
    ).with_running(next=min_before(F.when(is_purchase, F.struct(time, fallback_time))))
    is_self_match = F.col("next.time") == F.col("order.purchased_at")
    next_time = F.when(is_self_match, F.col("next.then")).otherwise(F.col("next.time"))
    days_to_next = F.when(
        next_time - time <= interval(within), elapsed(time, next_time, DAY)
    )
    latest_purchase_time = ordered.rows.filter(is_purchase).agg(F.max(time)).scalar()
    return (
        with_next.rows.filter(
            ~is_purchase & (time <= latest_purchase_time - interval(within))
        )
        .select("order.region", "order.is_late", days_to_next.alias("days"))
        .groupBy("region", "is_late")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count("days").alias("repurchase_count"),
            percent(F.count("days"), F.count("*")).alias("repurchase_percent"),
            F.avg("days").alias("avg_days_to_next"),
        )
    )
