"""Change history for values that each refresh overwrites: statuses, regions and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import HOUR, elapsed
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.ordered import OrderedRows, build_validity_periods
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys
from ordermill.operators.versions import is_deletion, filter_keyed_rows
from ordermill.schemas import ORDERS


def order_status_history(orders: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Build each order's status validity periods (SCD Type 2) from its snapshot row and versions.

    The snapshot row has no timestamp, so its `valid_from` is null. Deletions have a null status.
    """
    snapshot = deduplicate_by_key(filter_keyed_rows(orders, ORDERS), ORDERS.key).select(
        "order_id", "order_status", F.lit(False).alias("is_deleted")
    )
    versions = filter_keyed_rows(order_versions, ORDERS).select(
        "order_id",
        F.when(~is_deletion(), F.col("order_status")).alias("order_status"),
        is_deletion().alias("is_deleted"),
        "changed_at",
        "change_no",
    )
    events = OrderedRows.of(
        stack([snapshot, versions.distinct()]),
        group=["order_id"],
        order=["changed_at", "change_no"],
        split=bool(HotKeys(versions, "order_id")),
    )
    return build_validity_periods(
        events, ["order_status", "is_deleted"], time="changed_at", number="period_no"
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between statuses and average the hours spent in the previous status.

    `history` is the materialized output of `order_status_history`. Periods that start in the
    snapshot have a null duration.
    """
    status = F.when(F.col("is_deleted"), "deleted").otherwise(F.col("order_status"))
    hours = elapsed(F.col("valid_from"), F.col("valid_to"), HOUR)
    closed_periods = history.dropna(subset="valid_to").select(
        "order_id", "period_no", status.alias("from_status"), hours.alias("hours")
    )
    next_periods = history.filter(F.col("period_no") > 1).select(
        "order_id",
        (F.col("period_no") - 1).alias("period_no"),
        status.alias("to_status"),
    )
    return (
        closed_periods.join(next_periods, ["order_id", "period_no"])
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("transition_count"), F.avg("hours").alias("avg_hours"))
    )


def customer_region_history(ledger: DataFrame) -> DataFrame:
    """Build one validity period per run of a customer's consecutive orders from the same region."""
    orders = ledger.select(
        "customer_unique_id", "purchased_at", "order_id", "region", "paid"
    )
    return build_validity_periods(
        OrderedRows.of(
            orders.dropna(), ["customer_unique_id"], ["purchased_at", "order_id"]
        ),
        state=["region"],
        time="purchased_at",
        number="stay_no",
        order_count=F.lit(1),
        total_sales=F.col("paid"),
    )


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the customers added, removed or changed between two sales summary snapshots."""
    tracked = F.struct(
        "customer_id", "region", "total_orders", "total_sales", "last_order_date"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    output_columns = {
        "region": "region",
        "orders": "total_orders",
        "sales": "total_sales",
    }
    return (
        old.select("customer_unique_id", tracked.alias("old"))
        .join(
            new.select("customer_unique_id", tracked.alias("new")),
            "customer_unique_id",
            "full",
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "customer_unique_id",
            change_type.alias("change_type"),
            *[
                F.col(side)[column].alias(f"{side}_{name}")
                for name, column in output_columns.items()
                for side in ("old", "new")
            ],
        )
    )
