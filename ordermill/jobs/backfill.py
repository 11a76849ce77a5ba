"""Wide order table partitioned by purchase month, so backfills rewrite only affected partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.times import month_start
from ordermill.jobs.incremental import WideTable
from ordermill.jobs.kept_table import TableUpdate
from ordermill.operators.shapes import stack
from ordermill.scratch import materialize
from ordermill.sources.exports import Exports
from ordermill.sources.partitioned import PartitionedTable, SortedLookupTable
from ordermill.sources.warehouse import Warehouse

MONTH = "sales_month"

_TOTAL_COLUMNS = ("rows_after", "payment_total")


class _MonthPartitionedTable(PartitionedTable):
    """Monthly partitions. Update keys hold each order id with its old and new purchase times."""

    column = MONTH

    def partition(self) -> Column:
        return month_start(F.col("order_purchase_timestamp"))

    def _identifying(self, keys: DataFrame) -> DataFrame:
        return keys.select("order_id")


class MonthlyRawOrders(WideTable):
    """Maintains `raw_orders_by_month`: plain Parquet, partitioned by purchase month start date.

    Helper tables track each order's month, row count and payments, plus monthly totals, so neither
    a backfill nor its report scans unaffected partitions.
    """

    # Rewriting whole partitions dominates a backfill, so hash-bucketed lookups would save little.
    index_kind = SortedLookupTable

    def __init__(self, warehouse: Warehouse, exports: Exports):
        super().__init__(warehouse, "raw_orders_by_month", (), exports)
        self.table = _MonthPartitionedTable(self.spark, self.stored.folder)
        self._orders = self.helper(
            "orders", ["order_id"], lambda: _aggregate_by_order(self.table.read())
        )
        self._months = self.helper("months", (), self._starting_report)

    def backfill(
        self, order_versions: DataFrame, payment_versions: DataFrame
    ) -> DataFrame:
        """Apply the changes and return a summary of each month that had or now has rows."""
        self.apply(order_versions, payment_versions)
        return self._months.read()

    def revise(
        self, order_versions: DataFrame, payment_versions: DataFrame
    ) -> list[TableUpdate]:
        batch = self.merge_both(order_versions, payment_versions)
        order_ids = batch.orders.keys
        rebuilt_df = materialize(self.rebuilt(batch))
        old_totals = materialize(self._orders.lookup(order_ids))
        new_totals = _aggregate_by_order(rebuilt_df)
        retractions = old_totals.withColumns(
            {name: -F.col(name) for name in _TOTAL_COLUMNS}
        )
        deltas = stack([retractions, new_totals]).withColumn(
            MONTH, self.table.partition()
        )
        existing_months = self._months.read().filter(F.col("rows_after") > 0)
        report = (
            stack(
                [existing_months.withColumn("rows_before", F.col("rows_after")), deltas]
            )
            .groupBy(MONTH)
            .agg(
                *[total(name).alias(name) for name in ("rows_before", *_TOTAL_COLUMNS)],
                (F.count("order_id") > 0).alias("touched"),
            )
        )
        return [
            *batch,
            TableUpdate(self._orders, order_ids, new_totals),
            TableUpdate(self._months, None, report),
            TableUpdate(self.table, deltas, rebuilt_df),
        ]

    def _starting_report(self) -> DataFrame:
        by_month = self.table.read().groupBy(self.table.partition().alias(MONTH))
        touched_flag = F.lit(False).alias("touched")
        return materialize(
            by_month.agg(
                F.count("*").alias("rows_before"), *_total_aggregates(), touched_flag
            )
        )


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows_after"),
        total("payment_value").alias("payment_total"),
    ]


def _aggregate_by_order(wide_df: DataFrame) -> DataFrame:
    return materialize(
        wide_df.groupBy("order_id", "order_purchase_timestamp").agg(
            *_total_aggregates()
        )
    )
