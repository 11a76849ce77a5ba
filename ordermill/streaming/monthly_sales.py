"""Aggregate monthly sales from a payment stream, counting each payment once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.times import month_start
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.keys import materialize_distinct_keys
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.operators.versions import filter_keyed_rows
from ordermill.plans.ledger import deduplicate_orders
from ordermill.schemas import LINE_NO, PAYMENTS
from ordermill.scratch import materialize
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

_MONTHLY_SALES_SCHEMA = "time date, payment_count bigint, total_sales decimal(38,2)"


class LiveMonthlySales(IncrementalTable):
    """Maintains `monthly_sales`: payment count and total sales by order purchase month.

    Payments are deduplicated by keeping the row with the lowest `line_no`. If that row arrives
    late, it replaces the previously counted row.
    """

    def __init__(self, warehouse: Warehouse, exports: Exports):
        super().__init__(warehouse, "monthly_sales")
        purchase_month = month_start(F.col("purchased_at")).alias("time")
        order_months = (
            deduplicate_orders(exports).select("order_id", purchase_month).dropna()
        )
        empty_payments = _select_keyed_payments(
            create_empty_df(self.spark, PAYMENTS.schema)
        )
        self._months = self.helper(
            "order_months", ["order_id"], lambda: materialize(order_months)
        )
        self._payments = self.helper("payments", ["order_id"], lambda: empty_payments)

    def starting_rows(self) -> DataFrame:
        return create_empty_df(self.spark, _MONTHLY_SALES_SCHEMA)

    def revise(self, payments: DataFrame) -> list[TableUpdate]:
        order_ids = materialize_distinct_keys("order_id", payments)
        existing_df = materialize(self._payments.lookup(order_ids))
        merged_df = materialize(
            deduplicate_by_key(
                stack([existing_df, _select_keyed_payments(payments)]), PAYMENTS.key
            )
        )
        deltas = (
            stack(
                [
                    existing_df.withColumn("sign", F.lit(-1)),
                    merged_df.withColumn("sign", F.lit(1)),
                ]
            )
            .groupBy("order_id")
            .agg(
                F.sum("sign").alias("payment_count"),
                total(F.col("payment_value") * F.col("sign")).alias("total_sales"),
            )
        )
        monthly_totals = (
            stack(
                [
                    self.table.read(),
                    self._months.lookup(order_ids).join(deltas, "order_id"),
                ]
            )
            .groupBy("time")
            .agg(
                *[F.sum(name).alias(name) for name in ("payment_count", "total_sales")]
            )
        )
        return [
            TableUpdate(self._payments, order_ids, merged_df),
            TableUpdate(self.table, None, monthly_totals),
        ]


def _select_keyed_payments(payments: DataFrame) -> DataFrame:
    return filter_keyed_rows(payments, PAYMENTS).select(
        *PAYMENTS.key, LINE_NO, "payment_value"
    )
