"""Count order changes per event-time hour and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import hour_start
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.shapes import create_empty_df
from ordermill.operators.versions import is_deletion, filter_keyed_rows
from ordermill.schemas import ORDERS
from ordermill.scratch import materialize
from ordermill.session import unless_set
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.feeds import for_each_batch

TABLE = "order_activity"

_ACTIVITY_SCHEMA = (
    "hour_start timestamp_ntz, activity string, change_count bigint, order_count bigint"
)
_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _HourlyCounts(IncrementalTable):
    """Idempotently adds each batch of deduplicated versions and orders to the hourly counts."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, TABLE, ["hour_start"])

    def starting_rows(self) -> DataFrame:
        return create_empty_df(self.spark, _ACTIVITY_SCHEMA)

    def revise(self, batch_df: DataFrame, batch_id: int) -> list[TableUpdate]:
        # Evaluate replayed batches too: the state store is only updated as a batch is consumed.
        deltas = materialize(
            batch_df.groupBy("hour_start", "activity").agg(
                F.count("change_no").alias("change_count"),
                F.count("order_id").alias("order_count"),
            )
        )
        if batch_id <= self.marks.get("batch", -1):
            return []
        self.marks["batch"] = batch_id
        affected_hours = deltas.select("hour_start")
        sum_exprs = [
            F.sum(name).alias(name) for name in ("change_count", "order_count")
        ]
        grouped = (
            self.table.lookup(affected_hours)
            .union(deltas)
            .groupBy("hour_start", "activity")
        )
        return [TableUpdate(self.table, affected_hours, grouped.agg(*sum_exprs))]


def count_order_activity(
    order_versions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query counting distinct versions and orders per hour and status in `order_activity`.

    Deduplication uses Spark's state store (RocksDB unless the session configures another provider),
    so each batch processes only its own rows and hours. Late versions update their event-time hour.
    """
    is_change_row = F.col("counts_change")
    deduplicated_df = (
        filter_keyed_rows(order_versions, ORDERS)
        .withColumn("counts_change", F.explode(F.lit([True, False])))
        .select(
            hour_start(F.col("changed_at")).alias("hour_start"),
            F.when(is_deletion(), "deleted")
            .otherwise(F.col("order_status"))
            .alias("activity"),
            F.when(is_change_row, F.col("change_no")).alias("change_no"),
            F.when(~is_change_row, F.col("order_id")).alias("order_id"),
        )
        .dropDuplicates()
    )
    job = _HourlyCounts(warehouse)
    job.start()
    with unless_set(warehouse.spark, _STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER):
        return for_each_batch(
            deduplicated_df,
            job.apply,
            job.stored.state_folder("progress"),
            trigger_interval,
        )
