"""A change log that stores each version from an at-least-once feed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import scratch
from ordermill.operators.keys import semi_join_keys
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.feeds import for_each_batch


def log_changes(
    versions: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each version with a new `change_no`, unchanged, to `table_name`.

    Batches are deduplicated against the log itself, so duplicates may arrive arbitrarily late. The
    lookup is limited to the batch's `change_no` range, so Parquet statistics skip most of the log.
    """
    log = warehouse.log(table_name)
    log.create(versions.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(warehouse.spark):
            incoming_df, bounds = scratch.materialize_with_metrics(
                batch_df.distinct(),
                lowest=F.min("change_no"),
                highest=F.max("change_no"),
            )
            in_range = F.col("change_no").between(bounds["lowest"], bounds["highest"])
            existing_df = log.before(batch_id, like=incoming_df).filter(in_range)
            duplicates = semi_join_keys(existing_df, incoming_df.select("change_no"))
            log.write(incoming_df.join(duplicates, "change_no", "left_anti"), batch_id)

    return for_each_batch(
        versions, append_batch, log.state_folder("progress"), trigger_interval
    )
