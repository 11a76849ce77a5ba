"""Upsert a change feed into a stored copy of its export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import parse_time_columns
from ordermill.jobs.incremental import merged
from ordermill.jobs.kept_table import TableUpdate, IncrementalTable
from ordermill.operators.keys import materialize_distinct_keys
from ordermill.operators.shapes import create_empty_df
from ordermill.operators.versions import is_deletion
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import TIME, Source
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse


class MergedExport(IncrementalTable):
    """Current state of orders or payments: one row per key, with parsed times and `changed_at`.

    `changed_at` is null for rows unchanged since the export. Tombstones are stored separately from
    the table, so an older version cannot restore a deleted row.
    """

    def __init__(self, warehouse: Warehouse, exports: Exports, source: Source):
        super().__init__(warehouse, f"current_{source.name}", ["order_id"])
        self.exports = exports
        self.source = source
        self._versions = self.helper(
            "versions",
            ["order_id"],
            lambda: create_empty_df(self.spark, source.feed_schema),
        )

    def starting_rows(self) -> DataFrame:
        df = deduplicate_export(self.exports, self.source)
        return df.select(
            *self.source.columns, F.lit(None).cast(TIME).alias("changed_at")
        )

    def revise(self, versions: DataFrame) -> list[TableUpdate]:
        latest = merged(
            self._versions,
            versions,
            materialize_distinct_keys("order_id", versions),
            self.source,
        )
        upserts = latest.rows.filter(~is_deletion()).withColumns(
            parse_time_columns(self.source.times)
        )
        return [
            latest,
            TableUpdate(self.table, latest.rows.select(*self.source.key), upserts),
        ]
