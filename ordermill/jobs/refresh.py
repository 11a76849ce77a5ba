"""Full refresh: rebuild the three stored tables from the exports.

No state carries over between runs, so each picks up late-arriving, updated and deleted rows, and
a scheduler can safely retry after a failure.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack, closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import scratch
from ordermill.functions.aggregates import total
from ordermill.functions.ids import pack_id
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.operators.versions import latest_versions
from ordermill.plans.tables import TABLES, build_shared_plans
from ordermill.schemas import ORDERS, PAYMENTS, Source
from ordermill.session import run_concurrently
from ordermill.sources.exports import FEED_TABLES, read_changes, read_exports
from ordermill.sources.warehouse import StoredTable, TableStore, Warehouse

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"

Plans = Mapping[str, Callable[[], DataFrame]]


def replace_tables(plans: Plans, destination: TableStore) -> dict[str, int]:
    """Overwrite the tables in the given order and return the row count written to each.

    All tables are staged concurrently first, so a staging failure leaves every existing table
    intact. Readers see a mix of old and new tables only while the staged tables are published.
    """
    with ExitStack() as cleanup:
        staged = {
            name: cleanup.enter_context(closing(destination.draft(name)))
            for name in plans
        }

        def stage_table(name: str) -> int:
            return staged[name].write(plans[name]())

        counts = run_concurrently(
            destination.spark, *[partial(stage_table, name) for name in plans]
        )
        for name, count in zip(plans, counts):
            staged[name].publish()
            logger.info("%s: %d rows written", name, count)
    return dict(zip(plans, counts))


def refresh(
    spark: SparkSession,
    input_folder: str,
    destination: TableStore,
    *,
    changes_folder: str | None = None,
) -> dict[str, int]:
    """Rebuild the tables from `input_folder`. A missing export aborts the run before any write.

    The change feeds in `changes_folder`, if given, are applied to the exports first. Malformed
    lines from CSV exports overwrite `QUARANTINE_TABLE`, which is included in the returned counts.
    """
    if not input_folder:
        raise ValueError("the input folder is missing")
    with scratch.scope(spark):
        exports = read_exports(spark, input_folder, extra_columns=True)
        changes = read_changes(spark, changes_folder) if changes_folder else None
        if changes:
            exports = exports.updated(*changes)
        plans = build_shared_plans(exports)
        if exports.malformed_lines is not None:
            plans[QUARANTINE_TABLE] = lambda: exports.malformed_lines
        version_plans = (
            _plan_applied_versions(destination, changes)
            if isinstance(destination, Warehouse)
            else {}
        )
        row_counts = replace_tables({**version_plans, **plans}, destination)
    return {name: row_counts[name] for name in plans}


def get_applied_versions(warehouse: Warehouse, source: Source) -> StoredTable:
    """Return the latest versions applied by the last refresh, which later jobs can resume from."""
    return warehouse.table(_applied_table_name(source))


def _applied_table_name(source: Source) -> str:
    return f"applied_{FEED_TABLES.get(source.name, source.name)}"


def _plan_applied_versions(
    warehouse: Warehouse, changes: tuple[DataFrame, DataFrame] | None
) -> Plans:
    """Plan this run's applied-version tables. With no changes, existing ones are truncated."""
    sources = (ORDERS, PAYMENTS)
    versions = changes or [
        create_empty_df(warehouse.spark, source.feed_schema) for source in sources
    ]
    return {
        _applied_table_name(source): partial(latest_versions, source_versions, source)
        for source, source_versions in zip(sources, versions)
        if changes or get_applied_versions(warehouse, source).exists()
    }


def describe_tables(store: TableStore) -> DataFrame:
    """Return control totals for the three stored tables: row count, order count and sales."""
    tables = {name: store.read(name) for name in TABLES}
    is_string_id = ("order_id", "string") in tables["raw_orders"].dtypes
    order_id = pack_id("order_id") if is_string_id else F.col("order_id")
    measures = {
        "raw_orders": (F.count_distinct(order_id), total("payment_value")),
        "sales_summary": (total("total_orders"), total("total_sales")),
        "delivery_performance": (total("total_orders"), F.lit(None)),
    }
    return stack(
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            order_count.alias("order_count"),
            sales_total.cast("double").alias("sales_total"),
        )
        for name, (order_count, sales_total) in measures.items()
    )


def describe_regions(store: TableStore) -> DataFrame:
    """Return control totals per region, including null. Tables missing a region contribute 0."""
    metrics = stack(
        [
            store.read("raw_orders").select(
                F.col("customer_state").alias("region"),
                F.lit(1).alias("raw_rows"),
                F.isnotnull("order_purchase_timestamp").cast("int").alias("timed_rows"),
            ),
            store.read("sales_summary").select(
                "region", F.lit(1).alias("customer_count"), "total_sales"
            ),
            store.read("delivery_performance").select(
                "region", "delivered_count", "pending_count", "total_late"
            ),
        ]
    )
    return metrics.groupBy("region").agg(
        *[total(name).alias(name) for name in metrics.columns[1:]]
    )
