"""Quarantine invalid orders and malformed CSV lines for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.jobs.refresh import QUARANTINE_TABLE
from ordermill.plans.audits import csv_file_audit, with_rule_violations
from ordermill.schemas import LINE_NO
from ordermill.scratch import materialize
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import CsvFiles
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse


def quarantine_orders(exports: Exports, warehouse: Warehouse) -> DataFrame:
    """Split the order rows into `accepted_orders` and `quarantined_orders`, overwriting both.

    Returns one row per quarantined row and violated rule.
    """
    checked_df = materialize(with_rule_violations(exports))
    is_valid = F.size("rules") == 0
    quarantined_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("quarantined_orders").store(
            checked_df.filter(~is_valid)
        ),
        lambda: warehouse.table("accepted_orders").store(
            checked_df.filter(is_valid).drop("rules")
        ),
    )
    return quarantined_df.select(LINE_NO, F.explode("rules").alias("rule"), "order_id")


def quarantine_lines(csv_files: CsvFiles, warehouse: Warehouse) -> DataFrame:
    """Overwrite `quarantined_lines` with the malformed CSV lines and return the file audit."""
    warehouse.replace(QUARANTINE_TABLE, csv_files.malformed_lines())
    return csv_file_audit(csv_files)
