"""Ingest CSV exports into typed tables as files arrive, processing each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill import scratch
from ordermill.functions.aggregates import total
from ordermill.functions.times import parse_time_columns
from ordermill.operators.shapes import create_empty_df, stack
from ordermill.schemas import ITEMS, LINE_NO, PAYMENTS, SOURCES, Source
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import CsvFiles, label_text_lines
from ordermill.sources.export_format import ExportFormat
from ordermill.sources.exports import with_iso_times
from ordermill.sources.warehouse import BatchLog, Warehouse
from ordermill.streaming.feeds import BATCH_BYTES, for_each_batch

# Column summed as each source's control total in the ingest report.
_AMOUNT_COLUMNS = {ITEMS.name: "price", PAYMENTS.name: "payment_value"}
_REPORT_SCHEMA = (
    "source_name string, loaded_rows bigint, rejected_lines bigint, distinct_ids bigint, "
    "amount_total decimal(28,2)"
)


def _tables(warehouse: Warehouse, source: Source) -> tuple[BatchLog, BatchLog]:
    return warehouse.log(source.name), warehouse.log(f"rejected_{source.name}")


def ingest_source(
    folder: str,
    source: Source,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that ingests one source's files from `folder`. Files must appear atomically.

    Valid rows go to the table named after the source, and malformed lines to `rejected_<name>`.
    """
    spark = warehouse.spark
    export_format = ExportFormat.of(warehouse.spark)
    loaded_table, rejected_table = _tables(warehouse, source)
    text_stream = spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES).text(
        export_format.watched_pattern(folder, source)
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Validation only: raises if a file name also matches another source.
        export_format.files_of(spark, folder, source)
        with scratch.scope(spark):
            csv_files = CsvFiles.from_text(batch_df)
            csv_files = (
                csv_files.with_whole_records() if export_format.multiline else csv_files
            )
            rows = with_iso_times(csv_files.rows(source), source)
            rows = rows.withColumns(parse_time_columns(source.times)).drop(LINE_NO)
            run_concurrently(
                spark,
                lambda: loaded_table.write(rows, batch_id),
                lambda: rejected_table.write(
                    csv_files.malformed_lines().drop(LINE_NO), batch_id
                ),
            )

    lines = label_text_lines(text_stream, source.name)
    return for_each_batch(
        lines, load_batch, loaded_table.state_folder("progress"), trigger_interval
    )


def ingest_csv(
    folder: str, warehouse: Warehouse, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Start one query per source, so a large load for one source does not block the others."""
    return [
        ingest_source(folder, source, warehouse, trigger_interval) for source in SOURCES
    ]


def ingest_report(warehouse: Warehouse) -> DataFrame:
    """Summarize loaded rows, rejected lines, distinct IDs and total amount per ingested source."""
    reports = [create_empty_df(warehouse.spark, _REPORT_SCHEMA)]
    for source in SOURCES:
        loaded_table, rejected_table = _tables(warehouse, source)
        if loaded_table.exists() and rejected_table.exists():
            amount = (
                total(_AMOUNT_COLUMNS[source.name])
                if source.name in _AMOUNT_COLUMNS
                else F.lit(None)
            )
            report = stack(
                [loaded_table.read(), rejected_table.read().select("reason")]
            ).agg(
                F.lit(source.name).alias("source_name"),
                F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
                F.count("reason").alias("rejected_lines"),
                F.count_distinct(source.key[0]).alias("distinct_ids"),
                amount.alias("amount_total"),
            )
            reports.append(report)
    return stack(reports)
