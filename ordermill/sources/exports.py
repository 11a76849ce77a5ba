"""Readers for the shop's four exports and their change feeds."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import to_iso_string
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys, KeySample
from ordermill.operators.versions import apply_latest_versions, latest_versions
from ordermill.schemas import LINE_NO, ORDERS, PAYMENTS, SOURCES, Source
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.session import run_concurrently
from ordermill.sources import files
from ordermill.sources.csv_files import MALFORMED, read_csv_files
from ordermill.sources.export_format import ExportFormat

JOIN_KEYS = ("order_id", "customer_id")

# Change feed table name for each source.
FEED_TABLES = {ORDERS.name: "order_updates", PAYMENTS.name: "payment_updates"}


@dataclass(frozen=True)
class Exports:
    """The four raw exports. All columns except `line_no` are nullable, and keys may be duplicated.

    For CSV input, `malformed_lines` holds the lines that failed to parse.
    `customer_orders` is the materialized join of orders and customers, if several tables reuse it.
    """

    orders: DataFrame
    customers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    malformed_lines: DataFrame | None = None
    customer_orders: DataFrame | None = None
    _samples: dict[tuple[str, ...], KeySample] = field(
        default_factory=dict, init=False, repr=False
    )

    def __getitem__(self, source: Source) -> DataFrame:
        return getattr(self, source.name)

    def hot(self, source: Source, key: str, nulls: bool = True) -> HotKeys:
        """Return a column's hot keys. All join keys of an export are sampled in a single pass."""
        keys = (
            [name for name in JOIN_KEYS if name in source.columns]
            if key in JOIN_KEYS
            else [key]
        )
        sample = self._samples.setdefault(
            (source.name, *keys), KeySample(self[source], keys)
        )
        return HotKeys(self[source], key, sample, nulls)

    def hot_ids(self, source: Source) -> HotKeys:
        """Return the hot keys of the export's ID column, excluding nulls."""
        return self.hot(source, source.key[0], nulls=False)

    def updated(
        self, order_versions: DataFrame, payment_versions: DataFrame
    ) -> Exports:
        """Return the exports with the latest order and payment changes applied."""

        def apply_changes(source: Source, versions: DataFrame) -> DataFrame:
            latest = materialize(latest_versions(versions, source))
            return apply_latest_versions(self[source], latest, source)

        orders, payments = run_concurrently(
            self.orders.sparkSession,
            lambda: apply_changes(ORDERS, order_versions),
            lambda: apply_changes(PAYMENTS, payment_versions),
        )
        return replace(
            self, orders=orders, order_payments=payments, customer_orders=None
        )


def read_exports(
    spark: SparkSession, folder: str, *, extra_columns: bool = False
) -> Exports:
    """Read the exports in `folder` from Parquet (e.g. `src_orders.parquet`), falling back to CSV.

    Raises if an export is missing. Set `extra_columns` to keep columns outside the declared schema.
    CSV is parsed once, eagerly, using the session's `ExportFormat`. If that format maps files
    explicitly, any Parquet tables in the folder are ignored.
    """
    paths = [files.join(folder, f"{source.table}.parquet") for source in SOURCES]
    missing = [path for path in paths if not files.exists(spark, path)]
    if missing == paths or ExportFormat.of(spark).file_sources:
        tasks = [
            partial(_parse_csv, spark, folder, source, extra_columns)
            for source in SOURCES
        ]
        dfs, malformed_dfs = zip(*run_concurrently(spark, *tasks))
        return Exports(*map(with_iso_times, dfs, SOURCES), stack(malformed_dfs))
    if missing:
        raise FileNotFoundError(f"no export at {', '.join(missing)}")
    readers = [
        spark.read if extra_columns else spark.read.schema(s.schema) for s in SOURCES
    ]
    dfs = [reader.parquet(path) for reader, path in zip(readers, paths)]
    return Exports(*map(with_iso_times, dfs, SOURCES))


def with_iso_times(rows: DataFrame, source: Source) -> DataFrame:
    """Convert timestamps matching the session's `ExportFormat.time_format` to ISO strings."""
    pattern = ExportFormat.of(rows.sparkSession).time_format
    if pattern is None:
        return rows
    return rows.withColumns(
        {name: to_iso_string(F.col(name), pattern) for name in source.times}
    )


def read_versions(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read all versions from the order or payment change feed."""
    path = files.join(folder, f"{FEED_TABLES[source.name]}.parquet")
    return with_iso_times(spark.read.schema(source.feed_schema).parquet(path), source)


def read_changes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the order and payment change feeds in `folder`."""
    return read_versions(spark, folder, ORDERS), read_versions(spark, folder, PAYMENTS)


def _parse_csv(
    spark: SparkSession, folder: str, source: Source, extra_columns: bool
) -> tuple[DataFrame, DataFrame]:
    """Parse a source's CSV files into valid rows and malformed lines."""
    csv_files = read_csv_files(spark, folder, source)
    extra_names = csv_files.extra_names(source) if extra_columns else ()
    records, metrics = materialize_with_metrics(
        csv_files.records(source, extra_names), malformed=F.count(MALFORMED)
    )
    is_malformed = F.isnotnull(MALFORMED) if metrics["malformed"] else F.lit(False)
    malformed_lines = records.filter(is_malformed).select(
        F.lit(source.name).alias("source_name"), "file_name", LINE_NO, f"{MALFORMED}.*"
    )
    return records.filter(~is_malformed).drop("file_name", MALFORMED), malformed_lines
