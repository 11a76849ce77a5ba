"""Command-line interface. Every command exits with 0 on success and 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.jobs.refresh import refresh
from ordermill.plans.tables import TABLES
from ordermill.queries.catalog import QUERIES
from ordermill.schemas import ORDERS, PAYMENTS, SOURCES
from ordermill.session import build_session
from ordermill.sources.database import CONNECTIONS, Database
from ordermill.sources.export_format import ExportFormat
from ordermill.sources.exports import read_exports, with_iso_times
from ordermill.sources.json_records import to_json_records
from ordermill.sources.warehouse import TableStore, Warehouse
from ordermill.streaming.activity import count_order_activity
from ordermill.streaming.alerts import OverdueAlerts
from ordermill.streaming.change_log import log_changes
from ordermill.streaming.csv_ingest import ingest_csv
from ordermill.streaming.feeds import await_all, keep_current, read_feed
from ordermill.streaming.live_warehouse import LiveWarehouse
from ordermill.streaming.monthly_sales import LiveMonthlySales
from ordermill.streaming.payment_match import OrderPaymentMatch
from ordermill.streaming.sessions import PurchaseSessions
from ordermill.streaming.tables import (
    LiveDeliveryPerformance,
    LiveRawOrders,
    LiveSalesSummary,
)

logger = logging.getLogger("ordermill")

# Maps each feed's directory option to its source and file schema.
_FEEDS = {
    "order_changes": (ORDERS, ORDERS.feed_schema),
    "payment_changes": (PAYMENTS, PAYMENTS.feed_schema),
    "order_rows": (ORDERS, ORDERS.schema),
    "payment_rows": (PAYMENTS, PAYMENTS.schema),
}

# Streaming tables bootstrapped from the exports, with their job classes and input feeds.
_EXPORT_BASED_JOBS = {
    "raw_orders": (LiveRawOrders, "order_changes", "payment_changes"),
    "sales_summary": (LiveSalesSummary, "payment_changes"),
    "delivery_performance": (LiveDeliveryPerformance, "order_changes"),
    "monthly_sales": (LiveMonthlySales, "payment_rows"),
    "purchase_sessions": (PurchaseSessions, "order_rows"),
    "overdue_alerts": (OverdueAlerts, "order_changes"),
}
_FEED_ONLY_JOBS = (
    "order_payment_match",
    "order_activity",
    "payment_changes",
    "csv_ingest",
)


class UsageError(ValueError):
    """Raised when a command-line option is missing or invalid."""


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise UsageError(message)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options = _build_parser().parse_args(argv)
        options.run(options)
    except UsageError as exc:
        logger.error("%s (see --help)", exc)
        return 1
    except Exception:
        logger.exception("the command failed")
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="ordermill", description="Order, sales and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *settings: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for setting in settings:
            env_var = f"ORDERMILL_{setting.upper()}"
            sub.add_argument(
                f"--{setting}", default=os.getenv(env_var), help=f"or ${env_var}"
            )
        return sub

    refresh_parser = add_command("refresh", _refresh, "input", "output", "database")
    refresh_parser.add_argument(
        "--changes", help="folder of change feeds to apply to the exports"
    )

    add_command("list", _list)
    query_parser = add_command("query", _query, "input", "database")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    sql_parser = add_command("sql", _sql, "output", "database")
    sql_parser.add_argument("statement")
    for sub in (query_parser, sql_parser):
        sub.add_argument("--rows", type=int, default=100, help="rows to print as JSON")
        sub.add_argument(
            "--save", help="new folder for the whole result, instead of printing"
        )
        sub.add_argument("--format", choices=("parquet", "json"), default="parquet")

    stream_parser = add_command("stream", _stream, "input", "output")
    stream_parser.add_argument(
        "table", choices=["warehouse", *_EXPORT_BASED_JOBS, *_FEED_ONLY_JOBS]
    )
    for feed in _FEEDS:
        stream_parser.add_argument(
            f"--{feed.replace('_', '-')}", help="folder of Parquet files"
        )
    stream_parser.add_argument(
        "--every", help="keep watching, e.g. '5 minutes'; else catch up and end"
    )

    for sub in (refresh_parser, sql_parser):
        sub.add_argument(
            "--connections", type=int, default=CONNECTIONS, help="to the database"
        )
    for sub in (refresh_parser, query_parser, stream_parser):
        sub.add_argument(
            "--multiline", action="store_true", help="values may hold line breaks"
        )
        sub.add_argument(
            "--time-format", help="also accept times like 'dd/MM/yyyy HH:mm'"
        )
        sub.add_argument(
            "--file",
            action="append",
            default=[],
            metavar="SOURCE=NAME",
            help="a source's CSV file",
        )
    return parser


@contextmanager
def _export_session(options: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield the Spark session with its export format overridden by the CLI options."""
    file_sources = {}
    for source, _, name in (setting.partition("=") for setting in options.file):
        if not name or source not in (src.name for src in SOURCES):
            raise UsageError(
                f"--file needs one of {[src.name for src in SOURCES]} and a name"
            )
        file_sources[name] = source
    overrides = vars(ExportFormat(options.multiline, options.time_format, file_sources))
    spark = build_session()
    export_format = replace(
        ExportFormat.of(spark),
        **{key: overrides[key] for key in overrides if overrides[key]},
    )
    with export_format.in_force(spark):
        yield spark


def _one_of(options: argparse.Namespace, first: str, second: str) -> str:
    if bool(getattr(options, first)) == bool(getattr(options, second)):
        raise UsageError(f"give either --{first} or --{second}")
    return getattr(options, first) or getattr(options, second)


def _open_store(options: argparse.Namespace) -> TableStore:
    location = _one_of(options, "output", "database")
    if options.database:
        return Database(build_session(), location, connections=options.connections)
    return Warehouse(build_session(), location)


def _require_option(options: argparse.Namespace, name: str) -> str:
    if not getattr(options, name):
        raise UsageError(f"--{name.replace('_', '-')} is missing")
    return getattr(options, name)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild the three tables from the exports, into a folder or a JDBC database."""
    input_folder = _require_option(options, "input")
    destination = _open_store(options)
    with _export_session(options) as spark:
        refresh(spark, input_folder, destination, changes_folder=options.changes)


def _list(_: argparse.Namespace) -> None:
    """List the queries with their parameters and purposes."""
    for name, query_fn in QUERIES.items():
        parameters = " ".join(
            f"{key}={value}" for key, value in _get_query_defaults(name).items()
        )
        print(f"{name} {parameters}".rstrip(), inspect.getdoc(query_fn), sep="\n    ")


def _get_query_defaults(query_name: str) -> dict[str, Any]:
    parameters = list(inspect.signature(QUERIES[query_name]).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _query(options: argparse.Namespace) -> None:
    """Run a query on a folder of exports, or on the stored tables in a folder or database."""
    defaults = _get_query_defaults(options.name)
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise UsageError(f"{options.name} has no parameter {name}")
        param_type = str if defaults[name] is None else type(defaults[name])
        parameters[name] = (
            param_type.fromisoformat(text)
            if issubclass(param_type, date)
            else param_type(text)
        )
    if "url" in defaults:
        parameters["url"] = parameters.get("url") or _require_option(
            options, "database"
        )
    location = options.input or options.database or _require_option(options, "input")
    with _export_session(options) as spark:
        _write_result(QUERIES[options.name](spark, location, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    """Run SQL on the three stored tables, in a folder or a JDBC database."""
    store = _open_store(options)
    store.register_views(TABLES)
    _write_result(store.spark.sql(options.statement), options)


def _write_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save and options.format == "parquet":
        result_df.write.parquet(options.save)
    elif options.save:
        to_json_records(result_df).write.text(options.save)
    else:
        records = to_json_records(result_df).take(options.rows + 1)
        for row in records[: options.rows]:
            print(row.record)
        if len(records) > options.rows:
            logger.info(
                "there are more than %d rows; --save stores them all", options.rows
            )


def _stream(options: argparse.Namespace) -> None:
    """Keep a stored table current from the files that land in its feeds."""
    root = _require_option(options, "output")
    with _export_session(options) as spark:
        await_all(_start_streams(spark, Warehouse(spark, root), options))


def _start_streams(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> list[StreamingQuery]:
    def load_feed(name: str) -> DataFrame:
        source, schema = _FEEDS[name]
        return with_iso_times(
            read_feed(spark, _require_option(options, name), schema), source
        )

    table = options.table
    trigger_interval = options.every
    if table == "warehouse":
        folders = [
            _require_option(options, name)
            for name in ("order_changes", "payment_changes")
        ]
        live_warehouse = LiveWarehouse(
            spark, _require_option(options, "input"), warehouse.root
        )
        return live_warehouse.follow(*folders, trigger_interval)
    if table == "csv_ingest":
        return ingest_csv(
            _require_option(options, "input"), warehouse, trigger_interval
        )
    if table == "payment_changes":
        return [
            log_changes(
                load_feed("payment_changes"), warehouse, table, trigger_interval
            )
        ]
    if table == "order_activity":
        return [
            count_order_activity(
                load_feed("order_changes"), warehouse, trigger_interval
            )
        ]
    if table == "order_payment_match":
        job = OrderPaymentMatch(warehouse)
        feed_names = ["order_changes", "payment_changes"]
    else:
        job_cls, *feed_names = _EXPORT_BASED_JOBS[table]
        job = job_cls(
            warehouse,
            read_exports(spark, _require_option(options, "input"), extra_columns=True),
        )
    return [keep_current(job, *map(load_feed, feed_names), every=trigger_interval)]
