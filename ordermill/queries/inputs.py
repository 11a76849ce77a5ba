"""Helpers for declaring queries and resolving their inputs and output locations."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from ordermill import scratch
from ordermill.operators.shapes import cast_money_to_double
from ordermill.plans.ledger import order_ledger
from ordermill.plans.tables import TABLES
from ordermill.sources.database import Database, is_jdbc_url
from ordermill.sources.exports import read_exports
from ordermill.sources.warehouse import Warehouse

Arguments = ParamSpec("Arguments")


def query(function: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Mark a function as a query exposed by the CLI, and cast its monetary columns to double."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        return cast_money_to_double(function(*args, **kwargs))

    wrapper.is_query = True
    return wrapper


def output_warehouse(spark: SparkSession, output: str | None = None) -> Warehouse:
    """Return the warehouse at `output`, or a temporary one in the cluster's shared folder."""
    return Warehouse(spark, output or scratch.create_scratch_folder(spark))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a refreshed table from `folder`, or compute it from the exports there if missing.

    If `folder` is a JDBC URL, read the table from that database.
    """
    if is_jdbc_url(folder):
        return Database(spark, folder).read(name)
    warehouse_table = Warehouse(spark, folder).table(name)
    return (
        warehouse_table.read()
        if warehouse_table.exists()
        else TABLES[name](read_exports(spark, folder))
    )


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like `table`, but a table that has to be computed is written first and read back."""
    if is_jdbc_url(folder) or Warehouse(spark, folder).table(name).exists():
        return table(spark, folder, name)
    return (
        output_warehouse(spark)
        .table(name)
        .store(TABLES[name](read_exports(spark, folder)))
    )


def load_ledger(
    spark: SparkSession,
    folder: str,
    *,
    customer: bool = True,
    items: bool = False,
    payments: bool = False,
) -> DataFrame:
    """Read the order ledger from `folder`, or build the requested parts from the exports."""
    ledger_table = Warehouse(spark, folder).table("order_ledger")
    if ledger_table.exists():
        return ledger_table.read()
    exports = read_exports(spark, folder)
    return order_ledger(exports, customer=customer, items=items, payments=payments)
