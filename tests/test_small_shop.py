"""Tests of the ten-order shop's tables, dashboard and endpoints against hand-computed results."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.refresh import describe_tables, refresh
from ordermill.plans.tables import TABLES
from ordermill.queries import dashboard, endpoints, sales, tables
from ordermill.sources.warehouse import Warehouse
from tests.compare import collect_result, collect_sorted_rows
from tests.small_shop import FILES, ROW_COUNTS, write_files


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), FILES)


@pytest.fixture(scope="module")
def stored(spark, exports, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("stored")))
    assert refresh(spark, exports, warehouse) == ROW_COUNTS
    return warehouse


def collect_first_column(df):
    return [row[0] for row in df.collect()]


def test_raw_orders_deduplication_keeps_first_row(stored):
    totals_df = stored.read("raw_orders").agg(
        *map(F.sum, ["price", "freight_value", "payment_value"])
    )
    assert collect_sorted_rows(totals_df) == [(575, 55, 805)]


def test_sales_summary(stored):
    assert collect_sorted_rows(stored.read("sales_summary")) == [
        ("u1", "c01", "SP", 3, 250, datetime(2018, 1, 31, 23), 250 / 3),
        ("u2", "c04", "SP", 1, 250, datetime(2018, 2, 15, 12), 250),
        ("u3", "c05", "SP", 1, 40, None, 40),
        ("u4", "c06", "RJ", 1, 15, datetime(2018, 4, 1), 15),
        ("u5", "c07", "AM", 1, 0, datetime(2018, 4, 2), 0),
        ("u6", "c08", None, 1, 0, datetime(2018, 4, 3), 0),
        ("u7", "c09", "SP", 1, 60, datetime(2018, 4, 4), 60),
    ]


def test_delivery_performance(stored):
    assert collect_sorted_rows(stored.read("delivery_performance")) == [
        ("AM", 1, 0, 1, None, 0, 0, 100),
        ("RJ", 2, 1, 1, 10, 0, 0, 50),
        ("SP", 4, 3, 0, 0, 1, 1 / 3 * 100, 0),
    ]


def test_control_totals(stored):
    assert collect_sorted_rows(describe_tables(stored)) == [
        ("delivery_performance", 3, 7, None),
        ("raw_orders", 13, 10, 805),
        ("sales_summary", 7, 9, 615),
    ]


def test_dashboard_queries_return_rows_in_display_order(spark, stored):
    assert collect_result(dashboard.monthly_sales(spark, stored.root)).rows == [
        (date(2018, 1, 1), 400),
        (date(2018, 2, 1), 250),
        (date(2018, 4, 1), 115),
    ]
    assert collect_result(dashboard.revenue_by_region(spark, stored.root)).rows == [
        ("SP", 600),
        ("RJ", 15),
        ("AM", 0),
    ]
    top_customer_ids = collect_first_column(dashboard.top_customers(spark, stored.root))
    assert top_customer_ids == ["u1", "u2", "u7", "u3", "u4", "u5", "u6"]
    assert collect_first_column(dashboard.delivery_report(spark, stored.root)) == [
        "SP",
        "RJ",
        "AM",
    ]


def test_order_grain_monthly_sales_differ_from_dashboard_in_both_directions(
    spark, exports
):
    monthly_rows = collect_sorted_rows(sales.monthly_sales_order_grain(spark, exports))
    assert [row[1:] for row in monthly_rows] == [
        (250, 400, 150),
        (250, 250, 0),
        (145, 115, -30),
    ]


def test_pagination_returns_each_customer_once(spark, stored):
    pages = [
        collect_first_column(endpoints.sales_page(spark, stored.root, n, 3))
        for n in range(1, 5)
    ]
    assert pages == [["u1", "u2", "u7"], ["u3", "u4", "u5"], ["u6"], []]


@pytest.mark.parametrize("page, page_size", [(0, 10), (1, 0), (1, 101)])
def test_invalid_pagination_arguments_are_rejected(spark, stored, page, page_size):
    with pytest.raises(ValueError, match="page"):
        endpoints.sales_page(spark, stored.root, page, page_size)


def test_json_records_preserve_field_order_and_nulls(spark, stored):
    records = dict(
        collect_sorted_rows(endpoints.export_json_records(spark, stored.root))
    )
    assert len(records) == 7
    assert list(json.loads(records["u6"]).items()) == [
        ("customer_unique_id", "u6"),
        ("customer_id", "c08"),
        ("region", None),
        ("total_orders", 1),
        ("total_sales", 0),
        ("avg_order_value", 0),
        ("last_order_date", "2018-04-03T00:00:00"),
    ]


def test_stored_tables_are_queryable_as_sql_views(spark, stored):
    stored.register_views(TABLES)
    assert collect_sorted_rows(
        spark.sql("SELECT sum(total_sales) FROM sales_summary")
    ) == [(615,)]


def test_sales_rollup_runs_on_stored_ledger(spark, exports, tmp_path):
    tables.order_ledger(spark, exports, output=str(tmp_path))
    grand_total_df = sales.sales_rollup(spark, str(tmp_path)).filter("grain = 'all'")
    assert collect_sorted_rows(grand_total_df) == [
        ("all", None, None, 10, 7, 655, 65.5)
    ]
