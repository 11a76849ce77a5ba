"""Tests for batch job idempotency, incremental runs and crash recovery."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.backfill import MonthlyRawOrders
from ordermill.jobs.quarantine import quarantine_orders
from ordermill.jobs.refresh import QUARANTINE_TABLE, refresh
from ordermill.jobs.upsert import MergedExport
from ordermill.operators.shapes import cast_money_to_double, stack
from ordermill.queries import sql
from ordermill.schemas import PAYMENTS
from ordermill.sources import partitioned
from ordermill.sources.export_format import ExportFormat
from ordermill.sources.exports import read_changes, read_exports, read_versions
from ordermill.sources.warehouse import StagedWrite, overwrite_with_empty
from tests.compare import (
    assert_results_equal,
    collect_result,
    collect_sorted_rows,
    query_duckdb,
)
from tests.failures import SimulatedCrash, stopping
from tests.shops import write_shop
from tests.small_shop import FILES, ROW_COUNTS, write_files


def test_missing_export_aborts_refresh_before_any_write(spark, warehouse, tmp_path):
    incomplete_files = {
        name: text for name, text in FILES.items() if "payments" not in name
    }
    with pytest.raises(FileNotFoundError, match="order_payments"):
        refresh(spark, write_files(tmp_path / "in", incomplete_files), warehouse)
    assert not Path(warehouse.root).exists()


def test_refresh_after_crash_overwrites_data_and_schema(spark, warehouse, tmp_path):
    folder = write_files(tmp_path / "in", FILES)
    warehouse.replace("delivery_performance", spark.range(9))
    original_publish = StagedWrite.publish

    def crash_on_second_table(staged_write):
        if staged_write.target.endswith("sales_summary"):
            raise SimulatedCrash
        original_publish(staged_write)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StagedWrite, "publish", crash_on_second_table)
        refresh(spark, folder, warehouse)
    assert warehouse.read("raw_orders").count() == 13
    assert warehouse.read("delivery_performance").count() == 9

    corrections = {
        "0_orders.csv": "note,order_id,customer_id,sales.channel\ngift,o10,c10,app\n",
        "0_customers.csv": "customer_id,Note,customer_unique_id,customer_state\nc10,vip,u1,SP\n",
    }
    row_counts = refresh(spark, write_files(tmp_path / "in", corrections), warehouse)
    # The summaries count both rows for c10, so its older row adds customer u8 and region MG.
    assert row_counts == ROW_COUNTS | {"sales_summary": 8, "delivery_performance": 4}
    row = warehouse.read("raw_orders").filter("order_id = 'o10'").first()
    assert (row.orders_note, row.customers_Note, row["sales.channel"]) == (
        "gift",
        "vip",
        "app",
    )
    assert collect_sorted_rows(warehouse.read("sales_summary"))[0][:5] == (
        "u1",
        "c10",
        "SP",
        4,
        320,
    )
    assert {path.name for path in Path(warehouse.root).iterdir()} == set(ROW_COUNTS)


def test_refresh_parses_custom_time_format_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    # The last line is intentionally malformed.
    orders_csv = 'order_id,order_purchase_timestamp\no03,05/01/2018 10:00\n"o04\n'
    folder = write_files(
        tmp_path / "in", FILES | {"shop_orders_export.csv": orders_csv}
    )
    with ExportFormat(time_format="dd/MM/yyyy HH:mm").in_force(warehouse.spark):
        assert refresh(warehouse.spark, folder, warehouse)[QUARANTINE_TABLE] == 1
    timestamps_df = warehouse.read("raw_orders").select("order_purchase_timestamp")
    assert collect_sorted_rows(timestamps_df) == [(datetime(2018, 1, 5, 10),)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLE)) == [
        ("orders", "shop_orders_export.csv", 3, '"o04', "unclosed_quote")
    ]


def test_every_order_row_is_either_accepted_or_quarantined(spark, warehouse, odd_shop):
    exports = read_exports(spark, odd_shop)
    warehouse.replace("accepted_orders", spark.range(1))
    quarantine_orders(exports, warehouse)
    quarantined_df = warehouse.read("quarantined_orders")
    assert quarantined_df.filter(F.size("rules") == 0).isEmpty()
    combined_df = warehouse.read("accepted_orders").union(quarantined_df.drop("rules"))
    assert_results_equal(collect_result(combined_df), collect_result(exports.orders))


def test_upsert_handles_reordering_replays_and_crashes(
    spark, warehouse, odd_shop, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_BUCKET_BYTES", 1000)
    monkeypatch.setattr(partitioned, "SMALL_BUCKETS", 4)
    merged = MergedExport(warehouse, read_exports(spark, odd_shop), PAYMENTS)
    versions_df = read_versions(spark, odd_shop, PAYMENTS)
    is_newer = F.dayofmonth("changed_at") >= 11
    merged.apply(versions_df.filter(is_newer))
    with stopping(merged.table, "publish"), pytest.raises(SimulatedCrash):
        merged.apply(versions_df.filter(~is_newer))
    merged.apply(versions_df.filter(~is_newer))
    merged.apply(versions_df.filter(~is_newer))
    expected = query_duckdb(odd_shop, sql.statement("payments_upsert"))
    assert_results_equal(
        collect_result(cast_money_to_double(merged.current())), expected
    )


@pytest.fixture
def moving_order(tmp_path):
    """Write three customers with one order each and an update to o1's customer and month."""

    def make_order(order_no, customer_no, month):
        purchase_fields = {"order_purchase_timestamp": f"2024-{month:02d}-15"}
        return {
            "order_id": f"o{order_no}",
            "customer_id": f"c{customer_no}",
            **purchase_fields,
        }

    return write_shop(
        tmp_path / "shop",
        src_orders=[make_order(n, n, n) for n in (1, 2, 3)],
        src_customers=[
            {"customer_id": f"c{n}", "customer_unique_id": f"u{n}"} for n in (1, 2, 3)
        ],
        src_payments=[
            {"order_id": f"o{n}", "payment_value": Decimal(n)} for n in (1, 2, 3)
        ],
        order_updates=[
            {"change_no": 1, "changed_at": datetime(2025, 1, 1), **make_order(1, 2, 2)}
        ],
    )


def test_backfill_recovers_from_crash_and_skips_unaffected_months(
    spark, warehouse, moving_order
):
    by_month = MonthlyRawOrders(warehouse, read_exports(spark, moving_order))
    changes = read_changes(spark, moving_order)
    january_dir, february_dir, march_dir = (
        Path(by_month.table.folder, f"sales_month=2024-0{month}-01")
        for month in (1, 2, 3)
    )
    with stopping(by_month.table, "publish"), pytest.raises(SimulatedCrash):
        by_month.backfill(*changes)
    # Simulate a crash between deleting a partition's old files and publishing its new ones.
    overwrite_with_empty(spark, str(february_dir))
    files_before = sorted(march_dir.iterdir())

    by_month.backfill(*changes)
    assert collect_sorted_rows(
        spark.read.parquet(by_month.table.folder).select("order_id", "sales_month")
    ) == [
        ("o1", date(2024, 2, 1)),
        ("o2", date(2024, 2, 1)),
        ("o3", date(2024, 3, 1)),
    ]
    assert sorted(march_dir.iterdir()) == files_before
    assert list(january_dir.glob("*")) == []
