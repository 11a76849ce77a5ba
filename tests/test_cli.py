"""Tests for CLI commands and exit codes."""

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

import ordermill
from ordermill.cli import main
from tests.compare import collect_sorted_rows
from tests.databases import create_embedded_database
from tests.shops import write_table
from tests.small_shop import FILES, write_files


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_refresh_then_query_and_sql(spark, tmp_path, capsys, caplog, monkeypatch):
    warehouse_path = str(tmp_path / "stored")
    save_path = str(tmp_path / "saved")
    monkeypatch.setenv("ORDERMILL_OUTPUT", warehouse_path)
    assert main(["refresh", "--input", write_files(tmp_path / "in", FILES)]) == 0
    assert "raw_orders: 13 rows written" in caplog.text

    page_args = [
        "query",
        "sales_page",
        "--input",
        warehouse_path,
        "--set",
        "page=2",
        "--set",
        "page_size=3",
    ]
    assert main(page_args) == 0
    assert [record["customer_unique_id"] for record in read_json_output(capsys)] == [
        "u3",
        "u4",
        "u5",
    ]
    assert main([*page_args, "--save", save_path]) == 0
    assert spark.read.parquet(save_path).count() == 3
    assert main([*page_args, "--save", save_path]) == 1

    assert main(["sql", "SELECT count(*) AS regions FROM delivery_performance"]) == 0
    assert read_json_output(capsys) == [{"regions": 3}]
    assert (
        main(
            [
                "query",
                "sales_for_region",
                "--input",
                warehouse_path,
                "--set",
                "region=XX",
            ]
        )
        == 1
    )


def test_query_and_sql_read_from_refreshed_database(spark, tmp_path, capsys):
    database_args = ["--database", create_embedded_database(spark, tmp_path)]
    folder = write_files(tmp_path / "in", FILES)
    assert (
        main(["refresh", "--input", folder, *database_args, "--connections", "2"]) == 0
    )
    assert main(["query", "top_customers", *database_args, "--set", "count=1"]) == 0
    assert read_json_output(capsys) == [
        {"customer_unique_id": "u1", "total_sales": 250}
    ]
    assert main(["sql", *database_args, "SELECT count(*) AS n FROM raw_orders"]) == 0
    assert read_json_output(capsys) == [{"n": 13}]


def test_query_and_stream_apply_export_format_options(warehouse, tmp_path, capsys):
    sales_csv = 'order_id,order_status,order_purchase_timestamp\no1,"on\nhold",05/01/2018 10:00\n'
    options = [
        "--input",
        write_files(tmp_path / "in", FILES | {"sales.txt": sales_csv}),
    ]
    options += [
        "--file",
        "orders=sales.txt",
        "--multiline",
        "--time-format",
        "dd/MM/yyyy HH:mm",
    ]
    assert main(["query", "scan_orders", *options]) == 0
    (record,) = read_json_output(capsys)
    assert record["order_status"] == "on\nhold"
    assert record["order_purchase_timestamp"].startswith("2018-01-05T10:00")

    change = {
        "change_no": 1,
        "order_id": "o2",
        "order_purchase_timestamp": "06/01/2018 11:00",
    }
    write_table(tmp_path / "orders" / "1.parquet", "order_updates", [change])
    write_table(tmp_path / "payments" / "1.parquet", "payment_updates", [])
    options += [f"--{feed}-changes={tmp_path / feed}s" for feed in ("order", "payment")]
    assert main(["stream", "raw_orders", "--output", warehouse.root, *options]) == 0
    purchase_times_df = warehouse.read("raw_orders").select("order_purchase_timestamp")
    assert collect_sorted_rows(purchase_times_df) == [
        (datetime(2018, 1, 5, 10),),
        (datetime(2018, 1, 6, 11),),
    ]


def test_stream_processes_available_data_and_exits(warehouse, tmp_path):
    change = {"change_no": 1, "changed_at": datetime(2025, 1, 1)}
    write_table(tmp_path / "feed" / "1.parquet", "payment_updates", [change, change])
    path_args = [
        "--payment-changes",
        str(tmp_path / "feed"),
        "--output",
        warehouse.root,
    ]
    assert main(["stream", "payment_changes", *path_args]) == 0
    assert collect_sorted_rows(
        warehouse.log("payment_changes").read().select("change_no")
    ) == [(1,)]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["refresh", "--output", "somewhere"],
        ["refresh", "--input", "somewhere"],
        [
            "refresh",
            "--input",
            "somewhere",
            "--database",
            "jdbc:any",
            "--connections",
            "0",
        ],
        ["query", "scan_orders", "--input", "somewhere", "--file", "reviews=r.csv"],
        ["query", "no_such_query", "--input", "somewhere"],
        ["query", "top_customers", "--input", "somewhere", "--set", "colour=red"],
    ],
)
def test_missing_or_invalid_arguments_fail(arguments):
    assert main(arguments) == 1


def test_module_entry_point_lists_queries():
    root = Path(ordermill.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-m", "ordermill", "list"], cwd=root
    )
    assert b"sales_page page=1 page_size=10" in output
