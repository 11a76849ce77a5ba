"""Read and write tests for CSV files, stored tables, databases and JSON. All data is synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from ordermill import scratch
from ordermill.queries import audits, scans, sql
from ordermill.schemas import CUSTOMERS, SALES_RECORD
from ordermill.sources import files, partitioned
from ordermill.sources.csv_files import read_csv_files
from ordermill.sources.database import Database
from ordermill.sources.export_format import ExportFormat
from ordermill.sources.json_records import read_records, write_records
from tests.compare import (
    assert_results_equal,
    collect_result,
    collect_sorted_rows,
    query_duckdb,
)
from tests.databases import create_embedded_database
from tests.small_shop import write_files

FILE_CONTENTS_QUERY = """
SELECT file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM csv_lines GROUP BY ALL
"""


@pytest.fixture(scope="module")
def tiny_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


@pytest.mark.parametrize(
    "query", [scans.scan_orders, scans.scan_payments, audits.csv_file_audit]
)
def test_csv_files_and_csv_lines_table_give_same_results(
    tiny_splits, odd_shop, tmp_path, query
):
    folder = write_files(
        tmp_path, dict(query_duckdb(odd_shop, FILE_CONTENTS_QUERY).rows)
    )
    expected = query_duckdb(odd_shop, sql.statement(query.__name__))
    assert_results_equal(collect_result(query(tiny_splits, folder)), expected)


def test_rows_are_ordered_by_file_name_and_position_across_splits(
    tiny_splits, tmp_path
):
    def make_csv(customer_ids, line_end="\n"):
        return line_end.join(["customer_id", *map(str, customer_ids)])

    second_csv = make_csv(range(20, 3000), "\r\n")
    first_csv = make_csv(range(20))
    folder = write_files(
        tmp_path, {"customers/b.csv": second_csv, "customers/a.csv": first_csv}
    )
    (tmp_path / "customers/c.csv.gz").write_bytes(
        gzip.compress(make_csv([3000]).encode())
    )
    df = (
        read_csv_files(tiny_splits, folder, CUSTOMERS)
        .rows(CUSTOMERS)
        .orderBy("line_no")
    )
    assert [int(row.customer_id) for row in df.collect()] == list(range(3001))


def test_irregular_header_names_become_distinct_columns(spark, tmp_path):
    text = "customer_id,a.b,Customer_ID,line_no,,customer_id\nc1,1,2,3,4,second\n"
    csv_files = read_csv_files(
        spark, write_files(tmp_path, {"customers.csv": text}), CUSTOMERS
    )
    row = csv_files.rows(CUSTOMERS, csv_files.extra_names(CUSTOMERS)).first().asDict()
    assert {name: value for name, value in row.items() if value} == {
        "file_name": "customers.csv",
        "line_no": 2,
        "customer_id": "c1",
        "a.b": "1",
        "customers_Customer_ID": "2",
        "customers_line_no": "3",
        "customers_": "4",
    }


def test_multiline_csv_is_split_without_data_loss(tiny_splits, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        [f"c{n}", *["".join(rng.choices('a,"\n', k=4)) for _ in range(2)]]
        for n in range(600)
    ]
    header = ["customer_id", "customer_city", "customer_state"]
    csv.writer(buffer, lineterminator="\n").writerows([header, *records])
    # The first record of the second file is intentionally malformed.
    malformed_csv = (
        'customer_id,customer_city\nx1,"never closed\nx2,5" nail\nx3,"b\nc"\n'
    )
    folder = write_files(
        tmp_path,
        {"customers 1.csv": buffer.getvalue(), "customers 2.csv": malformed_csv},
    )
    with ExportFormat(multiline=True).in_force(tiny_splits):
        csv_files = read_csv_files(tiny_splits, folder, CUSTOMERS)
    assert read_csv_files(tiny_splits, folder).lines.rdd.getNumPartitions() > 5
    assert collect_result(
        csv_files.rows(CUSTOMERS).orderBy("line_no").select(*header)
    ).rows == [
        *map(tuple, records),
        ("x2", '5" nail', None),
        ("x3", "b\nc", None),
    ]
    assert collect_sorted_rows(csv_files.malformed_lines().select("line_text")) == [
        ('x1,"never closed',)
    ]


def test_single_line_mode_marks_both_lines_of_multiline_record_as_malformed(
    spark, tmp_path
):
    text = 'customer_id,customer_city,customer_state\nc1,"a\nb",SP\nc2,x,RJ\n'
    csv_files = read_csv_files(
        spark, write_files(tmp_path, {"customers.csv": text}), CUSTOMERS
    )
    assert collect_sorted_rows(csv_files.rows(CUSTOMERS).select("customer_id")) == [
        ("c2",)
    ]
    assert collect_sorted_rows(csv_files.malformed_lines().select("line_text")) == [
        ('b",SP',),
        ('c1,"a',),
    ]


def test_all_extra_columns_are_preserved_and_headerless_file_adds_none(spark, tmp_path):
    extra_columns = [f"x{n:04d}" for n in range(1200)]
    contents = {
        "customers/a.csv": ",".join(["customer_id", *extra_columns]),
        "customers/b.csv": "c1,u1",
    }
    csv_files = read_csv_files(spark, write_files(tmp_path, contents), CUSTOMERS)
    assert csv_files.extra_names(CUSTOMERS) == extra_columns


# The last line of reviews/r.csv is intentionally malformed.
MIXED_FOLDER_FILES = {
    "orders [1].csv": "order_id\no1\n",
    "customers_with_orders.csv": "customer_id\nc1\n",
    "notes.csv": "note\n",
    "reviews/r.csv": 'stars\n5\n"4\n',
}


def test_ambiguous_file_name_requires_explicit_source(spark, tmp_path):
    folder = write_files(tmp_path, MIXED_FOLDER_FILES)
    with pytest.raises(ValueError, match="customers_with_orders.csv may be any of"):
        scans.scan_orders(spark, folder)
    with ExportFormat(file_sources={"customers_with_orders.csv": "customers"}).in_force(
        spark
    ):
        assert collect_sorted_rows(
            scans.scan_orders(spark, folder).select("order_id")
        ) == [("o1",)]
        assert collect_sorted_rows(
            scans.scan_customers(spark, folder).select("customer_id")
        ) == [("c1",)]


def test_audit_covers_every_file_despite_unknown_or_missing_sources(spark, tmp_path):
    audit_df = audits.csv_file_audit(spark, write_files(tmp_path, MIXED_FOLDER_FILES))
    assert collect_sorted_rows(
        audit_df.drop("missing_columns", "short_lines", "empty_lines")
    ) == [
        ("customers|orders", "customers_with_orders.csv", 1, 0, "customer_id"),
        ("orders", "orders [1].csv", 1, 0, ""),
        ("reviews", "r.csv", 1, 1, "stars"),
        ("unknown", "notes.csv", 0, 0, "note"),
    ]


def test_source_without_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no orders export"):
        scans.scan_orders(
            spark, write_files(tmp_path, {"order_items.csv": "order_id\n"})
        )


def create_keyed_df(spark, values):
    return spark.sql(f"VALUES {values}").toDF("id", "number", "note")


def apply_changes_and_read(table, keys_df, replacements_df):
    table.stage(keys_df.drop("note"), replacements_df)
    table.publish()
    return collect_sorted_rows(
        table.spark.read.parquet(table.folder).drop("key_bucket")
    )


def test_upserts_and_deletes_by_key_are_visible_to_plain_parquet_readers(
    spark, tmp_path
):
    table = partitioned.KeyedTable(spark, str(tmp_path / "notes"), ["id"])
    table.create(
        create_keyed_df(spark, "('a', 1, 'x'), ('a', null, 'x'), ('b', 1, 'x')")
    )
    changes_df = create_keyed_df(
        spark, "('a', null, 'y'), ('a', null, 'z'), ('c', 1, 'y')"
    )
    retained_rows = [("a", 1, "x"), ("a", None, "y"), ("a", None, "z")]
    assert apply_changes_and_read(table, changes_df, changes_df) == [
        *retained_rows,
        ("b", 1, "x"),
        ("c", 1, "y"),
    ]
    assert (
        apply_changes_and_read(
            table,
            create_keyed_df(spark, "('b', 1, ''), ('c', 1, '')"),
            changes_df.limit(0),
        )
        == retained_rows
    )
    assert (
        apply_changes_and_read(
            table,
            create_keyed_df(spark, "('a', 1, ''), ('a', null, '')"),
            changes_df.limit(0),
        )
        == []
    )


def test_lookup_and_upsert_touch_only_matching_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "SMALL_BUCKET_BYTES", 1)
    monkeypatch.setattr(partitioned, "SMALL_BUCKETS", 8)
    table = partitioned.KeyedTable(spark, str(tmp_path), ["id"])
    table.create(
        spark.range(200).selectExpr("string(id) AS id", "1 AS number", "'x' AS note")
    )
    files_before = set(tmp_path.glob("key_bucket=*/part-*"))
    changes_df = create_keyed_df(spark, "('7', 1, 'y')")
    matched_df = table.lookup(changes_df.select("id"))
    assert (
        len(files_before),
        len(matched_df.inputFiles()),
        collect_sorted_rows(matched_df),
    ) == (8, 1, [("7", 1, "x")])
    assert ("7", 1, "y") in apply_changes_and_read(table, changes_df, changes_df)
    assert len(files_before ^ set(tmp_path.glob("key_bucket=*/part-*"))) == 2


def test_failed_write_preserves_existing_table_and_leaves_no_staged_files(
    spark, warehouse
):
    table = warehouse.table("numbers")
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, 1).otherwise(F.raise_error("stopped"))
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert not list(Path(warehouse.root).glob("_draft-*/part-*"))


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, create_embedded_database(spark, tmp_path), connections=3)


def test_database_round_trip_preserves_rows(spark, database):
    rows = [
        (
            "são 東京 " * 9000,
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            Decimal("-0.01"),
            1 / 3,
        ),
        (
            "padded ",
            datetime(2023, 11, 5, 1, 30),
            Decimal("12345678901234567890.12"),
            0.0,
        ),
        ("", datetime(2024, 1, 1), Decimal("1.00"), 2.5),
        (None, None, None, None),
    ]
    schema = "city string, bought timestamp_ntz, paid decimal(28,2), share double"
    source_df = spark.createDataFrame(rows, schema)
    database.replace("things", spark.range(5))
    assert database.replace("things", source_df) == 4
    assert_results_equal(
        collect_result(database.read("things")), collect_result(source_df)
    )


def test_database_load_is_retried_after_duplicate_inserts(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, properties)
        original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    assert database.replace("numbers", spark.range(3)) == 3
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (1,), (2,)]


def test_missing_database_url_raises(spark):
    with pytest.raises(ValueError, match="address"):
        Database(spark, "")


def test_json_round_trip_preserves_records_after_rejected_export(spark, tmp_path):
    row = ('u"\n1é', "c1", None, 3, 0.1, 1 / 3, datetime(2024, 3, 10, 2, 30, 0, 250))
    sales_df = spark.createDataFrame([row], SALES_RECORD)
    folder = str(tmp_path / "records")
    write_records(sales_df, SALES_RECORD, folder)
    with pytest.raises(Exception, match="required field customer_id is null"):
        write_records(
            sales_df.withColumn("customer_id", F.lit(None)), SALES_RECORD, folder
        )
    assert collect_sorted_rows(read_records(spark, SALES_RECORD, folder)) == [row]


def test_scratch_scope_cleans_up_only_its_own_resources(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_folder = scratch.create_scratch_folder(spark)
        assert Path(scoped_folder).is_relative_to(scratch.shared_folder(spark))
        assert files.exists(spark, scoped_folder)
    assert not files.exists(spark, scoped_folder)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
