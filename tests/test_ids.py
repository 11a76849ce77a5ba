"""Tests for packed IDs, in isolation and during a refresh. All IDs and amounts are synthetic."""

from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from ordermill.jobs.refresh import describe_tables, refresh
from ordermill.plans.tables import TABLES
from ordermill.schemas import SOURCES
from ordermill.sources.exports import read_exports
from ordermill.sources.warehouse import Warehouse
from tests.compare import assert_results_equal, collect_result
from tests.shops import write_shop

SIXTEEN_CHAR_ID = "jklmnojklmnojklm"
HEX_ID = SIXTEEN_CHAR_ID.encode().hex()
LOOKALIKE_IDS = [
    *(
        HEX_ID,
        HEX_ID.upper(),
        HEX_ID[1:],
        f"{HEX_ID}0",
        f" {HEX_ID}",
        f"{HEX_ID[1:]}\n",
        "0" * 32,
        "f" * 32,
    ),
    *(
        SIXTEEN_CHAR_ID,
        SIXTEEN_CHAR_ID[1:],
        f" {SIXTEEN_CHAR_ID[1:]}",
        f" {SIXTEEN_CHAR_ID}",
        "g" * 32,
        "é" * 8,
        "é" * 16,
    ),
    *("", None),
]


def write_shop_with_ids(folder, ids):
    """Write one row per ID to each export, using that ID in all of its ID columns."""
    defaults = {"customer_state": "SP", "payment_value": Decimal(1)}
    tables = {
        s.table: [dict.fromkeys(s.ids, id_) | defaults for id_ in ids] for s in SOURCES
    }
    return write_shop(folder, **tables)


def assert_refresh_equals_plain_plans(spark, shop_dir, output_dir, order_count):
    warehouse = Warehouse(spark, str(output_dir))
    refresh(spark, shop_dir, warehouse)
    exports = read_exports(spark, shop_dir, extra_columns=True)
    for name, plan in TABLES.items():
        assert_results_equal(
            collect_result(warehouse.read(name)), collect_result(plan(exports))
        )
    assert [row.order_count for row in describe_tables(warehouse).collect()] == [
        order_count
    ] * 3


def test_refresh_preserves_lookalike_ids_and_hot_keys(at_scale, tmp_path):
    shop_dir = write_shop_with_ids(
        tmp_path / "shop", LOOKALIKE_IDS + [md5(b"hot").hexdigest()] * 30
    )
    assert_refresh_equals_plain_plans(
        at_scale, shop_dir, tmp_path / "output", len(LOOKALIKE_IDS)
    )


def test_refresh_preserves_numeric_ids(spark, tmp_path):
    exports = read_exports(
        spark, write_shop_with_ids(tmp_path / "text", ["1", "2", "2", None])
    )
    for source in SOURCES:
        numeric_ids = {name: F.col(name).cast("decimal(9,0)") for name in source.ids}
        exports[source].withColumns(numeric_ids).write.parquet(
            f"{tmp_path}/{source.table}.parquet"
        )
    assert_refresh_equals_plain_plans(spark, str(tmp_path), tmp_path / "output", 2)
