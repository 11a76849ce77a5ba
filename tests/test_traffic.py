"""Tests for job shuffle and write volumes. All IDs and amounts are synthetic."""

from decimal import Decimal
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ordermill.jobs import star_schema
from ordermill.jobs.backfill import MonthlyRawOrders
from ordermill.jobs.refresh import refresh
from ordermill.models.recommendations import recommend
from ordermill.operators import keys
from ordermill.plans.tables import TABLES
from ordermill.schemas import SOURCES
from ordermill.scratch import materialize
from ordermill.sources import partitioned
from ordermill.sources.exports import read_exports
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.sessions import PurchaseSessions
from tests.compare import assert_results_equal, collect_result, collect_sorted_rows
from tests.shops import write_shop
from tests.traffic import traffic

ORDER_COUNT = 500


def make_hashed_id(prefix, number):
    return sha256(f"{prefix}{number}".encode()).hexdigest()


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write a dataset where each order has a distinct customer, four items and four payments."""
    tables = {
        "src_orders": [],
        "src_customers": [],
        "src_order_items": [],
        "src_payments": [],
    }
    for n in range(ORDER_COUNT):
        order = {"order_id": make_hashed_id("o", n)}
        customer = {"customer_id": make_hashed_id("c", n)}
        customer_attrs = {
            "customer_unique_id": make_hashed_id("u", n),
            "customer_state": "SP",
        }
        tables["src_orders"].append(
            order | customer | {"order_purchase_timestamp": "2024-01-15"}
        )
        tables["src_customers"].append(customer | customer_attrs)
        for k in range(4):
            item = {
                "order_item_id": k,
                "product_id": make_hashed_id("p", n + k),
                "seller_id": "s",
            }
            payment = {"payment_sequential": k, "payment_value": Decimal(1)}
            tables["src_order_items"].append(order | item)
            tables["src_payments"].append(order | payment)
    return write_shop(tmp_path_factory.mktemp("regular"), **tables)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codecs(session):
        stored_df = (
            Warehouse(session, str(tmp_path)).table("numbers").store(session.range(1))
        )
        paths = stored_df.inputFiles() + materialize(session.range(1)).inputFiles()
        return {path.split(".")[-2] for path in paths}

    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.compression.codec")
    assert write_and_get_codecs(session) == {"zstd"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs(session) == {"snappy"}


def test_lookups_and_upserts_do_not_shuffle_unaffected_rows(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "SMALL_BUCKETS", 2)
    table = partitioned.KeyedTable(at_scale, str(tmp_path), ["id"])
    table.create(at_scale.range(10_000).selectExpr("string(id) AS id", "0 AS version"))
    for version in range(1, 6):
        updates_df = at_scale.range(50).selectExpr(
            "string(id) AS id", f"{version} AS version"
        )
        with traffic(at_scale) as metrics:
            assert table.lookup(updates_df.select("id")).count() == 50
            table.stage(updates_df.select("id"), updates_df)
            table.publish()
        if version == 1:
            assert 0 < metrics["shuffled_rows"] < 2000
        assert len(table.read().inputFiles()) <= 8
    assert collect_sorted_rows(table.read().groupBy("version").count()) == [
        (0, 9950),
        (5, 50),
    ]


@pytest.mark.parametrize(
    "most_words, kind", [(1, "int"), (1000, "int"), (1000, "bigint")]
)
def test_bloom_filter_size_does_not_affect_join_results(
    at_scale, monkeypatch, most_words, kind
):
    monkeypatch.setattr(keys, "MOST_WORDS", most_words)
    columns = ["string(nullif(id % 100, 0)) AS key", "int(nullif(id % 3, 0)) AS number"]
    df = at_scale.range(600).selectExpr(*columns, "id")
    keys_df = df.filter("id < 60").selectExpr("key", f"{kind}(number) AS number")
    matching_ids = {n for n in range(600) if 0 < n % 300 < 60}
    assert sorted(
        row.id for row in keys.semi_join_keys(df, keys_df).collect()
    ) == sorted(matching_ids)
    unmatched_ids = sorted(row.id for row in keys.anti_join_keys(df, keys_df).collect())
    assert unmatched_ids == sorted(set(range(600)) - matching_ids)


def test_wide_table_is_written_once_on_job_start(at_scale, shop, tmp_path):
    job = MonthlyRawOrders(
        Warehouse(at_scale, str(tmp_path)), read_exports(at_scale, shop)
    )
    with traffic(at_scale) as metrics:
        job.start()
    assert job.current().count() == 16 * ORDER_COUNT
    assert 16 * ORDER_COUNT < metrics["written_rows"] < 32 * ORDER_COUNT
    # Rows shuffled per order: 11 for joins, 16 to partition by month, 2 for order totals
    # and about 4 for key sampling.
    assert metrics["shuffled_rows"] < 34 * ORDER_COUNT


def test_extra_recommender_iteration_does_not_shuffle_string_ids(at_scale):
    history_df = at_scale.range(4000).selectExpr(
        "sha2(string(id % 1000), 512) AS customer_unique_id",
        "sha2(string(id % 997), 512) AS product_id",
    )
    shuffled_bytes = []
    for iterations in (1, 2):
        with traffic(at_scale) as metrics:
            assert (
                len(recommend(history_df, count=1, sweeps=iterations).collect()) == 1000
            )
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert 0 < shuffled_bytes[1] - shuffled_bytes[0] < 4000 * 128


def test_refresh_joins_orders_and_customers_only_once(at_scale, shop, tmp_path):
    exports = read_exports(at_scale, shop)
    with traffic(at_scale) as baseline_metrics:
        for plan in TABLES.values():
            materialize(plan(exports))
    with traffic(at_scale) as refresh_metrics:
        refresh(at_scale, shop, Warehouse(at_scale, str(tmp_path)))
    assert (
        0
        < refresh_metrics["shuffled_rows"]
        < baseline_metrics["shuffled_rows"] - ORDER_COUNT
    )


def test_refresh_shuffles_fewer_bytes_for_hex_ids_than_other_strings(
    at_scale, tmp_path
):
    shuffled_bytes = {}
    for id_length in (31, 32):
        tables = {
            source.table: [
                {name: make_hashed_id(name, n)[:id_length] for name in source.ids}
                for n in range(ORDER_COUNT)
            ]
            for source in SOURCES
        }
        shop = write_shop(tmp_path / str(id_length), **tables)
        with traffic(at_scale) as metrics:
            refresh(at_scale, shop, Warehouse(at_scale, f"{shop}/output"))
        shuffled_bytes[id_length] = metrics["shuffled_bytes"]
    assert 0 < shuffled_bytes[32] < 0.75 * shuffled_bytes[31]


def test_shared_join_matches_standalone_plans(at_scale, odd_shop, tmp_path):
    warehouse = Warehouse(at_scale, str(tmp_path))
    refresh(at_scale, odd_shop, warehouse)
    exports = read_exports(at_scale, odd_shop)
    for name, plan in TABLES.items():
        assert_results_equal(
            collect_result(warehouse.read(name)), collect_result(plan(exports))
        )


def test_purchase_batch_shuffle_volume_is_bounded(at_scale, shop, tmp_path):
    exports = read_exports(at_scale, shop)
    job = PurchaseSessions(Warehouse(at_scale, str(tmp_path)), exports)
    job.start()
    with traffic(at_scale) as metrics:
        job.apply(exports.orders)
    assert collect_sorted_rows(job.current().groupBy("order_count").count()) == [
        (1, ORDER_COUNT)
    ]
    assert 0 < metrics["shuffled_rows"] < 16 * ORDER_COUNT


def test_payments_are_not_shuffled_by_product_or_seller(at_scale, shop, tmp_path):
    warehouse = Warehouse(at_scale, str(tmp_path))
    star_schema.load_star_schema(read_exports(at_scale, shop), warehouse)
    facts_df = star_schema.read_denormalized_facts(warehouse)
    with traffic(at_scale) as metrics:
        assert len(facts_df.collect()) == 8 * ORDER_COUNT
    assert 0 < metrics["shuffled_rows"] < 20 * ORDER_COUNT
