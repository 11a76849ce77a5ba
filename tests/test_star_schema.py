"""Tests for star schema facts and surrogate keys across loads. IDs and amounts are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill.jobs import star_schema
from ordermill.sources.exports import read_exports
from tests.compare import collect_sorted_rows
from tests.shops import write_shop


def load(warehouse, folder, product_ids, state="SP"):
    order = {
        "order_id": "o1",
        "customer_id": "c1",
        "order_purchase_timestamp": "2024-03-10",
    }
    item = {
        "order_id": "o1",
        "seller_id": "s",
        "price": Decimal(4),
        "freight_value": Decimal(1),
    }
    shop_dir = write_shop(
        folder,
        src_orders=[order, {"order_id": "o2", "customer_id": "unknown"}],
        src_customers=[
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": state}
        ],
        src_order_items=[
            item | {"order_item_id": n, "product_id": id_}
            for n, id_ in enumerate(product_ids, 1)
        ],
        src_payments=[
            {"order_id": "o1", "payment_value": Decimal(10)},
            {"order_id": "o1", "payment_value": Decimal(99)},
            {"order_id": "o2", "payment_sequential": 1},
            {"order_id": "unknown", "payment_value": Decimal(7)},
        ],
    )
    return star_schema.load_star_schema(
        read_exports(warehouse.spark, shop_dir), warehouse
    )


def test_facts_without_dimension_member_use_key_zero(warehouse, tmp_path):
    load(warehouse, tmp_path / "shop", ["p", None])
    order_fields = (date(2024, 3, 10), 1, "c1", "u1", "SP")
    assert collect_sorted_rows(star_schema.read_denormalized_facts(warehouse)) == [
        ("item", "o1", 1, *order_fields, 1, "p", 1, "s", 5),
        ("item", "o1", 2, *order_fields, 0, None, 1, "s", 5),
        ("payment", "o1", None, *order_fields, 0, None, 0, None, 10),
        ("payment", "o2", 1, None, 0, None, None, None, 0, None, 0, None, 0),
    ]


def test_surrogate_keys_are_stable_across_absent_ids_and_crashes(
    warehouse, tmp_path, monkeypatch
):
    load(warehouse, tmp_path / "first", ["m", "z"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star_schema, "replace_tables", lambda *_: 1 / 0)
        load(warehouse, tmp_path / "stopped", ["k"])
    assert load(warehouse, tmp_path / "second", ["a"])["fact_items"] == 1
    load(warehouse, tmp_path / "third", ["a", "k", "m", "z"], state="RJ")

    assert collect_sorted_rows(warehouse.read("dim_products")) == list(
        enumerate([None, "m", "z", "k", "a"])
    )
    customers = collect_sorted_rows(warehouse.read("dim_customers"))
    assert customers == [(0, None, None, None), (1, "c1", "u1", "RJ")]


def test_foreign_key_must_match_exactly_one_dimension_row(warehouse, tmp_path):
    load(warehouse, tmp_path / "shop", ["p"])
    sellers_df = warehouse.read("dim_sellers")
    warehouse.replace(
        "dim_sellers", sellers_df.union(sellers_df.filter("seller_key = 1"))
    )
    with pytest.raises(ValueError, match="key 1 finds 2 rows in dim_sellers"):
        star_schema.validate_foreign_keys(warehouse)
    warehouse.replace(
        "dim_sellers", warehouse.read("dim_sellers").filter("seller_key = 0")
    )
    with pytest.raises(ValueError, match="key 1 finds 0 rows in dim_sellers"):
        star_schema.validate_foreign_keys(warehouse)
