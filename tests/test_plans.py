"""Tests for physical plan properties that cannot be verified from results on small tables."""

import re

import pytest

from ordermill.plans import ledger, payments, tables
from ordermill.sources.exports import read_exports
from tests.shops import write_shop


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def even(at_scale, tmp_path_factory):
    """Return exports without hot keys, planned as large tables."""
    return read_exports(at_scale, write_shop(tmp_path_factory.mktemp("even")))


def extract_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, flags=re.MULTILINE)


@pytest.mark.parametrize(
    "build, scans, shuffles",
    [
        (tables.raw_orders, 4, 5),
        (tables.order_facts, 3, 4),
        (tables.sales_summary, 3, 6),
        (tables.delivery_performance, 2, 4),
        (ledger.order_ledger, 4, 5),
        (payments.payment_allocation, 2, 2),
    ],
)
def test_each_export_is_scanned_once_and_shuffles_are_shared(
    plan, even, build, scans, shuffles
):
    operators = extract_plan_operators(plan(build(even)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)


@pytest.mark.parametrize("build", [*tables.TABLES.values(), ledger.order_ledger])
def test_plan_salts_hot_keys_and_avoids_unscalable_operators(
    plan, at_scale, odd_shop, build
):
    plan_text = plan(build(read_exports(at_scale, odd_shop)))
    assert re.search(r"hashpartitioning\(customer_id#\d+, _left_part", plan_text)
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan_text)


def test_order_rows_are_hash_aggregated_before_any_sort_aggregate(plan, even):
    aggregates = [
        op
        for op in extract_plan_operators(plan(tables.sales_summary(even)))
        if "Aggr" in op
    ]
    assert aggregates[-4:] == ["HashAggregate"] * 2 + ["SortAggregate"] * 2
    assert not re.search(
        r"SortAggregate.*\nInput.*order_id", plan(tables.sales_summary(even))
    )


def test_unused_columns_are_pruned(plan, even):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan(tables.sales_summary(even)))
    )
    assert "payment_value" in read_schemas
    assert not re.search(
        "customer_city|order_status|order_approved_at|payment_type", read_schemas
    )
