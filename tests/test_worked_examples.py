"""Test analytical queries on small synthetic edge cases against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ordermill.queries.catalog import QUERIES
from ordermill.schemas import ORDERS
from tests.compare import collect_sorted_rows, started_ahead
from tests.shops import write_shop


def order(
    purchased_at="2024-01-01",
    paid=0,
    person="a",
    region="SP",
    status=None,
    items=(),
    **timestamps,
):
    customer_attrs = {"person": person, "region": region}
    return {
        "bought": purchased_at,
        "paid": paid,
        "status": status,
        "items": items,
        **customer_attrs,
        **timestamps,
    }


def make_shop_tables(*orders, **table_overrides):
    """Build source tables with one customer record and one payment per order."""
    tables = {
        "src_orders": [],
        "src_customers": [],
        "src_payments": [],
        "src_order_items": [],
    }
    for index, spec in enumerate(orders):
        ids = {"order_id": f"o{index}", "customer_id": f"c{index}"}
        timestamps = [
            spec.get(name)
            for name in ("bought", "approved", "shipped", "delivered", "due")
        ]
        values = [*ids.values(), spec["status"], *[ts and str(ts) for ts in timestamps]]
        customer_attrs = {
            "customer_unique_id": spec["person"],
            "customer_state": spec["region"],
        }
        tables["src_orders"].append(dict(zip(ORDERS.columns, values)))
        tables["src_customers"].append(ids | customer_attrs)
        tables["src_payments"].append(ids | {"payment_value": Decimal(spec["paid"])})
        tables["src_order_items"] += [
            ids
            | {
                "order_item_id": n,
                "product_id": product_id,
                "seller_id": seller_id,
                "price": Decimal(price),
            }
            for n, (product_id, seller_id, price) in enumerate(spec["items"], 1)
        ]
    return tables | table_overrides


def make_timestamp(days=0, hours=0, seconds=0):
    return datetime(2024, 1, 1) + timedelta(days=days, hours=hours, seconds=seconds)


def make_order_change(change_no, hours, status=None, deleted=None, order_id="o0"):
    row = {"order_id": order_id, "order_status": status}
    return {
        "change_no": change_no,
        "changed_at": make_timestamp(0, hours),
        "is_deleted": deleted,
        **row,
    }


def make_payment(order_id, value, installments=None):
    payment_attrs = {
        "payment_value": Decimal(value),
        "payment_installments": installments,
    }
    return {"order_id": order_id, **payment_attrs}


def make_january_rows(first_day, last_day, *values):
    return [(date(2024, 1, day), *values) for day in range(first_day, last_day + 1)]


EXAMPLES = {
    "installment_receivables": (
        make_shop_tables(
            order("2024-01-31"),
            order("2024-01-01"),
            order("2024-05-15"),
            order("soon"),
            src_payments=[
                make_payment("o0", "1.00", 3),
                make_payment("o0", "9.00", 9),
                make_payment("o1", "-0.05", 2),
                make_payment("o2", "0.07", 0),
                make_payment("o3", "5.00", 20),
            ],
        ),
        [
            (date(2024, 1, 1), 95, 2, 31, 64),
            (date(2024, 2, 1), 0, 2, 31, 33),
            (date(2024, 3, 1), 0, 1, 33, 0),
            (date(2024, 4, 1), 0, 0, 0, 0),
            (date(2024, 5, 1), 7, 1, 7, 0),
        ],
    ),
    "sales_restatements": (
        make_shop_tables(
            order("2023-11-30", 10),
            order("2023-11-01", 1),
            order_updates=[
                make_order_change(1, 0, deleted=True),
                make_order_change(2, 0) | {"order_purchase_timestamp": "2023-11-02"},
                make_order_change(3, 24) | {"order_purchase_timestamp": "2023-12-01"},
                make_order_change(5, 48, deleted=True),
                make_order_change(4, 96) | {"order_purchase_timestamp": "2023-11-30"},
            ],
            payment_updates=[make_order_change(1, 72) | make_payment("o0", 25)] * 2,
        ),
        [
            (date(2024, 1, 2), date(2023, 11, 1), 1, 1, -1, -10),
            (date(2024, 1, 2), date(2023, 12, 1), 1, 10, 1, 10),
            (date(2024, 1, 3), date(2023, 12, 1), 0, 0, -1, -10),
            (date(2024, 1, 5), date(2023, 11, 1), 2, 26, 1, 25),
        ],
    ),
    "customer_rfm": (
        make_shop_tables(
            order(make_timestamp(0), 10),
            order(make_timestamp(9), 10),
            order(make_timestamp(8, seconds=1), 20, "b"),
            order(make_timestamp(8), 5, "c"),
            order("soon", 99, "d"),
        ),
        [("a", 0, 2, 20, 2, 4, 2), ("b", 0, 1, 20, 2, 1, 2), ("c", 1, 1, 5, 1, 1, 1)],
    ),
    "cohort_retention": (
        make_shop_tables(
            order("2023-12-31 23:59:59", 1),
            order("2024-01-01", 2),
            order("2024-01-31", 4),
            order("2023-12-01", 8, "b"),
            order("2024-03-01", 16, "b"),
            order("2023-12-01", 32, None),
        ),
        [
            (date(2023, 12, 1), 0, 2, 2, 100, 9),
            (date(2023, 12, 1), 1, 2, 1, 50, 6),
            (date(2023, 12, 1), 3, 2, 1, 50, 16),
        ],
    ),
    "monthly_growth": (
        make_shop_tables(
            order("2023-01-31", 100),
            order("2023-02-01", 150),
            order("2024-01-01", 50),
            order("2023-12-31", 10, region="RJ"),
        ),
        [
            ("RJ", date(2023, 12, 1), 10, 10, None, None),
            ("RJ", date(2024, 1, 1), 0, 10, -100, None),
            ("SP", date(2023, 1, 1), 100, 100, None, None),
            ("SP", date(2023, 2, 1), 150, 250, 50, None),
            ("SP", date(2023, 3, 1), 0, 250, -100, None),
            *[
                ("SP", date(2023, month, 1), 0, 250, None, None)
                for month in range(4, 13)
            ],
            ("SP", date(2024, 1, 1), 50, 300, None, -50),
        ],
    ),
    "trailing_sales": (
        make_shop_tables(
            order("2024-01-01", 1), order("2024-01-07", 2), order("2024-01-29", 4, "b")
        ),
        make_january_rows(1, 1, 1, 1, 1, 1, 1)
        + make_january_rows(2, 6, 0, 0, 1, 1, 1)
        + make_january_rows(7, 7, 1, 2, 3, 3, 1)
        + make_january_rows(8, 13, 0, 0, 2, 3, 1)
        + make_january_rows(14, 28, 0, 0, 0, 3, 1)
        + make_january_rows(29, 29, 1, 4, 4, 6, 2),
    ),
    "revenue_concentration": (
        make_shop_tables(
            order(paid=60), order(paid=60, person="b"), order(paid=-20, person="c")
        ),
        [(percent, 1, 60, 60, 60) for percent in range(1, 34)]
        + [(percent, 2, 60, 120, 120) for percent in range(34, 67)]
        + [(percent, 3, -20, 100, 100) for percent in range(67, 101)],
    ),
    "pending_backlog_daily": (
        make_shop_tables(
            order(delivered=make_timestamp(2), due=make_timestamp(1, 23)),
            order(delivered=make_timestamp(0, 23)),
            order(make_timestamp(2)),
            order(make_timestamp(8), status="canceled"),
            order(make_timestamp(1), region="RJ", due=make_timestamp(0)),
        ),
        [
            ("RJ", date(2024, 1, 1), 0, 0),
            ("RJ", date(2024, 1, 2), 1, 1),
            ("RJ", date(2024, 1, 3), 1, 1),
            ("SP", date(2024, 1, 1), 1, 0),
            ("SP", date(2024, 1, 2), 1, 1),
            ("SP", date(2024, 1, 3), 1, 0),
        ],
    ),
    "late_delivery_repurchase": (
        make_shop_tables(
            order(delivered=make_timestamp(1), due=make_timestamp(1)),
            order(make_timestamp(91)),
            order(
                person="b",
                delivered=make_timestamp(1),
                due=make_timestamp(1, seconds=-1),
            ),
            order(make_timestamp(1), person="b"),
            order(make_timestamp(91, seconds=1), person="b"),
            order(
                person="c",
                delivered=make_timestamp(1, seconds=2),
                due=make_timestamp(9),
            ),
        ),
        [("SP", 0, 1, 1, 100, 90), ("SP", 1, 1, 0, 0, None)],
    ),
    "delivery_delay_effects": (
        make_shop_tables(
            order(delivered=make_timestamp(2, 23), items=[("p", "s1", 1)] * 2),
            order(delivered=make_timestamp(4), items=[("p", "s2", 1), ("p", None, 1)]),
            order(region="RJ", delivered=make_timestamp(6), items=[("p", "s1", 1)]),
            order(region="RJ", delivered=make_timestamp(8), items=[("p", "s2", 1)]),
            order(items=[("p", "s3", 1)]),
        ),
        [("region", "RJ", 2, 7), ("region", "SP", 2, 3)]
        + [("seller", "s1", 2, 4), ("seller", "s2", 2, 6)],
    ),
    "delivery_percentiles": (
        make_shop_tables(
            order(delivered=make_timestamp(0, -1)),
            *[order(delivered=make_timestamp(n)) for n in range(1, 10)],
        ),
        [("SP", 10, -1, 4, 8, 9, 9)],
    ),
    "fulfilment_stage_times": (
        make_shop_tables(
            *[order(approved=make_timestamp(0, hours)) for hours in (-1, 0, 1, 2)],
            order(approved=make_timestamp(0, 9), shipped=make_timestamp(0, 8)),
        ),
        [("SP", "approval", 5, 1, 3, 1.5), ("SP", "handling", 1, 1, None, None)],
    ),
    "sales_display": (
        make_shop_tables(
            order("2024-02-05", "2468.25", "abcdefghijklmnop", None),
            order("2024-01-01", 0, "abcdefghijklmnop", None),
            order("soon", -5, "b", ""),
        ),
        [
            (1, "abcdefghijkl...", "N/A", 2, "$2,468.25", "$1,234.13", "2/5/2024"),
            (2, "b...", "N/A", 1, "-$5.00", "-$5.00", "N/A"),
        ],
    ),
    "feed_audit": (
        make_shop_tables(
            order_updates=[
                *[make_order_change(1, 10)] * 2,
                make_order_change(2, 8.5, deleted=True),
                make_order_change(3, 10, order_id=None),
            ]
        ),
        [("order_updates", 3, 1, 1, 1, 1, 1.5)],
    ),
    "status_transitions": (
        make_shop_tables(
            order(status="created"),
            order_updates=[
                make_order_change(4, 0, "shipped"),
                make_order_change(1, 1, "shipped"),
                make_order_change(2, 5, "delivered"),
                make_order_change(3, 5, deleted=True),
            ],
        ),
        [
            ("created", "shipped", 1, None),
            ("delivered", "deleted", 1, 0),
            ("shipped", "delivered", 1, 5),
        ],
    ),
    "seller_receipts": (
        make_shop_tables(
            order(paid=1, items=[("p", "s1", 7), ("p", "s2", 7), ("p", "s2", 7)])
        ),
        [("s1", date(2024, 1, 1), 1, 0.34), ("s2", date(2024, 1, 1), 2, 0.66)],
    ),
    "product_abc_classes": (
        make_shop_tables(
            order(
                items=[
                    ("p1", "s", 40),
                    ("p1", "s", 40),
                    ("p2", "s", 15),
                    ("p3", "s", 5),
                ]
            )
        ),
        [
            ("p1", 1, 2, 80, 80, "A"),
            ("p2", 2, 1, 15, 95, "B"),
            ("p3", 3, 1, 5, 100, "C"),
        ],
    ),
    "promise_calibration": (
        make_shop_tables(
            *[order(delivered=make_timestamp(5), due=make_timestamp(5))] * 18,
            order(delivered=make_timestamp(5, seconds=1), due=make_timestamp(5)),
            order(delivered=make_timestamp(14), due=make_timestamp(5)),
        ),
        [("SP", 20, 90, 1)],
    ),
    "fill_money": (
        make_shop_tables(order(paid=3), order(items=[("p", "s", 2)]))
        | {"src_payments": []},
        [("o0", None, None, 0, 0, 0), ("o1", 1, None, 2, 0, 0)],
    ),
    "parse_timestamps": (
        make_shop_tables(
            order(
                approved="20244-01-05 1:00:00",
                shipped="2024-01-05 1:2:3UTC",
                due=make_timestamp(3),
            )
        ),
        [
            (
                "o0",
                None,
                None,
                make_timestamp(0),
                None,
                None,
                None,
                make_timestamp(3),
                None,
            )
        ],
    ),
    "dedup_keep_first": (
        make_shop_tables(order(status="created"))
        | {
            "src_order_items": [
                {"order_id": "o0", "product_id": name} for name in "za"
            ],
            "src_payments": [{"order_id": "o0", "payment_type": name} for name in "yb"],
        },
        [("o0", None, None, "created", "SP", "z", "y")],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        return collect_sorted_rows(
            QUERIES[name](spark, write_shop(root / name, **EXAMPLES[name][0]))
        )

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("case", EXAMPLES)
def test_query_returns_expected_rows(outcomes, case):
    assert outcomes[case].result() == EXAMPLES[case][1]
