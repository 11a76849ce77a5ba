"""Validate approximate aggregates against exact results and evaluate models on held-out data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ordermill.models import recommendations
from ordermill.models.delivery import LateDeliveryModel, Shipments
from ordermill.queries import sql
from ordermill.queries.catalog import QUERIES
from ordermill.queries.models import LAST_MONTH, LAST_QUARTER, MID_YEAR
from ordermill.sources.exports import read_exports
from ordermill.sources.warehouse import Warehouse
from tests.compare import (
    assert_results_equal,
    collect_result,
    collect_sorted_rows,
    started_ahead,
    query_duckdb,
)
from tests.shops import EdgeCaseShop, write_shop

LEDGER = f"({sql.statement('exact_ledger')})"
PURCHASES = f"""
SELECT DISTINCT customer_unique_id AS person, product_id, purchased_at < '{MID_YEAR}' AS is_past
FROM {LEDGER} JOIN ({sql.statement("first_items")}) USING (order_id)
WHERE person IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL
"""


def table(result):
    return pd.DataFrame(result.rows, columns=result.columns)


def value(folder, statement):
    return query_duckdb(folder, statement).rows[0][0]


def area_under_curve(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def approx_active_customers(found, folder, is_sample):
    exact_counts = query_duckdb(
        folder,
        f"""SELECT region, sales_month, count(*), count(DISTINCT customer_unique_id) FROM {LEDGER}
        WHERE region IS NOT NULL AND sales_month IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY CUBE (region, sales_month) HAVING count(*) > 0""",
    )
    estimates = {(row.region, row.sales_month): row for row in found.itertuples()}
    assert len(found) == len(exact_counts.rows)
    for region, month, order_count, customer_count in exact_counts.rows:
        assert estimates[region, month].order_count == order_count
        assert abs(estimates[region, month].customer_estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )


def approx_order_value_quantiles(found, folder, is_sample):
    amounts_sql = (
        f"SELECT region, list(paid::DOUBLE ORDER BY paid) FROM {LEDGER} GROUP BY ALL"
    )
    amounts_by_region = dict(query_duckdb(folder, amounts_sql).rows)
    amounts_by_region.pop(None, None)
    assert len(found) == 5 * len(amounts_by_region)
    for row in found.itertuples():
        amounts = np.array(amounts_by_region[row.region])
        ranks = np.flatnonzero(amounts == row.order_value) + 1
        assert row.order_count == len(amounts)
        assert (
            abs(ranks - len(amounts) * row.percent / 100).min()
            <= len(amounts) / 1000 + 1
        )


def approx_hot_keys(found, folder, is_sample):
    columns = [
        f"src_order_items.{name}" for name in ("order_id", "product_id", "seller_id")
    ]
    for column in ["src_orders.customer_id", "src_payments.order_id", *columns]:
        source, name = column.split(".")
        exact_counts = table(query_duckdb(folder, f"SELECT {name} FROM {source}"))[
            name
        ].value_counts()
        hot_keys = found[found.key_column == column].set_index("key_value")
        total_rows = exact_counts.sum()
        assert set(exact_counts.index[exact_counts >= total_rows / 100]) <= set(
            hot_keys.index
        )
        assert (exact_counts[hot_keys.index] >= total_rows / 200).all()
        assert (
            abs(hot_keys.row_estimate - exact_counts[hot_keys.index])
            <= total_rows / 1000
        ).all()
        assert (hot_keys.total_rows == total_rows).all()


def count_orders_from_mid_year(folder):
    return value(
        folder, f"SELECT count(*) FROM {LEDGER} WHERE purchased_at >= '{MID_YEAR}'"
    )


def late_delivery_model(found, folder, is_sample):
    assert len(found) == found.order_id.nunique() == count_orders_from_mid_year(folder)
    assert found.late_probability.between(0, 1).all()
    if is_sample:
        labeled_df = found.dropna()
        assert area_under_curve(labeled_df.late_probability, labeled_df.is_late) > 0.85


def delivery_days_model(found, folder, is_sample):
    assert len(found) == found.order_id.nunique() == count_orders_from_mid_year(folder)
    assert found.predicted_days.between(0, 365).all()
    if is_sample:
        median_sql = f"SELECT median(delivery_days) FROM {LEDGER} WHERE delivered_at < '{MID_YEAR}'"
        baseline_mae = (found.delivery_days - value(folder, median_sql)).abs().mean()
        assert (
            found.delivery_days - found.predicted_days
        ).abs().mean() < 0.7 * baseline_mae


def repeat_purchase_model(found, folder, is_sample):
    cutoff = f"TIMESTAMP '{LAST_QUARTER}'"
    expected_sql = f"""SELECT customer_unique_id, count(*) FILTER (purchased_at < {cutoff}) AS past,
        max(purchased_at >= {cutoff} AND purchased_at < {cutoff} + INTERVAL 90 DAY)::INT
        FROM {LEDGER} WHERE customer_unique_id IS NOT NULL GROUP BY ALL HAVING past > 0"""
    actual_rows = found.drop(columns="repeat_probability").itertuples(index=False)
    assert sorted(actual_rows) == sorted(query_duckdb(folder, expected_sql).rows)
    assert found.repeat_probability.between(0, 1).all()
    if is_sample:
        assert area_under_curve(found.repeat_probability, found.bought_again) > 0.9


def sales_forecast(found, folder, is_sample):
    training_sql = (
        f"FROM {LEDGER} WHERE region IS NOT NULL AND purchased_at < '{LAST_MONTH}'"
    )
    assert len(found) == 28 * value(
        folder, f"SELECT count(DISTINCT region) {training_sql}"
    )
    assert found.forecast_sales.between(0, 1e9).all()
    actual_sales_sql = f"""SELECT coalesce(sum(paid), 0)::DOUBLE FROM {LEDGER}
        WHERE region IN (SELECT region {training_sql})
          AND purchased_at::DATE - DATE '{LAST_MONTH}' BETWEEN 0 AND 27"""
    assert found.actual_sales.sum() == pytest.approx(value(folder, actual_sales_sql))
    if is_sample:
        days_sql = f"DATE '{LAST_MONTH}' - min(purchased_at)::DATE"
        mean_daily_sales = value(
            folder, f"SELECT sum(paid)::DOUBLE / ({days_sql}) {training_sql}"
        )
        daily_df = found.groupby("sales_day")[["forecast_sales", "actual_sales"]].sum()
        mae = (daily_df.forecast_sales - daily_df.actual_sales).abs().mean()
        assert mae < 0.5 * (daily_df.actual_sales - mean_daily_sales).abs().mean()


def customer_segments(found, folder, is_sample):
    profiles = found.drop(columns="segment").itertuples(index=False)
    rfm_rows = query_duckdb(folder, sql.statement("customer_rfm")).rows
    assert sorted(profiles) == sorted(row[:4] for row in rfm_rows)
    assert found.segment.between(0, 4).all()
    if is_sample:
        features = np.log1p(
            found[["recency_days", "total_orders", "total_sales"]].clip(lower=0)
        )
        features = (features - features.mean()) / features.std(ddof=0)
        residuals = features - features.groupby(found.segment).transform("mean")
        assert (residuals**2).values.sum() < 0.36 * (features**2).values.sum()


def product_recommendations(found, folder, is_sample):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recommended = defaultdict(dict)
    for customer, product, is_past in query_duckdb(folder, PURCHASES).rows:
        (past_purchases if is_past else future_purchases)[customer].add(product)
    for customer, rank, product in found.itertuples(index=False):
        recommended[customer][product] = rank
    buyer_counts = pd.Series(
        [product for purchased in past_purchases.values() for product in purchased]
    ).value_counts()
    assert set(recommended) <= set(past_purchases)
    for customer, purchased in past_purchases.items():
        expected_ranks = list(range(1, min(10, len(buyer_counts) - len(purchased)) + 1))
        assert sorted(recommended[customer].values()) == expected_ranks
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommended[customer]
        )
    if is_sample:
        repeat_customers = set(future_purchases) & set(past_purchases)
        popularity_baseline = {
            c: buyer_counts.index[~buyer_counts.index.isin(past_purchases[c])][:10]
            for c in repeat_customers
        }

        def count_hits(candidates):
            return sum(
                not future_purchases[customer].isdisjoint(candidates[customer])
                for customer in repeat_customers
            )

        assert count_hits(recommended) > 1.5 * count_hits(popularity_baseline)


def order_anomaly_scores(found, folder, is_sample):
    ranked_df = found.sort_values("review_rank")
    order_count = value(folder, "SELECT count(DISTINCT order_id) FROM src_orders")
    assert list(ranked_df.review_rank) == list(range(1, order_count + 1))
    assert ranked_df.anomaly_score.is_monotonic_decreasing
    if is_sample:
        overpriced_sql = """SELECT order_id FROM src_order_items WHERE product_id IS NOT NULL
            QUALIFY price > 50 * median(price) OVER (PARTITION BY product_id)"""
        is_overpriced = found.order_id.isin(
            table(query_duckdb(folder, overpriced_sql)).order_id
        )
        assert area_under_curve(found.anomaly_score, is_overpriced) > 0.98


CHECKS = {
    check.__name__: check
    for check in [
        product_recommendations,
        late_delivery_model,
        delivery_days_model,
        repeat_purchase_model,
        sales_forecast,
        customer_segments,
        order_anomaly_scores,
        approx_active_customers,
        approx_order_value_quantiles,
        approx_hot_keys,
    ]
}


@pytest.fixture(scope="module")
def outcomes(request, spark, at_scale, data_dir, odd_shop, tmp_path_factory):
    empty_shop = write_shop(tmp_path_factory.mktemp("empty"))
    folders = {"sample": str(data_dir / "sf0.1"), "odd": odd_shop, "empty": empty_shop}

    def run_query(case):
        shop, name = case
        session = at_scale if shop == "odd" else spark
        return (
            table(collect_result(QUERIES[name](session, folders[shop]))),
            folders[shop],
        )

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize(
    "case",
    [(shop, name) for shop in ("sample", "odd", "empty") for name in CHECKS],
    ids="-".join,
)
def test_estimate_is_complete_and_meets_accuracy_threshold(outcomes, case):
    shop, name = case
    CHECKS[name](*outcomes[case].result(), is_sample=shop == "sample")


def test_saved_model_reproduces_scores_without_label_leakage(spark, odd_shop, tmp_path):
    tables = EdgeCaseShop(seed=1).tables()
    null_outcomes = dict.fromkeys(
        ["order_status", "order_approved_at", "order_delivered_customer_date"]
    )
    tables["src_orders"] = [row | null_outcomes for row in tables["src_orders"]]
    unlabeled_shipments = Shipments.of(
        read_exports(spark, write_shop(tmp_path / "blind", **tables))
    )

    model_path = str(tmp_path / "models")
    expected_df = QUERIES["late_delivery_model"](spark, odd_shop, output=model_path)
    actual_df = LateDeliveryModel(Warehouse(spark, model_path)).score(
        unlabeled_shipments.bought_from(MID_YEAR)
    )
    assert_results_equal(
        collect_result(actual_df.drop("is_late")),
        collect_result(expected_df.drop("is_late")),
    )


def test_recommends_remaining_products_when_customer_has_purchased_nearly_all(at_scale):
    history_df = at_scale.range(2503).selectExpr(
        "if(id < 2500, 'wholesaler', 'other') AS customer_unique_id",
        "string(10000 + id) AS product_id",
    )
    recommended_df = recommendations.recommend(history_df).where(
        "customer_unique_id = 'wholesaler'"
    )
    assert [row[1:] for row in collect_sorted_rows(recommended_df)] == [
        (1, "12500"),
        (2, "12501"),
        (3, "12502"),
    ]
