"""Queries that train a model, save it and score with the saved model.

Predictive models are trained on the data available at a cutoff. Their results include the actual
outcome alongside the prediction, so that the models can be evaluated.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import forecast
from ordermill.models.anomalies import OrderAnomalyModel, order_measures
from ordermill.models.delivery import DeliveryDaysModel, LateDeliveryModel, Shipments
from ordermill.models.recommendations import purchase_history, recommend
from ordermill.models.repeat_purchase import RepeatPurchaseModel
from ordermill.models.segments import CustomerSegments
from ordermill.plans.customers import purchase_profiles
from ordermill.queries.inputs import load_ledger, output_warehouse, query, table
from ordermill.scratch import materialize
from ordermill.sources.exports import read_exports

MID_YEAR = datetime(2024, 7, 1)
LAST_QUARTER = datetime(2024, 10, 1)
LAST_MONTH = date(2024, 12, 1)


@query
def late_delivery_model(
    spark: SparkSession,
    folder: str,
    cut: datetime = MID_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Predict the late delivery probability of each order placed on or after the cutoff."""
    shipments = Shipments.of(read_exports(spark, folder))
    model = LateDeliveryModel(output_warehouse(spark, output))
    model.train(shipments.finished_before(cut))
    return model.score(shipments.bought_from(cut))


@query
def delivery_days_model(
    spark: SparkSession,
    folder: str,
    cut: datetime = MID_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Predict the delivery time in days of each order placed on or after the cutoff."""
    shipments = Shipments.of(read_exports(spark, folder))
    model = DeliveryDaysModel(output_warehouse(spark, output))
    model.train(shipments.finished_before(cut))
    return model.score(shipments.bought_from(cut))


@query
def repeat_purchase_model(
    spark: SparkSession,
    folder: str,
    cut: datetime = LAST_QUARTER,
    output: str | None = None,
) -> DataFrame:
    """Predict the 90-day repeat purchase probability of each customer known at the cutoff."""
    orders = load_ledger(spark, folder, payments=True)
    purchases = materialize(orders.select("customer_unique_id", "purchased_at", "paid"))
    model = RepeatPurchaseModel(output_warehouse(spark, output))
    model.train(purchases, cut)
    return model.score(purchases, cut)


@query
def sales_forecast(
    spark: SparkSession, folder: str, first_day: date = LAST_MONTH
) -> DataFrame:
    """Forecast daily sales per region over a four-week horizon."""
    return forecast.sales_forecast(load_ledger(spark, folder, payments=True), first_day)


@query
def customer_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    profiles = purchase_profiles(table(spark, folder, "sales_summary"))
    model = CustomerSegments(output_warehouse(spark, output))
    model.train(profiles)
    return model.assign(profiles)


@query
def product_recommendations(
    spark: SparkSession,
    folder: str,
    cut: datetime = MID_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Store ten product recommendations per customer, based on purchases before the cutoff."""
    recommendations = recommend(purchase_history(read_exports(spark, folder), cut))
    return (
        output_warehouse(spark, output)
        .table("product_recommendations")
        .store(recommendations)
    )


@query
def order_anomaly_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rank all orders for review by anomaly score, based on prices, payments and timing."""
    features = materialize(order_measures(read_exports(spark, folder)))
    model = OrderAnomalyModel(output_warehouse(spark, output))
    model.train(features)
    return model.score(features)
