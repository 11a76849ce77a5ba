"""Repeat purchase prediction.

The model trains on the latest period with known outcomes: features are computed as of one horizon
before the cutoff, and the label is whether the customer ordered between then and the cutoff.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import safe_log1p
from ordermill.functions.times import DAY, elapsed, time_literal
from ordermill.models.parameters import LinearScore
from ordermill.sources.warehouse import Warehouse

HORIZON = timedelta(days=90)


class RepeatPurchaseModel:
    """Logistic regression on a customer's purchase frequency, tenure, recency and order value."""

    def __init__(self, warehouse: Warehouse):
        self._weights = warehouse.table("repeat_purchase_model")

    def train(self, ledger: DataFrame, cutoff: datetime) -> None:
        """Train on orders before `cutoff` and overwrite the saved model."""
        training_df = _aggregate_purchase_history(ledger, cutoff - HORIZON)
        LinearScore.fit(
            training_df, _build_features(), F.col("bought_again"), "binomial"
        ).save(self._weights)

    def score(self, ledger: DataFrame, cutoff: datetime) -> DataFrame:
        """Return the prediction and actual outcome for customers who ordered before `cutoff`."""
        probability = LinearScore.load(self._weights).probability(_build_features())
        return _aggregate_purchase_history(ledger, cutoff).select(
            "customer_unique_id",
            "past_orders",
            probability.alias("repeat_probability"),
            "bought_again",
        )


def _aggregate_purchase_history(ledger: DataFrame, as_of: datetime) -> DataFrame:
    age_days = elapsed(F.col("purchased_at"), time_literal(as_of), DAY)
    horizon_days = HORIZON / DAY
    is_past = age_days > 0
    return (
        ledger.dropna(subset=["customer_unique_id", "purchased_at"])
        .filter(F.col("purchased_at") < time_literal(as_of + HORIZON))
        .groupBy("customer_unique_id")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_past & (age_days <= horizon_days)).alias("recent_orders"),
            F.min(F.when(is_past, age_days)).alias("last_age"),
            F.max(age_days).alias("first_age"),
            F.avg(F.when(is_past, F.col("paid").cast("double"))).alias("order_value"),
            F.max(~is_past).cast("int").alias("bought_again"),
        )
        .filter(F.col("past_orders") > 0)
    )


def _build_features() -> dict[str, Column]:
    # Orders placed within a day of each other count as one split purchase, not a repeat purchase.
    active_days = F.col("first_age") - F.col("last_age")
    is_repeat_customer = (active_days > 1).cast("int")
    return {
        "orders": safe_log1p(F.col("past_orders")) * is_repeat_customer,
        "recent_orders": safe_log1p(F.col("recent_orders")) * is_repeat_customer,
        "came_back": is_repeat_customer,
        "active_days": safe_log1p(active_days),
        "silence": safe_log1p(F.col("last_age")),
        "long_silence": F.least(F.col("last_age") / (HORIZON / DAY), F.lit(2.0)),
        "order_value": safe_log1p(F.col("order_value")),
    }
