"""Models that predict delivery time and late delivery at purchase time.

Both models build on each region's baseline delivery time and each seller's additional delay.
These are averaged in log space, which makes them robust to outliers such as a mistyped year.
Features use only data known at purchase: purchase time, estimate, region, sellers and payment type.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import safe_log1p, null_to_zero
from ordermill.functions.times import DAY, elapsed, time_literal
from ordermill.models.parameters import LinearScore
from ordermill.operators.skew import HotKeys, SaltSpec, salted_join
from ordermill.plans.ledger import order_ledger
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import ITEMS
from ordermill.scratch import materialize
from ordermill.session import run_concurrently
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

# Smoothing: shrink each region and seller effect toward the mean with this many pseudo-orders.
PRIOR_ORDERS = 5

# This payment type takes days to clear, which delays the order.
SLOW_PAYMENT = "bank_slip"


@dataclass(frozen=True)
class Shipments:
    """Ledger rows with a `pays_slowly` flag, and the distinct (order, seller) pairs."""

    orders: DataFrame
    sellers: DataFrame
    spreads: dict[str, SaltSpec]

    @classmethod
    def of(cls, exports: Exports) -> Shipments:
        """Build and materialize both DataFrames, since training and scoring share them."""
        slow_payments = exports.order_payments.filter(
            F.col("payment_type") == SLOW_PAYMENT
        )
        orders = (
            order_ledger(exports, items=False, payments=False)
            .join(slow_payments.groupBy("order_id").count(), "order_id", "left")
            .withColumn("pays_slowly", F.isnotnull("count"))
            .drop(
                "count",
                "customer_id",
                "customer_unique_id",
                "approved_at",
                "shipped_at",
            )
        )
        sellers = (
            deduplicate_export(exports, ITEMS)
            .select("order_id", "seller_id")
            .dropna()
            .distinct()
        )
        materialized_orders, materialized_sellers = run_concurrently(
            orders.sparkSession,
            lambda: materialize(orders),
            lambda: materialize(sellers),
        )
        salt_specs = {
            "order_id": HotKeys(materialized_sellers, "order_id").by("seller_id"),
            "seller_id": HotKeys(materialized_sellers, "seller_id").by("order_id"),
        }
        return cls(materialized_orders, materialized_sellers, salt_specs)

    def finished_before(self, cutoff: datetime) -> Shipments:
        """Filter to orders both purchased and delivered before `cutoff`."""
        cutoff_ts = time_literal(cutoff)
        is_finished = (F.col("purchased_at") < cutoff_ts) & (
            F.col("delivered_at") < cutoff_ts
        )
        return replace(self, orders=self.orders.filter(is_finished))

    def bought_from(self, cutoff: datetime) -> Shipments:
        """Filter to orders purchased at or after `cutoff`."""
        return replace(
            self,
            orders=self.orders.filter(F.col("purchased_at") >= time_literal(cutoff)),
        )

    def join_sellers(self, other: DataFrame, key: str) -> DataFrame:
        """Join the (order, seller) pairs to a DataFrame keyed by order or seller."""
        return salted_join(self.sellers, other, key, "inner", self.spreads[key])


class _DeliveryModel(ABC):
    """Base class for models saved as three tables: region effects, seller effects and weights."""

    name: str
    family: str

    def __init__(self, warehouse: Warehouse):
        self._regions, self._sellers, self._weights = (
            warehouse.table(f"{self.name}/{table_name}")
            for table_name in ("regions", "sellers", "weights")
        )

    @abstractmethod
    def _label(self) -> Column:
        """Return the label, which is null for orders excluded from training."""

    @abstractmethod
    def _results(self, model: LinearScore) -> list[Column]:
        """Return the prediction and actual outcome columns."""

    def train(self, shipments: Shipments) -> None:
        """Train on delivered orders and overwrite the saved model."""
        log_days = safe_log1p(F.col("delivery_days"))
        orders = shipments.orders.filter(self._label().isNotNull()).withColumn(
            "days", log_days
        )
        global_mean = orders.agg(F.avg("days")).scalar()
        smoothed_count = F.count("*") + PRIOR_ORDERS
        region_effects = self._regions.store(
            orders.withColumn("typical_days", global_mean)
            .groupBy("region", "typical_days")
            .agg(
                (F.sum(F.col("days") - F.col("typical_days")) / smoothed_count).alias(
                    "region_extra"
                )
            )
        )
        residual = (F.col("days") - F.col("region_days")).alias("extra")
        order_residuals = _with_region_days(orders, region_effects).select(
            "order_id", residual
        )
        seller_effects = self._sellers.store(
            shipments.join_sellers(order_residuals, "order_id")
            .groupBy("seller_id")
            .agg((F.sum("extra") / smoothed_count).alias("seller_extra"))
        )
        enriched_orders = _enrich_orders(
            replace(shipments, orders=orders), region_effects, seller_effects
        )
        LinearScore.fit(
            enriched_orders, _build_features(), self._label(), self.family
        ).save(self._weights)

    def score(self, shipments: Shipments) -> DataFrame:
        """Score all orders with the saved model, even those with no customer, items or payments."""
        enriched_orders = _enrich_orders(
            shipments, self._regions.read(), self._sellers.read()
        )
        return enriched_orders.select(
            "order_id", *self._results(LinearScore.load(self._weights))
        )


class LateDeliveryModel(_DeliveryModel):
    """Logistic regression for the probability that an order arrives after its estimate."""

    name = "late_delivery_model"
    family = "binomial"

    def _label(self) -> Column:
        return (F.col("delivered_at") > F.col("estimated_at")).cast("int")

    def _results(self, model: LinearScore) -> list[Column]:
        probability = model.probability(_build_features())
        return [probability.alias("late_probability"), self._label().alias("is_late")]


class DeliveryDaysModel(_DeliveryModel):
    """Linear regression on log delivery days, which estimates the median rather than the mean."""

    name = "delivery_days_model"
    family = "gaussian"

    def _label(self) -> Column:
        return F.when(F.isnotnull("delivery_days"), safe_log1p(F.col("delivery_days")))

    def _results(self, model: LinearScore) -> list[Column]:
        predicted_days = F.greatest(F.expm1(model.value(_build_features())), F.lit(0.0))
        return [predicted_days.alias("predicted_days"), F.col("delivery_days")]


def _with_region_days(orders: DataFrame, region_effects: DataFrame) -> DataFrame:
    global_mean = null_to_zero(region_effects.agg(F.max("typical_days")).scalar())
    return orders.join(
        region_effects.select("region", "region_extra"), "region", "left"
    ).withColumn("region_days", global_mean + null_to_zero("region_extra"))


def _enrich_orders(
    shipments: Shipments, region_effects: DataFrame, seller_effects: DataFrame
) -> DataFrame:
    """Add region and seller features, using the slowest seller as it determines delivery time."""
    seller_features = (
        shipments.join_sellers(seller_effects, "seller_id")
        .groupBy("order_id")
        .agg(
            F.max("seller_extra").alias("seller_extra"),
            F.count("*").alias("seller_count"),
        )
    )
    return _with_region_days(shipments.orders, region_effects).join(
        seller_features, "order_id", "left"
    )


def _build_features() -> dict[str, Column]:
    expected_days = F.greatest(
        F.expm1(F.col("region_days") + null_to_zero("seller_extra")), F.lit(0.0)
    )
    promised_days = F.coalesce(
        elapsed(F.col("purchased_at"), F.col("estimated_at"), DAY), 2 * expected_days
    )
    return {
        "region_days": F.col("region_days"),
        "expected_days": safe_log1p(expected_days),
        "promised_days": safe_log1p(promised_days),
        "sellers": safe_log1p(F.col("seller_count")),
        "slow_payment": F.col("pays_slowly").cast("int") * 10 / (10 + expected_days),
    }
