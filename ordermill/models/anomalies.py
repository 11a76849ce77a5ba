"""Rank orders for review by how anomalous their prices, freight, payments and timing are.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012), which is unsupervised and
non-parametric. That matters here: most orders are paid exactly, so the payment gap has no spread.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import null_to_zero
from ordermill.functions.times import HOUR, elapsed
from ordermill.operators.ranks import with_global_row_number
from ordermill.operators.skew import HotKeys, salted_join
from ordermill.plans.delivery import STAGES
from ordermill.plans.ledger import order_ledger
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import ITEMS, LINE_NO
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

# Histogram bin width. Measures are log-scaled, so each has at most a few hundred bins.
BIN_WIDTH = 0.5

# Pseudo-count that shrinks a product's expected price toward the seller mean, and that toward the
# global mean. It is small because prices vary far more between products than within one product.
PRIOR_SALES = 0.1


def _safe_log(value: Column) -> Column:
    """Apply a signed log1p transform, which is also defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))


def order_measures(exports: Exports) -> DataFrame:
    """Return one row per order with its id and scoring measures. Missing measures are null."""
    amount_due = F.col("price_total") + F.col("freight_total")
    stage_durations = {
        f"{stage}_time": _safe_log(elapsed(*map(F.col, time_cols), HOUR))
        for stage, time_cols in STAGES.items()
    }
    measures = {
        "item_price": F.col("item_price"),
        "order_value": _safe_log(amount_due),
        "freight_share": _safe_log(F.col("freight_total"))
        - _safe_log(F.col("price_total")),
        "payment_gap": _safe_log(F.col("paid")) - _safe_log(amount_due),
        "item_count": _safe_log(F.col("item_count")),
        "payment_count": _safe_log(F.col("payment_count")),
        **stage_durations,
    }
    return (
        order_ledger(exports, customer=False)
        .join(_price_deviations(exports), "order_id", "left")
        .select("order_id", *[value.alias(name) for name, value in measures.items()])
    )


def _price_deviations(exports: Exports) -> DataFrame:
    """Return each order's largest absolute log-price deviation from a smoothed leave-one-out mean."""
    items, metrics = materialize_with_metrics(
        deduplicate_export(exports, ITEMS)
        .dropna(subset="price")
        .withColumn("price", _safe_log(F.col("price")))
        .select(LINE_NO, "order_id", "product_id", "seller_id", "price"),
        price=F.avg("price"),
    )
    estimates = items.withColumn("usual", F.lit(metrics["price"]).cast("double"))
    for key in ("seller_id", "product_id"):
        totals = items.groupBy(key).agg(
            F.sum("price").alias("sum"), F.count("*").alias("sales")
        )
        other_sum = null_to_zero(F.col("sum") - F.col("price"))
        other_count = null_to_zero(F.col("sales") - 1)
        expected_price = (other_sum + PRIOR_SALES * F.col("usual")) / (
            other_count + PRIOR_SALES
        )
        estimates = (
            salted_join(
                estimates,
                materialize(totals),
                key,
                "left",
                HotKeys(items, key).by(LINE_NO),
            )
            .withColumn("usual", expected_price)
            .drop("sum", "sales")
        )
    deviation = F.abs(F.col("price") - F.col("usual"))
    return estimates.groupBy("order_id").agg(F.max(deviation).alias("item_price"))


def _bin_index(value: Column) -> Column:
    return F.rint(value / BIN_WIDTH).cast("int")


class OrderAnomalyModel:
    """Persisted histograms of `order_measures`, with a surprisal score for each bin."""

    def __init__(self, warehouse: Warehouse):
        self._histograms = warehouse.table("order_anomaly_model")

    def train(self, measures: DataFrame) -> None:
        """Fit the histograms and overwrite the stored model.

        A bin's surprisal is -ln of the fraction of orders in bins with an equal or lower count.
        """
        measure_window = Window.partitionBy("measure")
        cumulative_orders = F.sum("orders").over(measure_window.orderBy("orders"))
        self._histograms.store(
            measures.unpivot("order_id", None, "measure", "value")
            .dropna()
            .groupBy("measure", _bin_index(F.col("value")).alias("bin"))
            .agg(F.count("*").alias("orders"))
            .withColumn(
                "surprise",
                F.log(F.sum("orders").over(measure_window) / cumulative_orders),
            )
        )

    def score(self, measures: DataFrame) -> DataFrame:
        """Return each order's total surprisal, top contributing measure and review rank."""
        histograms = (
            self._histograms.read()
            .groupBy("measure")
            .agg(
                F.collect_list(F.struct("bin", "surprise")).alias("bins"),
                F.log1p(F.sum("orders")).alias("never_seen"),
            )
            .collect()
        )
        surprisals = {name: F.lit(0.0) for name in measures.drop("order_id").columns}
        for name, bins, unseen_score in histograms:
            scores_by_bin = F.from_json(
                F.lit(json.dumps(dict(bins))), "map<string,double>"
            )
            bin_score = F.try_element_at(
                scores_by_bin, _bin_index(F.col(name)).cast("string")
            )
            surprisals[name] = F.coalesce(
                bin_score, F.when(F.isnull(name), 0.0).otherwise(unseen_score)
            )

        contributions = [
            F.struct(F.col(n).alias("size"), F.lit(n).alias("name")) for n in surprisals
        ]
        score = sum(map(F.col, surprisals))
        scored = measures.withColumns(surprisals).select(
            "order_id",
            score.alias("anomaly_score"),
            F.when(score > 0, F.greatest(*contributions)["name"]).alias("main_reason"),
        )
        return with_global_row_number(
            scored, [F.desc("anomaly_score"), "order_id"], "review_rank"
        )
