"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import safe_log1p
from ordermill.models.parameters import load_parameters, save_parameters
from ordermill.sources.warehouse import Warehouse

MEASURES = ("recency_days", "total_orders", "total_sales")
NUM_SEGMENTS = 5
SEED = 11


class CustomerSegments:
    """K-means on the log-transformed, standardized measures from `purchase_profiles`."""

    def __init__(self, warehouse: Warehouse):
        self._parameters = warehouse.table("customer_segments")

    def train(self, profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> None:
        """Fit and save the centroids and scaling parameters. Segment 0 has the highest spend."""
        log_features = {name: safe_log1p(F.col(name)) for name in MEASURES}
        num_customers, *moments = profiles.agg(
            F.count("*"),
            *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features.values()],
        ).first()
        scaling = {
            name: (mean or 0.0, std or 1.0)
            for name, (mean, std) in zip(MEASURES, moments)
        }
        centroids = [[0.0] * len(MEASURES)]
        if num_customers:
            features_df = profiles.select(
                array_to_vector(F.array(*_standardize_features(scaling))).alias(
                    "features"
                )
            )
            model = KMeans(k=num_segments, seed=SEED).fit(features_df)
            centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids.sort(key=lambda centroid: -centroid[MEASURES.index("total_sales")])
        save_parameters(self._parameters, {"scaling": scaling, "centres": centroids})

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign existing or new customers to the segment with the nearest saved centroid."""
        parameters = load_parameters(self._parameters)
        features = _standardize_features(parameters["scaling"])
        distances = [
            F.struct(
                sum((x - c) ** 2 for x, c in zip(features, centroid)).alias("distance"),
                F.lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(parameters["centres"])
        ]
        return profiles.withColumn(
            "segment", F.array_min(F.array(*distances))["segment"]
        )


def _standardize_features(scaling: dict[str, tuple[float, float]]) -> list[Column]:
    return [
        (safe_log1p(F.col(name)) - mean) / std for name, (mean, std) in scaling.items()
    ]
