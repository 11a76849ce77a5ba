"""Fitted model parameters and their persistence."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.scratch import materialize_with_metrics
from ordermill.sources.warehouse import StoredTable

# A small L2 penalty keeps the fit well defined when features are constant or collinear.
RIDGE = 1e-4


def save_parameters(table: StoredTable, parameters: dict[str, Any]) -> None:
    """Overwrite `table` with a single row containing the parameters as JSON."""
    single_row_df = table.spark.range(0, 1, numPartitions=1)
    table.store(single_row_df.select(F.lit(json.dumps(parameters)).alias("parameters")))


def load_parameters(table: StoredTable) -> dict[str, Any]:
    """Load the parameters written by `save_parameters`."""
    return json.loads(table.read().first().parameters)


@dataclass(frozen=True)
class LinearScore:
    """A linear or logistic model, fitted with MLlib and scored with a column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: dict[str, Column], label: Column, family: str
    ) -> LinearScore:
        """Fit on the labeled rows; `family` is gaussian or binomial."""
        training_df, metrics = materialize_with_metrics(
            df.select(
                F.array(*features.values()).cast("array<double>").alias("features"),
                label.cast("double").alias("label"),
            ).dropna(),
            rows=F.count("*"),
        )
        if metrics["rows"] == 0:
            return cls(0.0, {})
        model = GeneralizedLinearRegression(family=family, regParam=RIDGE).fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, table: StoredTable) -> LinearScore:
        """Load the model from `table`."""
        return cls(**load_parameters(table))

    def save(self, table: StoredTable) -> None:
        """Save the model, overwriting `table`."""
        save_parameters(table, asdict(self))

    def value(self, features: dict[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: dict[str, Column]) -> Column:
        """Return the predicted probability for a binomial model."""
        return 1 / (1 + F.exp(-self.value(features)))
