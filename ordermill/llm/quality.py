"""A quality classifier: calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting needs
only the normal equations, which are accumulated per partition over the labelled rows without
sampling. Each fold is scored by a model trained on the other folds, and isotonic regression on
these out-of-fold scores maps a ridge score to the probability that a document is high quality.

Documents with no words score 0 and are excluded from training. If there are no usable labels, all
other documents score 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import from_matrix, to_matrix
from ordermill.llm.labels import NUM_FOLDS, assign_fold
from ordermill.llm.text_statistics import STATISTICS, text_statistics
from ordermill.scratch import materialize

# Documents scoring below this threshold are rejected.
KEEP_THRESHOLD = 0.3

# Number of ridge score bins between 0 and 1, excluding the underflow and overflow bins.
CALIBRATION_BINS = 1000

# Standard deviation floor, so scaling does not amplify near-constant statistics.
MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, feature_count: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), feature_count)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        cosines = np.cos(stats @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, stats: Column | str) -> Column:
        """Return the probability that a document is high quality, given its `text_statistics`."""

        @F.arrow_udf("double")
        def predict_quality(rows: pa.Array) -> pa.Array:
            stats_matrix = to_matrix(rows, len(STATISTICS))
            ridge_scores = self.features(stats_matrix) @ self.weights
            has_words = stats_matrix[:, 0] > 0
            return pa.array(
                np.interp(ridge_scores, self.knots, self.probabilities) * has_words
            )

        return predict_quality(stats)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and return each document's `doc_id` and `score`."""
    doc_stats = measure(docs)
    score = fit_quality(doc_stats, labels).score("statistics")
    return doc_stats.select("doc_id", score.alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least `min_score`, without shuffling their text."""
    model = fit_quality(measure(docs), labels)
    return docs.filter(model.score(text_statistics("text")) >= min_score)


def measure(docs: DataFrame) -> DataFrame:
    """Compute and materialize each document's `statistics` alongside its `doc_id`."""
    return materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )


def fit_quality(
    doc_stats: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all labelled rows. `bandwidth` is the kernel width in standard deviations."""
    examples = materialize(
        doc_stats.filter(F.col("statistics")[0] > 0)
        .join(labels.select("doc_id", "label"), "doc_id")
        .select("statistics", "label", assign_fold().alias("fold"))
    )
    stddev_exprs = [
        F.greatest(F.stddev_pop(F.col("statistics")[index]), F.lit(MIN_STDDEV))
        for index in range(len(STATISTICS))
    ]
    num_examples, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
    feature_map = FourierFeatures.draw(
        bandwidth * np.array(stddevs), feature_count, seed
    )
    if num_examples == 0:
        return QualityModel(
            feature_map, np.zeros(feature_count + 1), np.zeros(1), np.ones(1)
        )
    fold_sums = _normal_equations(examples, feature_map)
    total_sums = fold_sums.sum(axis=0)
    oof_weights = np.array(
        [_solve_ridge(total_sums - held_out, penalty) for held_out in fold_sums]
    )
    calibration_curve = fit_isotonic(
        *_compute_calibration_bins(examples, feature_map, oof_weights)
    )
    return QualityModel(
        feature_map, _solve_ridge(total_sums, penalty), *calibration_curve
    )


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix `X.T @ X`, with `X.T @ y` appended as the last column."""
    dim = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, NUM_FOLDS, dim + 1))
        for batch in batches:
            features = feature_map(to_matrix(batch["statistics"], len(STATISTICS)))
            rows = np.column_stack([features, batch["label"].to_numpy()])
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[:, fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch(
            {"row": np.arange(dim), "sums": from_matrix(sums.reshape(dim, -1))}
        )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = to_matrix(partials["sums"], NUM_FOLDS * (dim + 1)).sum(
            axis=0, keepdims=True
        )
        return pa.table({"row": partials["row"][:1], "sums": from_matrix(sums)})

    schema = "row long, sums array<double>"
    totals = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_partial_sums, schema)
    )
    sums = to_matrix(totals.toArrow().sort_by("row")["sums"], NUM_FOLDS * (dim + 1))
    return sums.reshape(dim, NUM_FOLDS, dim + 1).swapaxes(0, 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _compute_calibration_bins(
    examples: DataFrame, feature_map: FourierFeatures, oof_weights: np.ndarray
) -> np.ndarray:
    """Return each bin's mean out-of-fold score, mean label and row count, in ascending order."""

    @F.arrow_udf("double")
    def predict_out_of_fold(stats: pa.Array, folds: pa.Array) -> pa.Array:
        features = feature_map(to_matrix(stats, len(STATISTICS)))
        return pa.array(np.einsum("ij,ij->i", features, oof_weights[folds.to_numpy()]))

    bins = (
        examples.select(
            "label", predict_out_of_fold("statistics", "fold").alias("score")
        )
        .groupBy(F.width_bucket("score", F.lit(0.0), F.lit(1.0), CALIBRATION_BINS))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    return np.array(sorted(bins.collect()))[:, 1:].T


def fit_isotonic(
    scores: np.ndarray, outcomes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators. `scores` must be ascending."""
    pools: list[tuple[float, float, int]] = []
    for outcome, weight in zip(outcomes, weights):
        total, num_points = outcome * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, num_points = np.add((total, weight, num_points), pools.pop())
        pools.append((total, weight, num_points))
    totals, weights, num_points = np.array(pools).T
    return scores, np.repeat(np.clip(totals / weights, 0, 1), num_points.astype(int))
