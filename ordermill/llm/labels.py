"""Fold assignment, training label selection and prediction output for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5
HELD_OUT_FOLD = 0


def assign_fold() -> Column:
    """Assign each document a deterministic fold by hashing its `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, excluding the held-out fold.

    Rows with a null id or a label other than 0 or 1 are dropped. Duplicate ids are resolved by
    majority vote, with ties going to 1.
    """
    valid_labels = labels.filter(
        (assign_fold() != HELD_OUT_FOLD) & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        (F.avg(label_col) >= 0.5).cast("int").alias("label")
    )


def to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    """Return `doc_id`, `held_out` (false for null ids), `score` and `predicted` (1 or 0)."""
    return scored.select(
        "doc_id",
        assign_fold().eqNullSafe(HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
