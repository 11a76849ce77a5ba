"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.schemas import LINE_NO


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `n` rows
    per key regardless of skew. Null keys are treated as equal.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str] = (LINE_NO,),
) -> DataFrame:
    """Keep the first row per key, in export line order by default."""
    return top_n_per_key(df, key_cols, order_by, 1, "_place").drop("_place")
