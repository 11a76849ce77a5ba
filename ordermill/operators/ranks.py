"""Exact ranking and pagination for tables of any size, without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ordered import OrderedRows, RunningAggregate, sum_before
from ordermill.scratch import materialize

# Default and maximum number of rows per page.
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100

# Pages ending within this many rows use a top-k, which sends k rows per partition to one task.
MAX_SHALLOW_PAGE_ROWS = 1000

# `monotonically_increasing_id` stores the per-partition row index in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 2**33


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return F.monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by `order_by`, using one range shuffle."""
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": F.spark_partition_id(), rank_col: row_index_in_partition()}
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    start_ranks = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=1)
    )
    start_rank = F.from_json(F.lit(json.dumps(start_ranks)), "array<bigint>")[
        F.col("_slice")
    ]
    return indexed_df.withColumn(rank_col, start_rank + F.col(rank_col)).drop("_slice")


def validate_page_size(page_size: int) -> None:
    """Raise `ValueError` if the page size is outside the allowed range."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page: int, page_size: int
) -> DataFrame:
    """Return the given 1-based page of rows sorted by `order_by`. Pages past the end are empty."""
    validate_page_size(page_size)
    if page < 1:
        raise ValueError(f"page must be at least 1, not {page}")
    offset = (page - 1) * page_size
    if offset + page_size <= MAX_SHALLOW_PAGE_ROWS:
        return df.orderBy(*order_by).offset(offset).limit(page_size)
    is_on_page = F.col("_rank").between(offset + 1, offset + page_size)
    return (
        with_global_row_number(df, order_by, "_rank")
        .filter(is_on_page)
        .orderBy("_rank")
        .drop("_rank")
    )


def rank_distinct_values(
    counts_df: DataFrame,
    group: Sequence[str],
    value: str,
    **running_aggs: RunningAggregate,
) -> DataFrame:
    """Rank the distinct values within each group, as the basis for exact quantiles.

    `counts_df` has one row per group and value, with its frequency in `rows`. Group keys must be
    low-cardinality and non-null. Adds `rows_before` (the number of rows with a smaller value),
    `group_rows` (the group size) and any `running_aggs`.
    """
    ordered = OrderedRows.of(counts_df, group, [value])
    ranked_df = ordered.with_running(
        rows_before=sum_before(F.col("rows")), **running_aggs
    ).rows
    group_sizes_df = ordered.rows.groupBy(*group).agg(F.sum("rows").alias("group_rows"))
    if not group:
        return ranked_df.withColumn("group_rows", group_sizes_df.scalar())
    return ranked_df.join(materialize(group_sizes_df), list(group))


def value_at_rank(value: Column, rank: Column) -> Column:
    """Aggregate the output of `rank_distinct_values` to the value at the 1-based `rank`."""
    rows_before = F.col("rows_before")
    return F.max(
        F.when((rows_before < rank) & (rank <= rows_before + F.col("rows")), value)
    )
