"""Skew-aware joins that distribute the rows of hot keys across tasks.

Adaptive query execution only handles a skewed join when both sides come directly from a shuffle.
Most joins here have a deduplicated or aggregated side, so hot keys are detected by sampling and
salted explicitly. Sampling only affects partitioning, never the join result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.scratch import materialize

# Bytes to sample per shuffle partition, roughly a thousand rows.
SAMPLE_BYTES_PER_PARTITION = 128 * 2**10
SAMPLE_SEED = 17

# Keys with fewer occurrences in the sample may be sampling noise.
MIN_SAMPLE_OCCURRENCES = 10

# Maximum size of a hot key's salt bucket, as a fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 0.25

# Spark re-evaluates broadcasts using runtime sizes, which can be this many times the file size.
DECOMPRESSION_FACTOR = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a stored table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether `rows` fits so many `times` into `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return times * estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


class KeySample:
    """A lazily computed sample of a table's key columns, which must all have the same type.

    Pass a materialized table rather than an expensive plan, since sampling adds an extra scan.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = keys
        self._sampling = Lock()

    def parts(self, key: str) -> dict[Any, int]:
        """Return the number of salt buckets for each hot value of `key`, including null."""
        with self._sampling:
            return self._parts[key]

    @cached_property
    def _parts(self) -> dict[str, dict[Any, int]]:
        bucket_counts: dict[str, dict[Any, int]] = {key: {} for key in self.keys}
        if fits_broadcast(self.table):
            return bucket_counts
        num_partitions = int(
            self.table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_buckets = math.ceil(num_partitions / HOT_KEY_PARTITION_FRACTION)
        sample_bytes = SAMPLE_BYTES_PER_PARTITION * num_partitions
        fraction = sample_bytes / max(estimate_size_bytes(self.table), sample_bytes)
        value_counts = (
            self.table.select(*self.keys)
            .sample(fraction, SAMPLE_SEED)
            .select(F.posexplode(F.array(*self.keys)).alias("column", "value"))
            .groupingSets([("column", "value"), ()], "column", "value")
            .agg(F.count("*").alias("sightings"))
            .filter(F.col("sightings") >= MIN_SAMPLE_OCCURRENCES)
            .orderBy(F.isnotnull("column"), F.desc("sightings"))
            .take(len(self.keys) * max_buckets + 1)
        )
        for key_index, value, occurrences in value_counts[1:]:
            buckets_needed = (
                max_buckets * occurrences * len(self.keys) / value_counts[0].sightings
            )
            if buckets_needed > 1:
                value = bytes(value) if isinstance(value, bytearray) else value
                bucket_counts[self.keys[key_index]][value] = 2 ** math.ceil(
                    math.log2(buckets_needed)
                )
        return bucket_counts


class HotKeys:
    """The values of a key column that are too frequent to process in a single task.

    Multiple columns can share a `sample`. Null counts as a key value unless `nulls` is False.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        sample: KeySample | None = None,
        nulls: bool = True,
    ):
        self.key = key
        self._sample = sample or KeySample(table, [key])
        self._nulls = nulls

    @property
    def parts(self) -> dict[Any, int]:
        """The number of salt buckets for each hot value."""
        bucket_counts = self._sample.parts(self.key)
        return {
            value: n
            for value, n in bucket_counts.items()
            if self._nulls or value is not None
        }

    def __bool__(self) -> bool:
        return bool(self.parts)

    def by(self, salt_col: str) -> SaltSpec:
        """Return a spec that salts hot keys by `salt_col`, which should vary within each key."""
        return SaltSpec(self, salt_col)


@dataclass(frozen=True)
class SaltSpec:
    """Salting for one side of a join. The salt is a hash, so task retries are deterministic."""

    hot: HotKeys
    column: str

    def __bool__(self) -> bool:
        return bool(self.hot)

    def part_count(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        key = F.col(self.hot.key)
        values_by_bucket_count = defaultdict(list)
        for value, num_buckets in self.hot.parts.items():
            if value is not None:
                values_by_bucket_count[num_buckets].append(value)
        bucket_count_expr = F.when(key.isNull(), self.hot.parts.get(None, 1))
        for num_buckets, values in values_by_bucket_count.items():
            bucket_count_expr = bucket_count_expr.when(key.isin(values), num_buckets)
        return bucket_count_expr.otherwise(1)

    def part(self) -> Column:
        """Return the salt bucket assigned to each row."""
        return F.pmod(F.hash(self.column), self.part_count())


def explode_part_indices(num_buckets: Column) -> Column:
    """Replicate each row once per salt bucket, with a 0-based bucket index."""
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    left_spread: SaltSpec | None = None,
    right_spread: SaltSpec | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of either side.

    Salting is skipped when the right side is small enough that Spark is certain to broadcast it.
    `right_spread` supports only inner and left joins, and its hot keys must all occur in `right`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right, times=DECOMPRESSION_FACTOR):
        return left.join(right, join_keys, how)
    if left_spread:
        left = left.withColumn("_left_part", left_spread.part())
        right = right.withColumn(
            "_left_part", explode_part_indices(left_spread.part_count())
        )
        join_keys.append("_left_part")
    if not right_spread:
        return left.join(right, join_keys, how).drop("_left_part")

    # A replicated left row matches in at least one bucket, so its unmatched replicas are dropped.
    num_replicas = F.when(F.col(right_spread.hot.key).isNull(), 1).otherwise(
        right_spread.part_count()
    )
    left = left.withColumn("_right_part", explode_part_indices(num_replicas))
    right = right.withColumns(
        {"_right_part": right_spread.part(), "_matched": F.lit(True)}
    )
    return (
        left.join(right, [*join_keys, "_right_part"], how)
        .filter(F.col("_matched") | (num_replicas == 1))
        .drop("_left_part", "_right_part", "_matched")
    )


def split_skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str,
    left_spread: SaltSpec,
    right_spread: SaltSpec,
) -> DataFrame:
    """Union a `salted_join` of the hot keys with a regular join of the remaining keys.

    This scans both sides twice, but avoids reshuffling a side already partitioned by the join key.
    """
    if not left_spread and not right_spread:
        return left.join(right, on, how)
    is_hot = F.greatest(left_spread.part_count(), right_spread.part_count()) > 1
    hot_joined_df = salted_join(
        left.filter(is_hot), right.filter(is_hot), on, how, left_spread, right_spread
    )
    return (
        left.filter(~is_hot)
        .join(right.filter(~is_hot), on, how)
        .unionByName(hot_joined_df)
    )


def repartition_unless_skewed(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Repartition by the key unless it is skewed, so downstream steps can reuse one shuffle.

    Skewed data keeps its partitioning, and each step partially aggregates it before shuffling.
    """
    return df if hot_keys else df.repartition(hot_keys.key)


def with_key_totals(
    df: DataFrame, key: str, salt_spec: SaltSpec | None, **aggs: Column
) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    Uses a window if there are no hot keys, and an aggregation plus a salted join otherwise.
    """
    if not salt_spec:
        key_window = Window.partitionBy(key)
        return df.withColumns(
            {name: expr.over(key_window) for name, expr in aggs.items()}
        )
    materialized_df = materialize(df)
    totals_df = materialized_df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return salted_join(materialized_df, totals_df, key, "left", salt_spec)
