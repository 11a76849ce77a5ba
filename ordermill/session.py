"""SparkSession setup for the CLI, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

T = TypeVar("T")

# Performance tuning only. Results do not depend on these settings or on the session time zone.
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Static configs, settable only at startup. They cut planning time, which affects small batches most.
STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster and caller settings take precedence over `TUNING_CONF`."""
    builder = SparkSession.builder.appName("ordermill")
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's compression codec.

    Falls back to the codec in `TUNING_CONF`, because Snappy compresses IDs poorly.
    """
    conf_key = "spark.sql.parquet.compression.codec"
    return df.write.option(
        "compression", df.sparkSession.conf.get(conf_key, TUNING_CONF[conf_key])
    )


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config for the duration of the block, unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
