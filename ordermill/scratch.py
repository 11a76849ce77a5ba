"""Materialize intermediate results to shared storage so that they survive executor loss.

Writing them as Parquet truncates the lineage, enables column pruning downstream, and gives Spark
accurate size statistics for deciding whether to broadcast one side of a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.session import parquet_writer
from ordermill.sources import files

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scope` or the application exits."""
    scope_folder = _enclosing_folder.get()
    folder = files.join(
        scope_folder or shared_folder(spark), f"ordermill-{uuid4().hex}"
    )
    file_system, path = files.resolve(spark, folder)
    file_system.mkdirs(path)
    if scope_folder is None:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results created inside the block."""
    scope_folder = create_scratch_folder(spark)
    token = _enclosing_folder.set(scope_folder)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        file_system, path = files.resolve(spark, scope_folder)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame backed by the stored result."""
    spark = rows.sparkSession
    folder = files.join(create_scratch_folder(spark), "rows")
    parquet_writer(rows).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get
