"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import scratch
from ordermill.session import unless_set
from ordermill.sources import files

Arguments = ParamSpec("Arguments")
Operator = Callable[Concatenate[DataFrame, Arguments], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a join key from `doc_id` and a `variant` hash that distinguishes texts sharing an id.

    The key is a struct, so it matches in joins even when the id is null.
    """
    text_hash = F.xxhash64("text").alias("variant")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "key"
    )


KEY_TYPE = "struct<doc_id: long, variant: long>"


def with_group_aggregates(
    df: DataFrame, key: str | list[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row of a materialized DataFrame. Keys must not be null.

    The aggregates are combined map-side and then materialized. Both sides of the join therefore
    come straight from a shuffle, which lets adaptive execution split a hot key over many tasks.
    """
    agg_df = df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return df.join(scratch.materialize(agg_df), key)


def keeps_only_result(operator: Operator) -> Operator:
    """Run a multi-step operator eagerly, materialize its result and delete its intermediate data.

    Each step ends in a materialized table, so its shuffle files can be cleaned up as well.
    """

    @wraps(operator)
    def wrapper(
        df: DataFrame, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        spark = df.sparkSession
        result_path = files.join(scratch.create_scratch_folder(spark), "rows")
        with scratch.scope(spark), unless_set(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            result = operator(df, *args, **kwargs)
            result.write.parquet(result_path)
        return spark.read.schema(result.schema).parquet(result_path)

    return wrapper
