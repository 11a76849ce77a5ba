"""Operators for change data capture (CDC) feeds with late, out-of-order or duplicate versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.keys import anti_join_keys
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys
from ordermill.schemas import LINE_NO, Source


def is_deletion() -> Column:
    """Return whether a version deletes its key, treating a null `is_deleted` as false."""
    return F.coalesce(F.col("is_deleted"), F.lit(False))


def filter_keyed_rows(df: DataFrame, source: Source) -> DataFrame:
    """Keep rows with a non-null ID. The item or payment number in a composite key may be null."""
    return df.filter(F.col(source.key[0]).isNotNull())


def latest_versions(versions: DataFrame, source: Source) -> DataFrame:
    """Return the latest version per key by `changed_at`, then `change_no`, including deletes."""
    latest_first = [F.desc("changed_at"), F.desc("change_no")]
    return deduplicate_by_key(
        filter_keyed_rows(versions, source), source.key, latest_first
    )


def apply_versions(
    export_df: DataFrame, versions: DataFrame, source: Source
) -> DataFrame:
    """Merge a change feed into an export and return the updated snapshot."""
    return apply_latest_versions(export_df, latest_versions(versions, source), source)


def apply_latest_versions(
    export_df: DataFrame, latest_df: DataFrame, source: Source
) -> DataFrame:
    """Apply one upsert or delete per key, replacing or removing all existing rows for that key.

    `line_no` becomes a two-field struct that sorts upserted rows after all exported rows.
    """
    salt_spec = HotKeys(export_df, source.key[0]).by(LINE_NO)
    unchanged_df = anti_join_keys(export_df, latest_df.select(*source.key), salt_spec)
    upserts_df = latest_df.filter(~is_deletion()).drop("changed_at", "is_deleted")
    line_no = F.struct("_change_no", LINE_NO)
    merged_df = stack(
        [unchanged_df, upserts_df.withColumnRenamed("change_no", "_change_no")]
    )
    return merged_df.withColumn(LINE_NO, line_no).drop("_change_no")
