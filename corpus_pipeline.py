"""Corpus pipeline: filter, deduplicate, decontaminate, mix and encode documents as token ids.

Each stage takes the session, the previous stage's output, and the corpus directory, which
contains `labels` and `benchmark`. All but the last return input rows unmodified. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import decontamination, jaccard, quality, queries
from ordermill.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words."""
    return quality.drop_low_quality(docs, queries.read_labels(spark, sf_dir, "quality"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times."""
    return queries.plan_standard_mix(docs).documents()


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each row's position, length and checksum."""
    return queries.stored_token_digests(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`, materializing each intermediate result as Parquet.

    Token files are written to `output`, or to a shared directory scoped to the application.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *selection_stages, (_, final_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, output)
