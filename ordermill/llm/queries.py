"""Queries that run each corpus operator on a full table with its standard settings.

The corpus folder contains `documents`, `labels`, `benchmark` and `pages`, each as `<name>.parquet`.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import scratch
from ordermill.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language,
    licenses,
    main_text,
    mixing,
    quality,
    token_files,
    toxicity,
)
from ordermill.llm.labels import training_labels, to_predictions
from ordermill.llm.language_model import fit_language_model
from ordermill.sources import files

TOXICITY_THRESHOLD = 0.5

# Weights are assigned round-robin to the sorted sources. The scale is the target size of the mix
# as a multiple of the corpus word count.
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_REPEATS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read the training labels for `label_col`."""
    return training_labels(read_table(spark, folder, "labels"), label_col)


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of the documents by `source` using the standard settings."""
    return mixing.plan_mix(
        docs,
        F.array("source"),
        lambda sources: dict(zip(sources, cycle(MIX_WEIGHTS))),
        MIX_SCALE,
        MIX_MAX_REPEATS,
    )


def stored_token_digests(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum.

    `output_dir` defaults to a shared scratch folder, and `tokenizer_dir` defaults to the
    `TOKENIZER_DIR` environment variable.
    """
    output_dir = output_dir or scratch.create_scratch_folder(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(docs, output_dir, tokenizer_path, EOS_TOKEN_ID)
    return token_files.read_tokens(docs.sparkSession, output_dir).select(
        "doc_id",
        "start",
        F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return jaccard.jaccard_components(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "toxic")
    return to_predictions(toxicity.toxicity_scores(docs, labels), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high-quality training data."""
    docs = read_table(spark, folder, "documents")
    labels = read_labels(spark, folder, "quality")
    return to_predictions(quality.quality_scores(docs, labels), quality.KEEP_THRESHOLD)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language with a model trained on the documents' language labels."""
    model = fit_language_model(read_table(spark, folder, "documents"))
    return language.identify_languages(read_table(spark, folder, "pages"), model)


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write packed token files and return each document's offset, token count and checksum."""
    return stored_token_digests(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which one."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return (
        plan_standard_mix(read_table(spark, folder, "documents"))
        .decisions()
        .drop("taken_for")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication, ignoring whitespace changes."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
