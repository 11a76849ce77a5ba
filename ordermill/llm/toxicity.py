"""Score toxicity by running a recurrent network over sliding windows of each text.

The network is trained in a single process on a bounded sample of the labelled documents, which
also limits the model size. Scoring takes one pass over the corpus with no shuffle.

Texts with no words score 0 and are excluded from training. If the labels contain only one class,
all remaining texts get that class as their score. With no labels, they score 0.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import map_slices, iter_slices, value_counts
from ordermill.llm.toxicity_model import ToxicityModel
from ordermill.llm.words import Words, split_casefolded_words, word_ngrams
from ordermill.operators.dedup import deduplicate_by_key

# Maximum document count and text size per class in the training sample.
SAMPLE_ROWS = 2500
SAMPLE_BYTES = 8 * 2**20

# Number of shingle hashes in the bottom-k sketch used to compare sampled texts.
SKETCH_SIZE = 16


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and return each document's `doc_id` and `score`."""
    return docs.select("doc_id", fit_toxicity(docs, labels).alias("score"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> Column:
    """Train the model and return an expression that scores the `text` column of any DataFrame."""
    sample = _deduplicate_sample(
        sample_training_data(docs, labels, sample_rows, sample_bytes, seed)
    )
    sample_labels = sample["label"].to_numpy()
    if len(set(sample_labels)) < 2:
        has_words = F.col("text").rlike(r"[\p{L}\p{N}]")
        return F.when(has_words, float(sample_labels.max(initial=0))).otherwise(0.0)
    words = Words.joined(
        [
            split_casefolded_words(sample["text"][chunk])
            for chunk in iter_slices(sample["text"])
        ]
    )
    model = ToxicityModel.train(words, sample_labels, seed=seed)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(map_slices(model.score, texts))

    return toxicity("text")


def sample_training_data(
    docs: DataFrame, labels: DataFrame, rows: int, size: int, seed: int
) -> pa.Table:
    """Sample `text` and `label` for up to `rows` untruncated documents and `size` bytes per class.

    Sampling order depends only on the ids and the seed. Documents are deduplicated by `doc_id`.
    """
    matched_labels = labels.select(
        "doc_id", "label", F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    ).join(docs.select("doc_id"), "doc_id", "left_semi")
    clean, toxic = (
        matched_labels.filter(F.col("label") == label).orderBy("draw").limit(rows)
        for label in (0, 1)
    )
    candidates = (
        docs.select("doc_id", "text")
        .filter(F.octet_length("text") <= size)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw")
    )
    sample = (
        deduplicate_by_key(candidates, ["doc_id"], ["text"])
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= size)
    )
    return sample.select("draw", "text", "label").toArrow().sort_by("draw")


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop empty texts and near-duplicates of earlier texts with the same label.

    Many copies of one toxic text would make all of its words look toxic.
    """
    seen: set[tuple[int, int]] = set()
    keep_mask = []
    for chunk in iter_slices(sample["text"]):
        words = split_casefolded_words(sample["text"][chunk])
        shingles, offsets = word_ngrams(words.hashes(), words.bounds, 5)
        for label, start, end in zip(
            sample["label"][chunk].to_pylist(), offsets, offsets[1:]
        ):
            min_hashes = value_counts(shingles[start:end])[0][:SKETCH_SIZE]
            sketch = {(label, shingle) for shingle in min_hashes.tolist()}
            keep_mask.append(2 * len(sketch & seen) < len(sketch))
            seen |= sketch
    return sample.filter(pa.array(keep_mask, pa.bool_()))
