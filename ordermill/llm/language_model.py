"""A character n-gram model for language identification, trained on a labelled corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    from_matrix,
    map_slices,
    offsets_to_row_indices,
    iter_slices,
)
from ordermill.llm.words import (
    HASH_MULTIPLIER,
    Words,
    character_ngrams,
    split_casefolded_words,
)

NGRAM_ORDERS = (2, 3, 4)

# Width of the n-gram feature hash. Together with MAX_LANGUAGES, this bounds the model size.
HASH_BITS = 16
MAX_LANGUAGES = 256

# Interpolation weight of the distribution pooled across all languages.
SMOOTHING = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams. `languages` is sorted."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, text: Column | str) -> Column:
        """Return per-language likelihoods, scaled to sum to 1. Uniform if the text has no words."""

        @F.arrow_udf("array<double>")
        def likelihoods(texts: pa.Array) -> pa.Array:
            return from_matrix(map_slices(self._likelihoods, texts))

        return likelihoods(text)

    def _likelihoods(self, texts: pa.Array) -> np.ndarray:
        words = split_casefolded_words(texts)
        buckets, vocab_indices = _hash_ngrams(words)
        row_indices = offsets_to_row_indices(words.bounds)
        log_probs = np.zeros((len(texts), len(self.languages)))
        for lang_index, ngram_log_probs in enumerate(self.log_probabilities):
            word_log_probs = np.bincount(vocab_indices, ngram_log_probs[buckets])[
                words.indices
            ]
            log_probs[:, lang_index] = np.bincount(
                row_indices, word_log_probs, len(texts)
            )
        # Each byte appears in sum(NGRAM_ORDERS) overlapping n-grams, so rescale to count it once.
        likelihoods = np.exp(
            (log_probs - log_probs.max(axis=1, keepdims=True)) / sum(NGRAM_ORDERS)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of `text` per `lang`, ignoring rows with a null `lang`."""
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in language_rows))
    shape = (len(languages), 2**HASH_BITS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for words in (
                    split_casefolded_words(texts[chunk]) for chunk in iter_slices(texts)
                ):
                    buckets, vocab_indices = _hash_ngrams(words)
                    occurrences = np.bincount(words.indices)[vocab_indices]
                    counts[languages.index(language)] += np.bincount(
                        buckets, occurrences, shape[1]
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partition_counts = labelled.mapInArrow(count_ngrams, "cell long, count double")
    totals = (
        partition_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    probs = np.zeros(shape)
    probs.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
    pooled = probs.sum(axis=0) / max(len(languages), 1) + 1e-12
    smoothed = (1 - SMOOTHING) * probs + SMOOTHING * pooled
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and vocabulary index for each n-gram of the distinct words."""
    ngrams, offsets = character_ngrams(words.spellings, NGRAM_ORDERS)
    buckets = ngrams.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - HASH_BITS)
    return buckets.view(np.int64), offsets_to_row_indices(offsets)
