"""Feature extraction, scoring and training for the toxicity model.

Each word's embedding is concatenated with its pooled character n-gram embeddings, so the model
recognises unseen spellings of known insults. A text's score is the maximum over its word windows.
Labels apply to whole texts, so training alternates between selecting each text's highest-scoring
window and fitting on those windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ordermill.llm import recurrent
from ordermill.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    offsets_to_row_indices,
    ranges,
)
from ordermill.llm.words import (
    Words,
    character_ngrams,
    split_casefolded_words,
    term_frequencies,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 16
CHAR_NGRAM_ORDERS = (3, 4, 5)
EMBEDDING_SIZE = 8
HIDDEN_UNITS = 12

# Minimum training frequency for a word or character n-gram to get its own embedding.
MIN_OCCURRENCES = 3

# Probability that a text is labelled toxic with no evidence in its highest-scoring window.
# Modelling this label noise keeps the network from learning spurious features from such windows.
UNEXPLAINED = 0.1

WORD_BATCH_SIZE = 2**14
SCORING_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64
NETWORK_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per key and a final zero row for out-of-vocabulary keys."""

    keys: np.ndarray
    vectors: np.ndarray

    @classmethod
    def start(
        cls, keys: np.ndarray, counts: np.ndarray, rng: np.random.Generator
    ) -> Embedding:
        """Initialise small random vectors with a toxicity prior in the first dimension.

        The prior measures how far the Wilson lower bound of a key's toxic rate exceeds the base
        rate. Without it, the network memorises a few hundred texts before it generalises.
        `counts` has two rows: occurrences in toxic texts and occurrences in all texts.
        """
        base_rate = counts[0].sum() / counts[1].sum()
        in_vocabulary = counts[1] >= MIN_OCCURRENCES
        (toxic, total), z = counts[:, in_vocabulary], 3.0
        margin = z * np.sqrt(toxic * (total - toxic) / total + z**2 / 4)
        lower_bound = (toxic + z**2 / 2 - margin) / (total + z**2)
        vectors = rng.normal(0, 0.01, (len(total) + 1, EMBEDDING_SIZE)).astype(
            np.float32
        )
        vectors[:-1, 0] = z * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
        vectors[-1] = 0
        return cls(keys[in_vocabulary], vectors)

    def descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one gradient descent step to the given rows."""
        np.subtract.at(self.vectors, rows, EMBEDDING_LEARNING_RATE * gradients)
        self.vectors[-1] = 0


@dataclass(frozen=True)
class EmbeddingIndices:
    """Row indices into the word and character n-gram embeddings for a set of distinct words."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray

    def only(self, word_ids: np.ndarray) -> EmbeddingIndices:
        """Return the embedding indices for the given subset of words."""
        counts = self.gram_bounds[word_ids + 1] - self.gram_bounds[word_ids]
        ngram_rows = self.gram_rows[ranges(self.gram_bounds[word_ids], counts)]
        return EmbeddingIndices(
            self.word_rows[word_ids], ngram_rows, lengths_to_offsets(counts)
        )

    @property
    def gram_weights(self) -> np.ndarray:
        """The n-gram pooling weight for each word: 1 / sqrt(n-gram count)."""
        return np.diff(self.gram_bounds).astype(np.float32)[:, None] ** -0.5


@dataclass(frozen=True)
class Windows:
    """Sliding windows that cover every word. Text i has windows `bounds[i]:bounds[i + 1]`."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, words: Words) -> Windows:
        """Create a window every `WINDOW_STRIDE` words, aligning the last with the text's end."""
        max_shift = np.maximum(words.counts - WINDOW_WORDS, 0)
        offsets = lengths_to_offsets(
            (words.counts > 0) + -(-max_shift // WINDOW_STRIDE)
        )
        text_indices = offsets_to_row_indices(offsets)
        shift = np.minimum(
            (np.arange(len(text_indices)) - offsets[text_indices]) * WINDOW_STRIDE,
            max_shift[text_indices],
        )
        starts = words.bounds[text_indices] + shift
        return cls(
            words,
            starts,
            np.minimum(starts + WINDOW_WORDS, words.bounds[text_indices + 1]),
            offsets,
        )

    def read(self, window_indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids and a mask that is false for padding, both shaped (steps, windows)."""
        positions = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        ends = self.ends[window_indices]
        return self.words.indices[np.minimum(positions, ends - 1)], positions < ends

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has words."""
        sort_order = np.lexsort((scores, offsets_to_row_indices(self.bounds)))
        return sort_order[self.bounds[1:][self.words.counts > 0] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """A recurrent classifier over word and character n-gram embeddings."""

    words: Embedding
    grams: Embedding
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability over windows, or 0 if it has no words."""
        windows = Windows.over(split_casefolded_words(texts))
        scores = np.zeros(len(texts))
        if len(windows.starts):
            logits = self._logits(windows, self._spell(windows.words)).astype(
                np.float64
            )
            scores[windows.words.counts > 0] = recurrent.sigmoid(
                logits[windows.worst(logits)]
            )
        return scores

    @classmethod
    def train(
        cls,
        words: Words,
        labels: np.ndarray,
        epochs: int = 3,
        steps: int = 150,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train a model. Every text must have words, and `labels` must include both 0 and 1."""
        rng = np.random.default_rng(seed)
        model = cls._untrained(words, labels, rng)
        windows = Windows.over(words)
        indices = model._spell(words)
        optimiser = recurrent.Adam(model.weights, NETWORK_LEARNING_RATE)
        clean_windows = np.flatnonzero(
            labels[offsets_to_row_indices(windows.bounds)] == 0
        )
        samples_per_pool = TRAINING_BATCH_SIZE // 4
        targets = np.repeat(
            np.float32([1, 0]), [samples_per_pool, 3 * samples_per_pool]
        )
        for epoch in range(epochs):
            score_windows = model._logits if epoch else model._leanings
            top_windows = windows.worst(score_windows(windows, indices))
            pools = [
                top_windows[labels == 1],
                top_windows[labels == 0],
                top_windows[labels == 0],
                clean_windows,
            ]
            for _ in range(steps):
                batch = np.concatenate(
                    [rng.choice(pool, samples_per_pool) for pool in pools]
                )
                optimiser.step(model._learn(*windows.read(batch), indices, targets))
            optimiser.rate /= 2
        return model

    @classmethod
    def _untrained(
        cls, words: Words, labels: np.ndarray, rng: np.random.Generator
    ) -> ToxicityModel:
        text_indices, word_ids, _ = term_frequencies(words)
        counts = np.array(
            [np.bincount(word_ids, labels[text_indices]), np.bincount(word_ids)]
        )
        partial_counts = [
            _sum_by_key(ngrams, np.repeat(counts[:, batch], lengths, axis=1))
            for batch, ngrams, lengths in _iter_ngram_batches(words)
        ]
        return cls(
            Embedding.start(words.spelling_hashes(), counts, rng),
            Embedding.start(*_sum_by_key(*map(np.hstack, zip(*partial_counts))), rng),
            recurrent.init_weights(2 * EMBEDDING_SIZE, HIDDEN_UNITS, rng),
        )

    def _spell(self, words: Words) -> EmbeddingIndices:
        batches = [
            (lookup_indices(ngrams, self.grams.keys), n)
            for _, ngrams, n in _iter_ngram_batches(words)
        ]
        ngram_rows, lengths = map(np.concatenate, zip(*batches))
        word_rows = lookup_indices(words.spelling_hashes(), self.words.keys)
        return EmbeddingIndices(word_rows, ngram_rows, lengths_to_offsets(lengths))

    def _embed(self, indices: EmbeddingIndices) -> np.ndarray:
        pooled = [
            np.add.reduceat(column.take(indices.gram_rows), indices.gram_bounds[:-1])
            for column in self.grams.vectors.T
        ]
        char_vectors = np.column_stack(pooled) * indices.gram_weights
        return np.hstack([self.words.vectors[indices.word_rows], char_vectors])

    def _leanings(self, windows: Windows, indices: EmbeddingIndices) -> np.ndarray:
        """Score each window by its maximum word toxicity prior, for use before training."""
        priors = self._embed(indices)[:, ::EMBEDDING_SIZE].sum(axis=1)
        return np.concatenate(
            [
                priors[windows.read(batch)[0]].max(axis=0)
                for batch in _batch_slices(windows)
            ]
        )

    def _logits(self, windows: Windows, indices: EmbeddingIndices) -> np.ndarray:
        vectors = self._embed(indices)
        logits = []
        for word_ids, mask in map(windows.read, _batch_slices(windows)):
            inputs = vectors.take(word_ids, axis=0)
            inputs[~mask] = 0
            logits.append(recurrent.forward(self.weights, inputs, mask).logits)
        return np.concatenate(logits)

    def _learn(
        self,
        word_ids: np.ndarray,
        mask: np.ndarray,
        indices: EmbeddingIndices,
        targets: np.ndarray,
    ) -> recurrent.Weights:
        """Backpropagate a batch's log loss, update the embeddings and return network gradients."""
        unique_ids, inverse = np.unique(word_ids[mask], return_inverse=True)
        indices = indices.only(unique_ids)
        inputs = np.zeros((*word_ids.shape, 2 * EMBEDDING_SIZE), np.float32)
        inputs[mask] = self._embed(indices)[inverse]
        trace = recurrent.forward(self.weights, inputs, mask, for_training=True)
        scores = recurrent.sigmoid(trace.logits)
        posterior = scores / (scores + UNEXPLAINED * (1 - scores))
        logit_grads = (scores - targets * posterior) / len(targets)
        weight_grads, input_grads = recurrent.backward(self.weights, trace, logit_grads)
        vector_grads = np.float32(
            [np.bincount(inverse, column) for column in input_grads[mask].T]
        ).T
        word_grads, char_grads = np.hsplit(vector_grads, 2)
        ngram_grads = (char_grads * indices.gram_weights)[
            offsets_to_row_indices(indices.gram_bounds)
        ]
        self.words.descend(indices.word_rows, word_grads)
        self.grams.descend(indices.gram_rows, ngram_grads)
        return weight_grads


def _iter_ngram_batches(words: Words) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield vocabulary slices with their character n-grams and per-word n-gram counts."""
    for start in range(0, len(words.spellings), WORD_BATCH_SIZE):
        batch = slice(start, start + WORD_BATCH_SIZE)
        ngrams, offsets = character_ngrams(words.spellings[batch], CHAR_NGRAM_ORDERS)
        yield batch, ngrams, np.diff(offsets)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the per-key sums for each row of `counts`."""
    encoded = pa.array(keys).dictionary_encode()
    sums = [np.bincount(encoded.indices.to_numpy(), row) for row in counts]
    return encoded.dictionary.to_numpy(), np.array(sums)


def _batch_slices(windows: Windows) -> list[slice]:
    starts = range(0, len(windows.starts), SCORING_BATCH_SIZE)
    return [slice(start, start + SCORING_BATCH_SIZE) for start in starts]
