"""Vectorized word tokenization and extraction of word and character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from ordermill.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
    ranges,
    combine_chunks,
)

# Java regex patterns for a word separator and a word.
WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_NON_WORD_CHARS = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
_HAN_OR_KANA = regex.compile(r"[\u3040-\u30ff\u3400-\u9fff]")

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    `spellings` is the vocabulary, and text i has word ids `indices[bounds[i]:bounds[i + 1]]`.
    """

    spellings: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[Words]) -> Words:
        """Concatenate batches in order, merging their vocabularies."""
        encoded = pa.concat_arrays(
            [batch.spellings for batch in batches]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets([len(batch.spellings) for batch in batches])
        indices = [
            codes[offset:][batch.indices] for offset, batch in zip(offsets, batches)
        ]
        counts = np.concatenate([batch.counts for batch in batches])
        return cls(
            encoded.dictionary, np.concatenate(indices), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes.view(np.int64)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word occurrence, in text order."""
        return self.spelling_hashes()[self.indices]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalization."""
    tokens = pc.ascii_split_whitespace(combine_chunks(texts).fill_null(""))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_casefolded_words(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words. Each Han or kana character is one word."""
    raw_words = split_words(texts)
    if len(raw_words.indices) == 0:
        return raw_words
    # Normalize each vocabulary entry once. An entry may produce zero or more words.
    vocab_bytes = b"\n".join(
        raw_words.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    normalized = unicodedata.normalize(
        "NFKC", vocab_bytes.decode(errors="replace")
    ).casefold()
    normalized = _HAN_OR_KANA.sub(r" \g<0> ", _NON_WORD_CHARS.sub(" ", normalized))
    tokens = split_words(
        pc.split_pattern(pa.array([normalized], pa.large_string()), "\n").values
    )
    counts = tokens.counts[raw_words.indices]
    indices = tokens.indices[ranges(tokens.bounds[raw_words.indices], counts)]
    return Words(
        tokens.spellings, indices, lengths_to_offsets(counts)[raw_words.bounds]
    )


def word_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, with per-text offsets.

    A text shorter than `n` words produces a single hash, and a text with no words produces none.
    """
    counts = np.diff(offsets)
    starts = lengths_to_offsets(counts + n - 1)
    padded = np.zeros(starts[-1] + n - 1, np.uint64)
    padded[ranges(starts[:-1], counts)] = hashes.view(np.uint64)
    ngrams = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        ngrams += padded[shift : shift + len(ngrams)]
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(29)
    ngram_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
    return ngrams[ranges(starts[:-1], ngram_counts)].view(np.int64), lengths_to_offsets(
        ngram_counts
    )


def character_ngrams(
    vocabulary: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's UTF-8 byte n-grams packed into integers, with per-word offsets.

    Words are padded with a space on each side. One n-gram of each order (at most 7) starts at the
    leading space and at every byte of the word, and is truncated at the trailing space.
    """
    word_bytes, offsets = from_binary(vocabulary)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + 1 + max(orders))
    padded = np.zeros(starts[-1] + 8, np.uint8)
    padded[starts[:-1]] = padded[starts[:-1] + lengths + 1] = ord(" ")
    padded[ranges(starts[:-1] + 1, lengths)] = word_bytes
    byte_windows = np.ndarray(starts[-1], "<i8", padded, strides=1)[
        ranges(starts[:-1], lengths + 1)
    ]
    masks = np.array([256**order - 1 for order in orders])
    return (byte_windows[:, None] & masks).ravel(), lengths_to_offsets(
        (lengths + 1) * len(orders)
    )


def term_frequencies(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word id and count for each distinct (text, word) pair."""
    vocab_size = max(len(words.spellings), 1)
    pairs = offsets_to_row_indices(words.bounds) * vocab_size + words.indices
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    return unique_pairs // vocab_size, unique_pairs % vocab_size, counts
