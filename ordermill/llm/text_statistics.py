"""Language-agnostic statistics for separating prose from low-quality text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    lengths_to_offsets,
    from_matrix,
    map_slices,
    offsets_to_row_indices,
    value_counts,
)
from ordermill.llm.words import Words, split_words, word_ngrams, term_frequencies

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_characters",
    "digit_characters",
    "stop_and_comma_characters",
    "symbol_characters",
    "words_without_letters",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
    "repeated_lines",
)

SHORT_WORD_LENGTH = 3

_LETTER, _UPPER_CASE, _DIGIT, _STOP_OR_COMMA, _SYMBOL = _KINDS = range(5)


def text_statistics(text: Column | str) -> Column:
    """Compute `STATISTICS` over the full text as an array, all zeros if the text has no words.

    Non-log features are square roots of ratios, which spreads out the small values seen in prose.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return from_matrix(map_slices(_compute_statistics, texts))

    return statistics(text)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    text_indices, word_ids, term_counts = term_frequencies(words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, word_values[word_ids] * term_counts, len(texts)
        )

    class_counts = _count_character_classes(words.spellings)
    lengths = class_counts.sum(axis=0)
    word_count = np.maximum(words.counts, 1)
    char_count = np.maximum(sum_per_text(lengths), 1)
    max_term_count = np.ones(len(texts), np.int64)
    np.maximum.at(max_term_count, text_indices, term_counts)
    line_count, repeated_lines = _count_lines(texts)
    sizes = [
        1 + words.counts,
        char_count / word_count,
        word_count / np.maximum(line_count, 1),
    ]
    ratios = [
        *[
            sum_per_text(class_counts[kind]) / char_count
            for kind in _KINDS
            if kind != _LETTER
        ],
        sum_per_text(class_counts[_LETTER] + class_counts[_UPPER_CASE] == 0)
        / word_count,
        sum_per_text(lengths <= SHORT_WORD_LENGTH) / word_count,
        np.bincount(text_indices, term_counts - 1, len(texts)) / word_count,
        (max_term_count - 1) / word_count,
        _count_consecutive_repeats(words) / word_count,
        _count_repeated_trigrams(words) / word_count,
        repeated_lines / np.maximum(line_count, 1),
    ]
    return np.column_stack([*np.log(sizes), *np.sqrt(ratios)])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lu":
        return _UPPER_CASE
    if character in ".,。、，":
        return _STOP_OR_COMMA
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)


def _count_character_classes(vocabulary: pa.Array) -> np.ndarray:
    """Return character counts with one row per character class and one column per word."""
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        b" ".join(word_bytes).decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.int64)
    class_lookup[unique_code_points] = [
        _classify_character(chr(cp)) for cp in unique_code_points
    ]
    is_space = code_points == ord(" ")
    flat_indices = (
        class_lookup[code_points] * len(word_bytes) + lengths_to_offsets(is_space)[:-1]
    )
    counts = np.bincount(
        flat_indices[~is_space], minlength=len(_KINDS) * len(word_bytes)
    )
    return counts.reshape(len(_KINDS), len(word_bytes))


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    text_indices = offsets_to_row_indices(words.bounds)
    is_repeat = (words.indices[1:] == words.indices[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.bincount(text_indices[1:][is_repeat], minlength=len(words.counts))


def _count_repeated_trigrams(words: Words) -> np.ndarray:
    trigrams, offsets = word_ngrams(words.indices.astype(np.int64) + 1, words.bounds, 3)
    distinct_counts = [
        len(value_counts(trigrams[start:end])[0])
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.diff(offsets) - distinct_counts


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(texts)))
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        counts[:, row] = len(lines), len(lines) - len(set(lines))
    return counts
