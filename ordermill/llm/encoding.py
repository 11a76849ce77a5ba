"""Encode text to token ids using a `tokenizers` definition, caching each distinct word.

A byte-level tokenizer never merges across the start of a word, so texts can be split there and the
pieces encoded independently. Most pieces repeat, so caching saves most of the work, and the
tokenizer never has to hold a long text in memory. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.arrays import lengths_to_offsets, from_binary, ranges, to_binary

# When the cache of encoded pieces exceeds this size, the newer half is evicted, since frequent
# pieces tend to be cached early.
MEMORY_BYTES = 64 * 2**20

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

# Every whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class Encoder:
    """Caching encoder that matches the tokenizer's `encode` with `add_special_tokens=False`."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = _preserves_word_boundaries(json.loads(definition))
        # Whitespace before a special token is split as if the text ended there.
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        special_lead_bytes = [token.content.encode()[0] for token in added_tokens]
        self._starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
        )
        self._known = pa.table(
            dict.fromkeys(("piece", "ids"), pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with `end_id` after each text, and the per-text offsets."""
        text_bytes, text_offsets = from_binary(texts)
        if self.cuts_words:
            piece_offsets = _find_word_boundaries(
                text_bytes, text_offsets, self._starts_word
            )
        else:
            piece_offsets = np.unique(text_offsets)
        pieces = to_binary(text_bytes, piece_offsets).dictionary_encode()
        ids, id_offsets = from_binary(self._encode_pieces(pieces.dictionary), np.uint32)
        piece_indices = pieces.indices.to_numpy()
        lengths = np.diff(id_offsets)[piece_indices]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        terminated_ids = np.insert(
            ids[ranges(id_offsets[piece_indices], lengths)], offsets[1:], end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of distinct pieces as bytes, tokenizing only cache misses."""
        while self._known.nbytes > MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        piece_indices = pc.index_in(self._known["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        ids = pa.array(
            map(self._encode_piece, pieces.take(misses).to_pylist()), pa.binary()
        )
        new_entries = pa.table({"piece": pieces.take(misses), "ids": ids})
        entries = pa.concat_tables(
            [self._known.filter(piece_indices.is_valid()), new_entries]
        )
        self._known = pa.concat_tables([self._known, new_entries])
        return entries["ids"].take(np.argsort(np.concatenate([hits, misses])))

    def _encode_piece(self, piece: bytes) -> bytes:
        encoded = self.tokenizer.encode(
            piece.decode(errors="replace"), add_special_tokens=False
        )
        return array("I", encoded.ids).tobytes()


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray, starts_word: np.ndarray
) -> np.ndarray:
    """Return the offsets at which the byte-level split pattern is guaranteed to end a token.

    These are before the last whitespace character preceding a word, also after that character
    unless it is a space, and between a letter and a period or comma.
    """
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    whitespace = np.flatnonzero(_IS_WHITESPACE[text_bytes[:-1]])
    whitespace = whitespace[
        starts_word[text_bytes[whitespace + 1]] & ~is_boundary[whitespace + 1]
    ]
    is_boundary[whitespace] = True
    is_boundary[whitespace[text_bytes[whitespace] != ord(" ")] + 1] = True
    punctuation = np.flatnonzero((text_bytes == ord(".")) | (text_bytes == ord(",")))
    is_boundary[punctuation[_IS_LETTER[text_bytes[punctuation - 1]]]] = True
    return np.flatnonzero(is_boundary)
