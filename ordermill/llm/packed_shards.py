"""Read and write shards of token ids, bit-packed to the minimum width for the vocabulary.

A shard is a sequence of little-endian 64-bit words:

    blocks       token ids of consecutive whole documents, LSB first, padded to a multiple of 64 ids
    block index  block byte offsets, then block token offsets and the total token count
    documents    document ids, validity flags, then token offsets and the total token count
    footer       bits per id, number of blocks, number of documents, and the `MAGIC` bytes

Any token range can be read by looking up its block and computing which words contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import lengths_to_offsets

MAGIC = b"PACKIDS1"
FOOTER_BYTES = 32

# A group of this many ids is word-aligned at any bit width.
LANES = 64


def required_bits(max_id: int) -> int:
    """Return the bit width needed to store ids up to `max_id`."""
    return max(max_id.bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into `bits` bits each, zero-padded to a multiple of `LANES` ids."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_idx, shift = divmod(lane * bits, 64)
        words[word_idx] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[word_idx + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack complete groups of `LANES` ids into little-endian unsigned 32-bit integers."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    word_idx, shift = np.divmod(
        np.arange(LANES, dtype=np.uint64) * np.uint64(bits), np.uint64(64)
    )
    ids = words[:, word_idx] >> shift
    spans_words = shift + bits > 64
    ids[:, spans_words] |= words[:, word_idx[spans_words] + 1] << (
        64 - shift[spans_words]
    )
    return (ids & np.uint64(2**bits - 1)).astype("<u4").ravel()


def write_shard(
    file: BinaryIO, blocks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], bits: int
) -> tuple[int, int]:
    """Write blocks of (document ids, token ids, offsets) and return document and token counts."""
    doc_id_chunks = []
    doc_lengths = [np.empty(0, np.int64)]
    block_bytes = []
    block_lengths = []
    for doc_ids, token_ids, offsets in blocks:
        block_bytes.append(file.write(pack(token_ids, bits)))
        block_lengths.append(len(token_ids))
        doc_id_chunks.append(pa.concat_arrays([doc_ids]))
        doc_lengths.append(np.diff(offsets))
    doc_ids = pa.chunked_array(doc_id_chunks, pa.int64())
    index = [
        lengths_to_offsets(block_bytes)[:-1],
        lengths_to_offsets(block_lengths),
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(),
        lengths_to_offsets(np.concatenate(doc_lengths)),
        [bits, len(block_lengths), len(doc_ids)],
    ]
    file.write(
        b"".join(np.asarray(section, "<i8").tobytes() for section in index) + MAGIC
    )
    return len(doc_ids), sum(block_lengths)


class Shard:
    """Random-access reader for an open shard file. Only the index is held in memory."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = file.seek(0, 2)
        footer = self._read(max(size - FOOTER_BYTES, 0), FOOTER_BYTES)
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete shard of packed token ids")
        self.bits, num_blocks, num_docs = np.frombuffer(footer, "<i8")[:3].tolist()
        offsets = lengths_to_offsets(
            [num_blocks, num_blocks + 1, num_docs, num_docs, num_docs + 1]
        )
        index = np.frombuffer(
            self._read(size - FOOTER_BYTES - 8 * offsets[-1], 8 * offsets[-1]), "<i8"
        )
        self.block_offsets, self.block_starts, ids, has_id, self.starts = np.split(
            index, offsets[1:-1]
        )
        self.doc_ids = pa.array(ids, mask=has_id == 0)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids from offset `start` (inclusive) to `stop` (exclusive)."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self.block_starts, start, "right") - 1
            count = min(stop, self.block_starts[block + 1]) - start
            start_row, start_lane = divmod(start - self.block_starts[block], LANES)
            num_rows = -(-(start_lane + count) // LANES)
            row_bytes = 8 * self.bits
            offset = self.block_offsets[block] + start_row * row_bytes
            ids = unpack(self._read(offset, num_rows * row_bytes), self.bits)
            chunks.append(ids[start_lane : start_lane + count])
            start += count
        return np.concatenate(chunks)

    def document(self, doc_idx: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index in the shard."""
        return self.tokens(self.starts[doc_idx], self.starts[doc_idx + 1])

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, token ids and shard-relative document offsets."""
        first_doc_indices = np.searchsorted(self.starts, self.block_starts)
        for start, stop in zip(first_doc_indices, first_doc_indices[1:]):
            offsets = self.starts[start : stop + 1]
            yield self.doc_ids[start:stop], self.tokens(
                offsets[0], offsets[-1]
            ), offsets

    def _read(self, offset: int, length: int) -> bytes:
        self.file.seek(int(offset))
        return self.file.read(int(length))
