"""Build each document's word shingle set, ordered by ascending document frequency.

A row-level count and join would shuffle several times the corpus size. Instead, documents are
hash-partitioned into blocks of bounded size, and shingles into the same number of buckets. Each
block sends partial counts to each bucket, keyed by a four-byte shingle fingerprint, and receives
totals only for shingles that occur more than once. Even a shingle found in a third of all
documents therefore costs only one entry per block.

Shingles are 64-bit hashes. A fingerprint collision within a bucket merges two counts, which can
only overestimate frequency. Prefix filtering stays exact as long as all documents use one order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    from_binary,
    from_matrix,
    offsets_to_row_indices,
    iter_slices,
    value_counts,
    to_binary,
    to_lists,
)
from ordermill.llm.frames import KEY_TYPE, document_key
from ordermill.llm.words import split_words, word_ngrams

# Minimum and maximum text size per block. A task needs about twenty times as much memory.
BLOCK_BYTES = (4 * 2**20, 64 * 2**20)

# Within those limits, block size scales with the corpus so that each (block, bucket) row holds
# the shingles for this many bytes of text.
TEXT_BYTES_PER_MESSAGE = 100

# Per-row overhead in a block, excluding the text.
ROW_BYTES = 32

# Signature length in 64-bit words. Each shingle flips one bit.
SIGNATURE_WORDS = 8

_COUNTS_SCHEMA = "block long, bucket long, names binary, counts binary"
_SETS_SCHEMA = (
    f"key {KEY_TYPE}, repeats long, size long, set_key binary, shared array<long>, "
    "signature array<long>"
)


def build_ordered_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's `key` and shingle set `size`. `repeats` counts merged duplicate rows.

    If a document shares enough shingles to possibly reach `threshold` with another document,
    `shared` lists them, rarest first, and `set_key` is a 128-bit digest of the full set.
    Otherwise `shared` is empty and `set_key` is null. The Hamming distance between two `signature`
    values is a lower bound on the size of the symmetric difference of their `shared` lists.
    """
    counter = _ShingleCounter(shingle_words, threshold, _block_count(docs))
    block_id = F.pmod(F.xxhash64("key"), F.lit(counter.buckets))
    blocked_docs = (
        docs.select(document_key(), "text")
        .mapInArrow(_merge_duplicates, f"key {KEY_TYPE}, text string, repeats long")
        .withColumn("block", block_id)
    )
    totals = (
        blocked_docs.groupBy("block")
        .applyInArrow(lambda block: counter.count_block(block), _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(lambda bucket: counter.total_bucket(bucket), _COUNTS_SCHEMA)
    )
    return (
        blocked_docs.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block, counts: counter.order_block(block, counts), _SETS_SCHEMA
        )
    )


def _block_count(docs: DataFrame) -> int:
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
    block_bytes = np.clip(math.sqrt(total_bytes * TEXT_BYTES_PER_MESSAGE), *BLOCK_BYTES)
    return max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _merge_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by id and text, since duplicates would all shuffle to one block."""
    for batch in batches:
        keys = pa.Table.from_struct_array(batch["key"]).append_column(
            "row", [range(len(batch))]
        )
        merged = keys.group_by(["doc_id", "variant"], use_threads=False).aggregate(
            [("row", "min"), ("row", "count")]
        )
        deduped = (
            batch
            if len(merged) == len(batch)
            else batch.take(merged["row_min"].to_numpy())
        )
        yield deduped.append_column("repeats", merged["row_count"].combine_chunks())


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles per block, sums the counts per bucket, then sorts each set by frequency."""

    shingle_words: int
    threshold: Fraction
    buckets: int

    def count_block(self, docs: pa.Table) -> pa.Table:
        keys, counts = value_counts(self._names(self._sets(docs["text"])[0]))
        buckets, lengths = value_counts(keys >> 32)
        return pa.table(
            {
                "block": pa.repeat(docs["block"][0], len(buckets)),
                "bucket": buckets,
                "names": to_binary(keys.astype(np.uint32), lengths_to_offsets(lengths)),
                "counts": to_binary(
                    counts.astype(np.float32), lengths_to_offsets(lengths)
                ),
            }
        )

    def total_bucket(self, partial_counts: pa.Table) -> pa.Table:
        fingerprints, offsets = from_binary(partial_counts["names"], np.uint32)
        codes = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, from_binary(partial_counts["counts"], np.float32)[0]
        )[codes]
        is_shared = totals > 1
        offsets = lengths_to_offsets(is_shared)[offsets]
        return pa.table(
            {
                "block": partial_counts["block"],
                "bucket": partial_counts["bucket"],
                "names": to_binary(fingerprints[is_shared], offsets),
                "counts": to_binary(totals[is_shared].astype(np.float32), offsets),
            }
        ).filter(np.diff(offsets) > 0)

    def order_block(self, docs: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, offsets = self._sets(docs["text"])
        fingerprints, bucket_offsets = from_binary(totals["names"], np.uint32)
        shared_keys = (
            np.repeat(totals["bucket"].to_numpy(), np.diff(bucket_offsets)) << 32
            | fingerprints
        )
        counts = np.append(from_binary(totals["counts"], np.float32)[0], np.float32(1))
        counts = counts[lookup_indices(self._names(shingles), shared_keys)]

        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(counts > 1)[offsets])
        numerator, denominator = self.threshold.as_integer_ratio()
        shared_counts[shared_counts * denominator < sizes * numerator] = 0
        shared_offsets = lengths_to_offsets(shared_counts)
        shared = np.empty(shared_offsets[-1], np.int64)
        set_keys = [None] * len(sizes)
        for row in np.flatnonzero(shared_counts):
            doc_slice = slice(offsets[row], offsets[row + 1])
            ordered = shingles[doc_slice][np.argsort(counts[doc_slice], kind="stable")]
            shared[shared_offsets[row] : shared_offsets[row + 1]] = ordered[
                -shared_counts[row] :
            ]
            set_keys[row] = xxhash.xxh3_128_digest(shingles[doc_slice])
        signatures = np.zeros((len(sizes), SIGNATURE_WORDS), np.int64)
        word_indices = (shared >> 6) % SIGNATURE_WORDS
        np.bitwise_xor.at(
            signatures,
            (offsets_to_row_indices(shared_offsets), word_indices),
            1 << (shared & 63),
        )
        return pa.table(
            {
                "key": docs["key"],
                "repeats": docs["repeats"],
                "size": sizes,
                "set_key": pa.array(set_keys, pa.binary()),
                "shared": to_lists(shared, shared_offsets),
                "signature": from_matrix(signatures),
            }
        )

    def _sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in ascending order, with per-text offsets."""
        sets = []
        for chunk in iter_slices(texts):
            words = split_words(pc.ascii_lower(texts[chunk]))
            shingles, offsets = word_ngrams(
                words.hashes(), words.bounds, self.shingle_words
            )
            sets += [
                value_counts(shingles[start:end])[0]
                for start, end in zip(offsets, offsets[1:])
            ]
        return np.concatenate(sets), lengths_to_offsets(
            [len(shingle_set) for shingle_set in sets]
        )

    def _names(self, shingles: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket (high 32 bits) and fingerprint (low 32 bits) into one key."""
        return (shingles >> 32) % self.buckets << 32 | shingles & 0xFFFFFFFF
