"""Detect benchmark items in training documents, including edited or reworded copies.

Seeds are the items' rare word trigrams. Document passages around each seed are joined to the items
containing that seed, and each candidate pair is scored by Smith-Waterman alignment. Word
comparison ignores case and punctuation.

A trigram is rare if its words are unlikely to co-occur by chance, given their corpus frequencies.
The trigram's own frequency is not used, because an item copied a million times must still be
detected. Every item keeps at least the rarer half of its trigrams, however many items share them.

Documents without words are clean. Items shorter than three words are ignored, as their matches are
indistinguishable from chance. Duplicate items and tied scores resolve to the lowest item id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.alignment import MATCH_SCORE, smith_waterman
from ordermill.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    ranges,
    sliced,
    to_lists,
)
from ordermill.llm.frames import (
    KEY_TYPE,
    document_key,
    keeps_only_result,
    with_group_aggregates,
)
from ordermill.llm.words import split_casefolded_words, word_ngrams
from ordermill.operators.shapes import stack
from ordermill.scratch import materialize, materialize_with_metrics

SEED_WORDS = 3


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for seed selection and match detection.

    A match must score at least as high as an exact run of `copied_share` of the item's words. That
    word count has a floor of `fewest_words` (or the item length, if shorter) and is capped at
    `enough_words`.

    Instructions are the exception: text that is shared by more than `instruction_items` items and
    makes up less than `copied_share` of the item. A passage whose seeds all fall in an instruction
    is aligned as usual, but the cap is `instruction_words` instead of `enough_words`.

    Tasks hold the seeds for about `block_words` benchmark words at a time. A larger benchmark
    takes more passes over the corpus and gives the same result.
    """

    rare_bits: float = 26.0
    instruction_items: int = 20
    copied_share: float = 0.5
    fewest_words: int = 7
    enough_words: int = 13
    block_words: int = 4_000_000
    instruction_words: int = 100


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return each row's `doc_id` and whether it is `contaminated` by `items` (`item_id`, `text`).

    Contaminated rows also report the number of matching items (`n_items`) and the best match's
    `item_id`, `similarity` (1 for an exact copy) and span (zero-based `start_word`, `end_word`).
    """
    match_order = F.struct(
        -F.col("similarity"), "item_id", "similarity", "start_word", "end_word"
    )
    matches_per_doc = materialize(
        copies(docs, items, settings)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.min(match_order).alias("closest"))
    )
    return (
        docs.select(document_key())
        .join(matches_per_doc, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            *[
                f"closest.{name}"
                for name in ("item_id", "similarity", "start_word", "end_word")
            ],
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents that do not match any benchmark item."""
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(copies(docs, items, settings), "key", "left_anti").select(
        "row.*"
    )


@keeps_only_result
def copies(
    docs: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Find the best match for each item in each document that contains it.

    Returns the document's `key`, `item_id`, `similarity`, `start_word` and `end_word`.
    """
    items, metrics = materialize_with_metrics(
        _deduplicate_items(items), words=F.sum("length")
    )
    num_blocks = max(math.ceil((metrics["words"] or 0) / settings.block_words), 1)
    seeds = materialize(
        _select_rare_seeds(
            items, _compute_word_surprisal(docs, items, num_blocks), settings
        )
    )
    # This radius around any seed covers a copy with as many inserted words as original ones.
    seed_radii = seeds.groupBy("seed").agg((2 * F.max("length")).alias("reach"))
    passages = stack(
        materialize(_extract_passages(docs, block, block_index))
        for block_index, block in enumerate(
            _collect_in_blocks(seed_radii, "seed", num_blocks)
        )
    )
    instruction_cap = F.when(F.col("instruction"), settings.instruction_words)
    required_words = F.least(
        _min_copied_words(settings), instruction_cap.otherwise(settings.enough_words)
    )
    # Upper bound for pruning: an alignment cannot match words that are missing from the passage.
    max_matched_words = F.col("length") - F.size(F.array_except("item_words", "words"))
    alignments = materialize(
        _find_candidate_pairs(passages, seeds)
        .join(passages, "passage")
        .join(items, "item")
        .withColumn("needed", required_words)
        .filter(max_matched_words >= F.col("needed"))
        .select(
            "key",
            "offset",
            "item",
            "item_id",
            "length",
            "needed",
            _best_alignment().alias("best"),
        )
    )
    match_struct = F.struct(
        (F.col("best.score") / (MATCH_SCORE * F.col("length"))).alias("similarity"),
        (F.col("offset") + F.col("best.start")).alias("start_word"),
        (F.col("offset") + F.col("best.end")).alias("end_word"),
    )
    return (
        alignments.filter(F.col("best.score") >= MATCH_SCORE * F.col("needed"))
        .groupBy("key", "item", "item_id")
        .agg(F.max(match_struct).alias("copy"))
        .select("key", "item_id", "copy.*")
    )


def _min_copied_words(settings: DecontaminationSettings) -> Column:
    """Return the minimum number of words that counts as a copy of an item of this `length`."""
    min_words = F.greatest(
        F.col("length") * settings.copied_share, F.lit(settings.fewest_words)
    )
    return F.least(min_words, "length")


def _deduplicate_items(items: DataFrame) -> DataFrame:
    """Return one row per distinct `item_words`, with `grams`, `length` and a unique `item` id."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split_casefolded_words(batch["text"])
            hashes = words.hashes()
            trigrams = to_lists(*word_ngrams(hashes, words.bounds, SEED_WORDS))
            columns = [batch["item_id"], to_lists(hashes, words.bounds), trigrams]
            yield pa.record_batch(columns, ["item_id", "item_words", "grams"])

    return (
        items.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(
            tokenize_items, "item_id long, item_words array<long>, grams array<long>"
        )
        .groupBy("item_words", "grams", F.size("item_words").alias("length"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.col("length") >= SEED_WORDS)
        .withColumn("item", F.monotonically_increasing_id())
    )


def _collect_in_blocks(
    df: DataFrame, hash_col: str, num_blocks: int
) -> Iterator[pa.Table]:
    """Collect rows in evenly sized blocks to send to tasks. `hash_col` holds distinct hashes."""
    for block_index in range(num_blocks):
        yield df.filter(F.pmod(hash_col, F.lit(num_blocks)) == block_index).toArrow()


def _compute_word_surprisal(
    docs: DataFrame, items: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute the surprisal in `bits` of each item `word` that occurs in the corpus."""

    def compute_block_surprisal(vocabulary: np.ndarray) -> DataFrame:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(vocabulary) + 1, np.int64)
            for batch in sliced(batches):
                words = split_casefolded_words(batch["text"])
                vocab_indices = lookup_indices(words.spelling_hashes(), vocabulary)
                np.add.at(counts, vocab_indices, np.bincount(words.indices))
            # Out-of-vocabulary words are counted under null.
            words = pa.concat_arrays([pa.array(vocabulary), pa.nulls(1, pa.int64())])
            yield pa.record_batch({"word": words, "count": counts}).filter(counts > 0)

        partial_counts = docs.select("text").mapInArrow(
            count_words, "word long, count long"
        )
        counts, metrics = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            words=F.sum("count"),
        )
        return counts.select(
            "word", F.log2((metrics["words"] or 0) / F.col("count")).alias("bits")
        )

    distinct_words = items.select(F.explode("item_words").alias("word")).distinct()
    return stack(
        compute_block_surprisal(block["word"].to_numpy())
        for block in _collect_in_blocks(distinct_words, "word", num_blocks)
    )


def _extract_trigrams(items: DataFrame, settings: DecontaminationSettings) -> DataFrame:
    """Return each trigram (`seed`) with its position (`place`), `item` and item `length`.

    `own` is true if few items share the trigram, or if it is among the item's least shared.
    `instruction` is true if many share it and all text shared as widely is a small part of the item.
    """
    trigrams = items.select(
        "item", "length", F.posexplode("grams").alias("place", "seed")
    )
    trigram = F.struct("place", "seed", "sharers")
    item_counts_per_word = F.transform(
        F.sequence(F.lit(0), F.col("length") - 1),
        lambda position: F.greatest(
            *[F.get("grams", position - n)["sharers"] for n in range(SEED_WORDS)]
        ),
    )
    min_words = F.ceil(_min_copied_words(settings)).cast("int")
    item_count_cutoff = F.get(
        F.sort_array(item_counts_per_word, asc=False), min_words - 1
    )
    instruction_threshold = F.lit(settings.instruction_items)
    return (
        with_group_aggregates(trigrams, "seed", sharers=F.count_distinct("item"))
        .groupBy("item", "length")
        .agg(
            F.sort_array(F.collect_list(trigram)).alias("grams"),
            F.min("sharers").alias("fewest"),
        )
        .withColumn("of_large_part", item_count_cutoff)
        .select("item", "length", "fewest", "of_large_part", F.inline("grams"))
        .withColumn(
            "own", F.col("sharers") <= F.greatest("fewest", instruction_threshold)
        )
        .withColumn(
            "instruction",
            F.col("sharers") > F.greatest("of_large_part", instruction_threshold),
        )
        .select("item", "length", "place", "seed", "own", "instruction")
    )


def _select_rare_seeds(
    items: DataFrame, word_surprisal: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return one row per rare `seed` and `item`, with the item `length` and `instruction` flag."""
    trigram_surprisal = (
        items.select("item", F.posexplode("item_words").alias("place", "word"))
        .join(word_surprisal, "word")
        .withColumn(
            "place", F.explode(F.sequence(F.col("place") - SEED_WORDS + 1, "place"))
        )
        .groupBy("item", "place")
        .agg(F.sum("bits").alias("bits"), F.count("*").alias("words_in_corpus"))
        .filter(F.col("words_in_corpus") == SEED_WORDS)
    )

    def in_rarer_half(*partition_cols: str) -> Column:
        return (
            F.percent_rank().over(
                Window.partitionBy(*partition_cols).orderBy(F.desc("bits"))
            )
            <= 0.5
        )

    # Shared text, however rare, must not leave an item without item-specific seeds.
    is_rarer = in_rarer_half("item") | (F.col("own") & in_rarer_half("item", "own"))
    return (
        _extract_trigrams(items, settings)
        .join(trigram_surprisal, ["item", "place"])
        .groupBy("item", "length", "seed", "own", "instruction")
        .agg(F.round(F.max("bits"), 6).alias("bits"))
        .withColumn("rarer", is_rarer)
        .filter((F.col("bits") >= settings.rare_bits) | F.col("rarer"))
        .select("seed", "item", "length", "instruction")
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return `passage` and `item` pairs that share seeds, and whether all are `instruction` seeds.

    Seeds that occur in the same set of items are grouped under one `wording` key, so a passage is
    joined to those items once per group instead of once per seed.
    """
    members_hash = F.bit_xor(F.xxhash64("item", "instruction")).alias("members")
    group_key = F.struct(
        F.min("item").alias("first"), F.count("*").alias("sharers"), members_hash
    )
    seed_groups = materialize(seeds.groupBy("seed").agg(group_key.alias("wording")))
    group_items = (
        seeds.join(seed_groups, "seed")
        .select("wording", "item", "instruction")
        .distinct()
    )
    hits = (
        passages.select("passage", F.explode(F.array_distinct("seeds")).alias("seed"))
        .join(seed_groups, "seed")
        .select("passage", "wording")
        .distinct()
    )
    return (
        materialize(hits)
        .join(materialize(group_items), "wording")
        .groupBy("passage", "item")
        .agg(F.bool_and("instruction").alias("instruction"))
    )


def _extract_passages(docs: DataFrame, block: pa.Table, block_index: int) -> DataFrame:
    """Extract the document spans around a block's seeds, merging overlapping spans."""
    seeds = block["seed"].to_numpy()
    radii = block["reach"].to_numpy()

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split_casefolded_words(batch["text"])
            hashes = words.hashes()
            trigrams, trigram_offsets = word_ngrams(hashes, words.bounds, SEED_WORDS)
            seed_indices = lookup_indices(trigrams, seeds)
            hits = np.flatnonzero(seed_indices < len(seeds))
            if len(hits) == 0:
                continue
            row = np.searchsorted(trigram_offsets, hits, "right") - 1
            position = hits - trigram_offsets[row] + words.bounds[row]
            radius = radii[seed_indices[hits]]
            starts = np.minimum.accumulate(
                np.maximum(position - radius, words.bounds[row])[::-1]
            )[::-1]
            ends = np.maximum.accumulate(
                np.minimum(position + radius, words.bounds[row + 1])
            )
            hit_offsets = np.flatnonzero(
                np.concatenate([[True], starts[1:] >= ends[:-1], [True]])
            )
            first = hit_offsets[:-1]
            last = hit_offsets[1:] - 1
            lengths = ends[last] - starts[first]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row[first]),
                    "offset": starts[first] - words.bounds[row[first]],
                    "words": to_lists(
                        hashes[ranges(starts[first], lengths)],
                        lengths_to_offsets(lengths),
                    ),
                    "seeds": to_lists(trigrams[hits], hit_offsets),
                }
            )

    schema = f"key {KEY_TYPE}, offset long, words array<long>, seeds array<long>"
    passage_id = F.struct(F.lit(block_index), F.monotonically_increasing_id()).alias(
        "passage"
    )
    return (
        docs.select(document_key(), "text")
        .mapInArrow(extract_spans, schema)
        .select("*", passage_id)
    )


def _best_alignment() -> Column:
    """Return the `score`, `start` and `end` of the best alignment of `item_words` in `words`."""

    @F.arrow_udf("struct<score: long, start: long, end: long>")
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = np.zeros((3, len(items)), np.int64)
        for row, (item, passage) in enumerate(zip(items, passages)):
            alignments[:, row] = smith_waterman(
                item.values.to_numpy(), passage.values.to_numpy()
            )
        return pa.StructArray.from_arrays(list(alignments), ["score", "start", "end"])

    return align("item_words", "words")
