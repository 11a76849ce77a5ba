"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks and sorted, so that blocks get the same integer id (`name`)
if and only if they are equal. Adjacent ids are then paired and assigned ids in the same way until
each text has a single id. Equality is always decided on the bytes, so a hash collision cannot merge
two documents, and no shuffled row is larger than a block regardless of text length.

Comparison ignores ASCII whitespace, so null, empty and blank texts are all equal. Among rows with
the same `doc_id` and text, exactly one is kept. Rows with a null `doc_id` rank last in ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.frames import (
    KEY_TYPE,
    document_key,
    keeps_only_result,
    with_group_aggregates,
)
from ordermill.scratch import materialize, materialize_with_metrics

BLOCK_BYTES = 2048

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Number of ids reserved for the distinct contents of each range partition.
IDS_PER_RANGE = 2**36


@keeps_only_result
def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Each duplicate group keeps the longest original text, breaking ties by lowest id. The digest of
    the whitespace-stripped text is for comparing corpora and is not used for deduplication.
    """
    stripped_text = reduce(
        F.replace, map(F.lit, WHITE_SPACE), F.coalesce("text", F.lit(""))
    )
    texts = docs.select(
        document_key(),
        stripped_text.cast("binary").alias("content"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
    )
    df = materialize(
        texts.select("key", "length", F.sha2("content", 256).alias("text_sha256"))
        .join(materialize(assign_content_ids(texts, block_bytes)), "key")
        .withColumns(
            {"doc_id": F.col("key.doc_id"), "row": F.monotonically_increasing_id()}
        )
    )
    precedence = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    return with_group_aggregates(
        df, "identity", best=F.min(precedence), group_size=F.count("*")
    ).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def assign_content_ids(
    texts: DataFrame, block_bytes: int, spread: Callable[[str], Column] = F.xxhash64
) -> DataFrame:
    """Assign each distinct `key` an `identity`, shared if and only if the `content` is equal.

    The identity is the text's final chunk id plus the level at which it was assigned. `spread` is a
    hash function used only to partition the sort; the result is the same with any other.
    """
    block_count = F.greatest(F.ceil(F.length("content") / block_bytes), F.lit(1)).cast(
        "int"
    )
    blocks = F.transform(
        F.sequence(F.lit(0), block_count - 1),
        lambda index: F.substring("content", index * block_bytes + 1, block_bytes),
    )
    chunks = texts.select(
        "key", blocks.alias("blocks"), block_count.alias("pieces")
    ).select("key", "pieces", F.posexplode_outer("blocks").alias("place", "content"))
    resolved_dfs = []
    for level in count():
        chunk_ids, max_chunks = _assign_chunk_ids(
            chunks.withColumn("spread", spread("content"))
        )
        content_id = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        resolved_dfs.append(
            chunk_ids.filter(F.col("pieces") == 1).select("key", content_id)
        )
        if max_chunks <= 1:
            return reduce(DataFrame.union, resolved_dfs).distinct()
        chunks = _pair_adjacent_ids(chunk_ids.filter(F.col("pieces") > 1))


def _pair_adjacent_ids(chunk_ids: DataFrame) -> DataFrame:
    """Build the next level's chunks from the bytes of two adjacent ids, or an unpaired last id."""
    hex_ids = [
        F.lpad(
            F.hex(F.max(F.when(F.col("place") % 2 == parity, F.col("name")))), 16, "0"
        )
        for parity in (0, 1)
    ]
    return chunk_ids.groupBy(
        "key",
        F.shiftright(F.col("pieces") + 1, 1).alias("pieces"),
        F.shiftright("place", 1).alias("place"),
    ).agg(F.unhex(F.concat_ws("", *hex_ids)).alias("content"))


def _assign_chunk_ids(chunks: DataFrame) -> tuple[DataFrame, int]:
    """Replace each `content` with its id (`name`). Also return the maximum chunk count per text.

    Sorting by hash first keeps the sampled range bounds small. Frequent content is salted across
    several partitions; each assigns it an id, and the lowest becomes the canonical id.
    """
    salt = F.xxhash64("key", "place", F.spark_partition_id())
    ranked, metrics = materialize_with_metrics(
        chunks.withColumn("anywhere", salt)
        .repartitionByRange("spread", "anywhere")
        .sortWithinPartitions("spread", "content")
        .mapInArrow(
            _assign_ids_in_range,
            f"key {KEY_TYPE}, pieces int, place int, name long, edge binary",
        ),
        most_pieces=F.max("pieces"),
    )
    # This lookup only covers the contents at the two boundaries of each range partition.
    canonical_ids = ranked.filter(F.col("edge").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("edge")).alias("lowest")
    )
    chunk_ids = (
        ranked.filter(F.col("edge").isNull())
        .join(F.broadcast(canonical_ids), "name", "left")
        .select("key", "pieces", "place", F.coalesce("lowest", "name").alias("name"))
    )
    return chunk_ids, metrics["most_pieces"] or 0


def _assign_ids_in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal content in a sorted range partition.

    Contents with the partition's first or last hash may also occur in another partition. Each of
    these is emitted again at the end, with its bytes in `edge`.
    """
    columns = ["key", "pieces", "place", "name"]
    last_id, last_content, boundary_batches = (
        TaskContext.get().partitionId() * IDS_PER_RANGE,
        None,
        [],
    )
    for batch in batches:
        contents = batch["content"]
        differs = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(contents[0].as_py() != last_content, differs)
        ids = last_id + np.cumsum(is_new)
        last_id = ids[-1]
        last_content = contents[-1].as_py()
        batch = batch.append_column("name", pa.array(ids))
        yield batch.select(columns).append_column(
            "edge", pa.nulls(len(batch), pa.binary())
        )

        boundary_hashes = pa.array(
            [
                (boundary_batches[0] if boundary_batches else batch)["spread"][0],
                batch["spread"][-1],
            ]
        )
        boundary_batches = [
            b.filter(pc.is_in(b["spread"], boundary_hashes))
            for b in boundary_batches
            if len(b)
        ]
        boundary_batches.append(
            batch.filter(pc.and_(pc.is_in(batch["spread"], boundary_hashes), is_new))
        )
    for boundary_batch in boundary_batches:
        yield boundary_batch.select(columns).append_column(
            "edge", boundary_batch["content"]
        )
