"""Read and write a corpus as shards of bit-packed token ids in `doc_id` order, plus a manifest.

Each task writes one uniquely named shard, and the manifest lists only the attempt that Spark
commits. Losing an executor may therefore leave an orphaned file but cannot corrupt the corpus.

Null or empty text is encoded as just `end_id`. Rows with the same id are adjacent and ordered by
text hash, and null ids sort last. A special token's literal text is encoded as that token, which
is the tokenizer's default behaviour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm.arrays import sliced, to_binary
from ordermill.llm.encoding import Encoder
from ordermill.llm.packed_shards import Shard, required_bits, write_shard
from ordermill.sources import files

_MANIFEST_SCHEMA = "shard long, file string, documents long, tokens long"


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize `docs` with a `tokenizers` JSON file and write the result to `folder`.

    The folder must not already contain a corpus. Executors access it through PyArrow, so it can be
    on a shared mount, HDFS, S3 or Google Cloud Storage.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = required_bits(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    shards_uri = _resolve_shard_folder(docs.sparkSession, folder)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        encoder = worker_state["encoder"]
        partition_id = TaskContext.get().partitionId()
        blocks = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in sliced(chain([first_batch], batches))
        )
        file_name = f"{partition_id:06d}-{uuid4().hex[:12]}.bin"
        file_system, path = FileSystem.from_uri(shards_uri)
        file_system.create_dir(path)
        with file_system.open_output_stream(f"{path}/{file_name}") as file:
            doc_count, token_count = write_shard(file, blocks, bit_width)
        entry = {
            "shard": partition_id,
            "file": file_name,
            "documents": doc_count,
            "tokens": token_count,
        }
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [F.asc_nulls_last("doc_id"), "variant"]
    (
        docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.xxhash64("text").alias("variant"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(files.join(folder, "manifest"))
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each `shard` with its `file`, `documents`, `tokens` and `start` token offset."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(files.join(folder, "manifest"))
    end_offset = F.sum("tokens").over(Window.orderBy("shard"))
    return shards.withColumn("start", end_offset - F.col("tokens"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, corpus offset `start` and `ids` as little-endian uint32."""
    shards_uri = _resolve_shard_folder(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                for doc_ids, token_ids, offsets in Shard(file).blocks():
                    starts, token_bytes = entry["start"] + offsets[:-1], to_binary(
                        token_ids, offsets - offsets[0]
                    )
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "start": starts, "ids": token_bytes}
                    )

    manifest = read_manifest(spark, folder)
    partitioned_manifest = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, ids binary"
    )


def _resolve_shard_folder(spark: SparkSession, folder: str) -> str:
    """Resolve the shard folder as Spark would and return it as a PyArrow-compatible URI."""
    file_system, path = files.resolve(spark, files.join(folder, "shards"))
    uri = file_system.makeQualified(path).toUri()
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
