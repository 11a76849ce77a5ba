"""Tables that support partition-level updates and key lookups without a full scan.

Data is stored as plain partitioned Parquet. An update writes the affected partitions to a staging
folder, then publishes them with dynamic partition overwrite. Publishing is idempotent, so a job
that saves the `TableMetadata` between the two steps can resume an interrupted update.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.keys import anti_join_key_parts, semi_join_keys
from ordermill.operators.shapes import named, create_empty_df
from ordermill.operators.skew import estimate_size_bytes, fits_broadcast
from ordermill.sources import files
from ordermill.sources.warehouse import KEY_BUCKET, overwrite, overwrite_with_empty

# Target bucket size for large tables. Small tables use up to `SMALL_BUCKETS` smaller buckets.
BUCKET_BYTES = 128 * 2**20
SMALL_BUCKET_BYTES = 16 * 2**10
SMALL_BUCKETS = 64

# Maximum number of IDs to push down as a scan filter, so Parquet can skip non-matching pages.
MAX_PUSHDOWN_IDS = 200

# Each update adds a file to every affected partition. Their files are compacted once the count
# reaches this many per partition, plus one per `FILE_BYTES` of data.
SPARE_FILES = 4
FILE_BYTES = 2 * 2**20

_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class TableMetadata:
    """State a table's writer must persist: the schema, partitions and any unpublished update."""

    schema: str
    partitions: list[str] = field(default_factory=list)
    size: int = 0
    buckets: int = 1
    staged: list[str] = field(default_factory=list)
    emptied: list[str] = field(default_factory=list)


class PartitionedTable(ABC):
    """A table partitioned by a derived `column`."""

    column: str
    layout: TableMetadata
    order: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._staging = files.join(folder, "_state", "staged")

    @abstractmethod
    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""

    @property
    def schema(self) -> StructType:
        """The table schema, excluding the partition column."""
        return StructType.fromJson(json.loads(self.layout.schema))

    def create(self, rows: DataFrame, expected_bytes: int | None = None) -> None:
        """Overwrite the table. Without `expected_bytes`, `rows` must be materialized for sizing."""
        self.layout = TableMetadata(
            rows.schema.json(), size=expected_bytes or estimate_size_bytes(rows)
        )
        self.grow()
        self.layout.partitions = sorted(self._write(rows, self.folder))
        if expected_bytes:
            self.layout.size = files.size(self.spark, self.folder)
        self._keep_readable()

    def grow(self) -> bool:
        """Increase the partition count if the table size requires it. Return whether it changed."""
        return False

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        existing = set(self.layout.partitions)
        return self._scan(
            self.folder, existing if partitions is None else existing & set(partitions)
        )

    def stage(self, keys: DataFrame | None, rows: DataFrame) -> None:
        """Stage `rows` to replace the stored rows matching `keys`, or all rows if `keys` is None.

        The partitions derived from `keys` must cover every replaced row and every new row.
        """
        metadata = self.layout
        affected = (
            set(metadata.partitions) if keys is None else self._partitions_of(keys)
        )
        existing_df = self.read(affected)
        output_df = rows.select(
            *[named(col.name).cast(col.dataType) for col in self.schema]
        )
        unshuffled_df = None
        if keys is not None:
            unshuffled_df, shuffled_df = anti_join_key_parts(
                existing_df, self._identifying(keys)
            )
            output_df = shuffled_df.union(output_df)
            max_files = (
                SPARE_FILES * len(affected)
                + estimate_size_bytes(existing_df) // FILE_BYTES
            )
            if (
                fits_broadcast(existing_df)
                or len(existing_df.inputFiles()) >= max_files
            ):
                unshuffled_df, output_df = None, unshuffled_df.union(output_df)
        written = self._write(output_df, self._staging, unshuffled_df)
        metadata.size += files.size(self.spark, self._staging) - estimate_size_bytes(
            existing_df
        )
        metadata.staged = sorted(written)
        metadata.emptied = sorted(affected.intersection(metadata.partitions) - written)
        metadata.partitions = sorted(set(metadata.partitions) - affected | written)

    def publish(self) -> None:
        """Overwrite the partitions prepared by `stage`, leaving all others untouched."""
        if self.layout.staged:
            staged_df = self._scan(self._staging, self.layout.staged)
            rows = self._in_order(staged_df.withColumn(self.column, self.partition()))
            options = {"partitionOverwriteMode": "dynamic", **_SMALL_PAGE_OPTIONS}
            overwrite(rows, self.folder, self.column, **options)
        # Dynamic overwrite skips partitions that receive no rows, so clear them explicitly.
        for partition in self.layout.emptied:
            overwrite_with_empty(self.spark, self._path(self.folder, partition))
        if self.layout.emptied:
            self._keep_readable()
        self.layout.staged, self.layout.emptied = [], []

    def _identifying(self, keys: DataFrame) -> DataFrame:
        """Select the join key columns of `keys` used to match stored rows."""
        return keys

    def _partitions_of(self, keys: DataFrame) -> set[str]:
        return set(keys.agg(self._partition_names()).first()[0])

    def _partition_names(self) -> Column:
        name = F.coalesce(self.partition().cast("string"), F.lit(_NULL_PARTITION))
        return F.collect_set(name).alias("names")

    def _write(
        self, rows: DataFrame, folder: str, unshuffled_df: DataFrame | None = None
    ) -> set[str]:
        """Write `rows`, splitting large partitions across tasks, and return the partitions written.

        Additional rows in `unshuffled_df` were read by partition, so they need no shuffle.
        """
        observation = Observation()
        partitioned_df = self._gathered(rows.withColumn(self.column, self.partition()))
        if unshuffled_df is not None:
            partitioned_df = unshuffled_df.withColumn(
                self.column, self.partition()
            ).union(partitioned_df)
        observed_df = partitioned_df.observe(observation, self._partition_names())
        overwrite(
            self._in_order(observed_df), folder, self.column, **_SMALL_PAGE_OPTIONS
        )
        return set(observation.get["names"])

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.column)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.column, *self.order)

    def _scan(self, folder: str, partitions: Iterable[str]) -> DataFrame:
        paths = [self._path(folder, partition) for partition in sorted(partitions)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _path(self, folder: str, partition: str) -> str:
        return files.join(folder, f"{self.column}={partition}")

    def _keep_readable(self) -> None:
        """Write an empty file if the table has no rows, so other readers can infer its schema."""
        if not self.layout.partitions:
            overwrite(
                create_empty_df(self.spark, self.schema),
                self._path(self.folder, _NULL_PARTITION),
            )


class KeyedTable(PartitionedTable):
    """A table hash-bucketed and sorted by `key`. Uses a single bucket if there is no key."""

    column = KEY_BUCKET

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        super().__init__(spark, folder)
        self.key = self.order = key

    def partition(self) -> Column:
        return (
            F.pmod(F.xxhash64(*self.key), F.lit(self.layout.buckets))
            if self.key
            else F.lit(0)
        )

    def grow(self) -> bool:
        size = self.layout.size
        target_buckets = max(
            min(size // SMALL_BUCKET_BYTES, SMALL_BUCKETS), size // BUCKET_BYTES
        )
        needs_rebucketing = bool(self.key) and target_buckets >= 2 * self.layout.buckets
        if needs_rebucketing:
            self.layout.buckets = target_buckets
        return needs_rebucketing

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching the materialized `keys`, reading only their buckets."""
        return semi_join_keys(self.around(keys), keys)

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the `lookup` rows, for callers that join on the keys afterwards."""
        return self.read() if self.layout.buckets == 1 else self._narrowed(keys)

    def _narrowed(self, keys: DataFrame) -> DataFrame:
        id_col = F.col(self.key[0])
        key_rows = keys.select(id_col, self.partition().cast("string")).take(
            MAX_PUSHDOWN_IDS + 1
        )
        if len(key_rows) <= MAX_PUSHDOWN_IDS and all(
            isinstance(value, str) for value, _ in key_rows
        ):
            ids = [value for value, _ in key_rows]
            buckets = [bucket for _, bucket in key_rows]
            return self.read(buckets).filter(id_col.isin(ids))
        return self.read(self._partitions_of(keys))

    def _partitions_of(self, keys: DataFrame) -> set[str]:
        return {"0"} if self.layout.buckets == 1 else super()._partitions_of(keys)


class SortedLookupTable(KeyedTable):
    """A lookup-only table. Each file is sorted independently, so writes need no shuffle.

    Looking up a few keys opens every file and reads about one page per key and row group.
    """

    def grow(self) -> bool:
        return False

    def around(self, keys: DataFrame) -> DataFrame:
        return self._narrowed(keys)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return rows
