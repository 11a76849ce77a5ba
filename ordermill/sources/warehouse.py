"""Warehouse tables, stored as plain Parquet folders under a common root."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import closing
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.shapes import create_empty_df
from ordermill.session import parquet_writer
from ordermill.sources import files

# Partition column for tables that are upserted by key. It is not part of their logical schema.
KEY_BUCKET = "key_bucket"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def overwrite(rows: DataFrame, folder: str, *partition_by: str, **options: str) -> None:
    """Overwrite a Parquet folder with `rows`, using static partition overwrite by default."""
    options = {
        "partitionOverwriteMode": "static",
        _SUCCESS_MARKER_CONF_KEY: "true",
        **options,
    }
    writer = parquet_writer(rows).mode("overwrite").options(**options)
    writer.partitionBy(*partition_by).parquet(folder)


def overwrite_with_empty(spark: SparkSession, folder: str) -> None:
    """Truncate a table or partition using an empty partitioned write, which produces no files."""
    overwrite(
        create_empty_df(spark, "value int, part int"),
        folder,
        "part",
        **{_SUCCESS_MARKER_CONF_KEY: "false"},
    )


class _TableFolder:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def state_folder(self, *parts: str) -> str:
        """Return a path for job state, nested in the table folder so it shares its lifecycle."""
        return files.join(self.folder, "_state", *parts)


class StoredTable(_TableFolder):
    """A table whose current rows can be read by any Parquet reader."""

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return files.exists(self.spark, files.join(self.folder, _SUCCESS_MARKER))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the schema and data via a staged write. Return the number of rows written."""
        return _write_and_publish(StagedWrite(self), rows)

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(rows)
        return self.spark.read.schema(rows.schema).parquet(self.folder)

    def read(self) -> DataFrame:
        """Read the table, dropping the bucket column if it is bucketed."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.folder}")
        rows = self.spark.read.parquet(self.folder)
        is_bucketed = files.exists(
            self.spark, files.join(self.folder, f"{KEY_BUCKET}=*")
        )
        return rows.drop(KEY_BUCKET) if is_bucketed else rows


class StagedWrite:
    """A table overwrite staged in a sibling folder, so a failed write leaves the table intact."""

    def __init__(self, table: StoredTable):
        self.spark = table.spark
        self.target = table.folder
        self.folder = files.join(
            table.folder.rpartition("/")[0], f"_draft-{uuid4().hex}"
        )

    def write(self, rows: DataFrame) -> int:
        """Write `rows` to the staging folder and return the row count."""
        observation = Observation()
        overwrite(rows.observe(observation, F.count("*").alias("rows")), self.folder)
        return observation.get["rows"]

    def publish(self) -> None:
        """Replace the table's files with the staged files, moving the `_SUCCESS` marker last."""
        if not files.exists(self.spark, self.target):
            files.move(self.spark, self.folder, self.target)
            return
        overwrite_with_empty(self.spark, self.target)
        for name in sorted(
            files.list_entries(self.spark, self.folder), key=_SUCCESS_MARKER.__eq__
        ):
            files.move(
                self.spark, files.join(self.folder, name), files.join(self.target, name)
            )

    def close(self) -> None:
        """Delete the staging folder and any files left in it."""
        file_system, path = files.resolve(self.spark, self.folder)
        file_system.delete(path, True)


class BatchLog(_TableFolder):
    """An append-only Parquet table partitioned by batch ID, so batch retries are idempotent."""

    def exists(self) -> bool:
        """Return whether any batch has been fully written."""
        return files.exists(
            self.spark, files.join(self.folder, "batch=*", _SUCCESS_MARKER)
        )

    def create(self, schema: StructType) -> None:
        """Initialize an empty table so it is readable before the first batch."""
        if not self.exists():
            self.write(create_empty_df(self.spark, schema), -1)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back."""
        folder = files.join(self.folder, f"batch={batch}")
        overwrite(rows, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def read(self) -> DataFrame:
        """Read all rows, including the `batch` partition column."""
        return self.spark.read.parquet(self.folder)

    def before(self, batch: int, like: DataFrame) -> DataFrame:
        """Read all batches before `batch`, using the schema of `like`."""
        if not files.exists(self.spark, self.folder):
            return create_empty_df(self.spark, like.schema)
        reader = self.spark.read.schema(
            like.withColumn("batch", F.lit(0).cast("long")).schema
        )
        return reader.parquet(self.folder).filter(F.col("batch") < batch).drop("batch")


class Publishable(Protocol):
    """A staged table write. Call `write`, then `publish`, and always `close`, even on failure."""

    def write(self, rows: DataFrame) -> int: ...

    def publish(self) -> None: ...

    def close(self) -> None: ...


class TableStore(ABC):
    """A collection of named tables, backed by a folder or a database."""

    spark: SparkSession

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""

    @abstractmethod
    def draft(self, name: str) -> Publishable:
        """Create a staged write for a table."""

    def replace(self, name: str, rows: DataFrame) -> int:
        """Overwrite the schema and data via a staged write. Return the number of rows written."""
        return _write_and_publish(self.draft(name), rows)

    def register_views(self, names: Iterable[str]) -> None:
        """Register tables as temporary SQL views. Call again after the tables change."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)


def _write_and_publish(staged_write: Publishable, rows: DataFrame) -> int:
    with closing(staged_write):
        row_count = staged_write.write(rows)
        staged_write.publish()
    return row_count


class Warehouse(TableStore):
    """A store of Parquet tables under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        if not root:
            raise ValueError("the output location is missing")
        self.spark = spark
        self.root = str(root)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, files.join(self.root, name))

    def log(self, name: str) -> BatchLog:
        """Return a handle to the named append-only table."""
        return BatchLog(self.spark, files.join(self.root, name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def draft(self, name: str) -> StagedWrite:
        return StagedWrite(self.table(name))
