"""File utilities for any Spark-supported file system, using the session's Hadoop configuration."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal(name: str) -> str:
    """Escape glob metacharacters so that `name` is matched literally."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", name)


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    file_system, path = resolve(spark, pattern)
    return bool(file_system.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    file_system, path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """List a folder's entries as `{name: is_folder}`, sorted by name."""
    file_system, path = resolve(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return dict(
        sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    file_system, path = resolve(spark, source)
    if not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create or overwrite a small file, so readers never see a partial write."""
    file_system, temp_path = resolve(spark, f"{location}.unfinished")
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, resolve(spark, location)[1], options)
