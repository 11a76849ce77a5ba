"""Export format settings: how CSV files are mapped to sources and parsed."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from ordermill.schemas import SOURCES, Source
from ordermill.sources import files

FORMAT_CONF_KEY = "spark.ordermill.exportFormat"

# Label for files that match no source, and the separator used when a file matches several.
UNKNOWN = "unknown"
ALTERNATIVE_SEPARATOR = "|"

_CSV_FILE_PATTERN = re.compile(r"\.csv(\.gz)?$")


@dataclass(frozen=True)
class ExportFormat:
    """Export read options, stored in the session config so all jobs and queries share them.

    `multiline` allows line breaks in quoted values. `time_format` is a Spark datetime pattern for
    non-ISO timestamps. `file_sources` maps exact file names to sources. A mapped source is read
    from those files only, regardless of what else is in the folder.
    """

    multiline: bool = False
    time_format: str | None = None
    file_sources: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession) -> ExportFormat:
        """Load the format from the JSON stored under `FORMAT_CONF_KEY` in the session config."""
        return cls(**json.loads(spark.conf.get(FORMAT_CONF_KEY, "{}")))

    @contextmanager
    def in_force(self, spark: SparkSession) -> Iterator[None]:
        """Temporarily set this format on the session, restoring the previous one on exit."""
        previous_conf = spark.conf.get(FORMAT_CONF_KEY, "{}")
        spark.conf.set(FORMAT_CONF_KEY, json.dumps(asdict(self)))
        try:
            yield
        finally:
            spark.conf.set(FORMAT_CONF_KEY, previous_conf)

    def own_session(self, spark: SparkSession) -> SparkSession:
        """Create an isolated session with the config of `spark` and this format."""
        session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.conf.set(FORMAT_CONF_KEY, json.dumps(asdict(self)))
        return session

    def names_of(self, source: Source) -> list[str]:
        """Return the file names explicitly mapped to a source, if any."""
        return [
            name
            for name, mapped_to in self.file_sources.items()
            if mapped_to == source.name
        ]

    def source_of(self, file_name: str) -> str:
        """Resolve the source name for a file at the top level of the input folder."""
        if file_name in self.file_sources:
            return self.file_sources[file_name]
        unmapped = [
            src.name for src in SOURCES if src.name not in self.file_sources.values()
        ]
        return (
            ALTERNATIVE_SEPARATOR.join(
                sorted(name for name in unmapped if name in file_name)
            )
            or UNKNOWN
        )

    def files_by_source(self, spark: SparkSession, folder: str) -> dict[str, list[str]]:
        """Return glob patterns for CSV files in a folder and its direct subfolders, by source.

        Each pattern is listed under one source. A subfolder's name is used as its source name.
        """
        patterns_by_source = defaultdict(list)
        for name, is_folder in files.list_entries(spark, folder).items():
            path = files.join(folder, files.literal(name))
            if name.startswith(("_", ".")):
                continue
            if not is_folder and (
                name in self.file_sources or _CSV_FILE_PATTERN.search(name)
            ):
                patterns_by_source[self.source_of(name)].append(path)
            elif is_folder and name in (source.name for source in SOURCES):
                patterns_by_source[name].append(path)
            elif is_folder and files.exists(
                spark, csv_glob := files.join(path, "*.{csv,csv.gz}")
            ):
                patterns_by_source[name].append(csv_glob)
        return patterns_by_source

    def files_of(self, spark: SparkSession, folder: str, source: Source) -> list[str]:
        """Return glob patterns for one source's files.

        Raises if an explicitly mapped file is missing or a file name also matches another source.
        """
        if names := self.names_of(source):
            if missing := sorted(set(names) - files.list_entries(spark, folder).keys()):
                raise FileNotFoundError(f"no {', '.join(missing)} in {folder}")
            return [files.join(folder, files.literal(name)) for name in names]
        patterns_by_source = self.files_by_source(spark, folder)
        for names, paths in patterns_by_source.items():
            if names != source.name and source.name in names.split(
                ALTERNATIVE_SEPARATOR
            ):
                raise ValueError(
                    f"{paths[0]} may be any of {names}; name the sources' files"
                )
        return patterns_by_source.get(source.name, [])

    def watched_pattern(self, folder: str, source: Source) -> str:
        """Return a single glob pattern matching a source's existing and future files."""
        escaped_names = list(map(files.literal, self.names_of(source)))
        patterns = escaped_names or [
            source.name,
            f"*{source.name}*.csv",
            f"*{source.name}*.csv.gz",
        ]
        return files.join(folder, "{" + ",".join(patterns) + "}")
