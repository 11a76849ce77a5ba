"""Read CSV exports with any number of files per source, each with its own header.

Spark's CSV reader applies one file's header to all files. Instead, the files are read as text,
which also keeps large files splittable across tasks, and each line is joined to its file's header.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.csv_fields import (
    closes_quote,
    has_odd_quotes,
    parse_header,
    split_fields,
    cast_field,
    unquote,
)
from ordermill.operators.ordered import (
    OrderedRows,
    min_before,
    previous_value,
    sum_before,
)
from ordermill.operators.ranks import row_index_in_partition
from ordermill.operators.shapes import prevent_inlining, named, create_empty_df, stack
from ordermill.operators.skew import HotKeys, salted_join
from ordermill.schemas import CSV_LINES, LINE_NO, TEXT, Source
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.sources import files
from ordermill.sources.export_format import ExportFormat

logger = logging.getLogger(__name__)

FILE_KEY = ["source_name", "file_name"]
LINES_TABLE = "csv_lines.parquet"

# Column in `CsvFiles.records` with a malformed line's text and reason. No header can collide with it.
MALFORMED = "_malformed"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files.

    `headers` has one row per file: source_name, file_name and header (an array of column names).
    `lines` has one row per data line, with the same columns plus line_text and line_no, the sort
    key within a source. `odd_lines` is the count of lines with an odd number of quotes.
    """

    headers: DataFrame
    lines: DataFrame
    file_count: int
    odd_lines: int

    @classmethod
    def from_text(cls, text_df: DataFrame) -> CsvFiles:
        """Index the output of `label_text_lines`, ordering lines by file name, then by position.

        A first pass extracts each file's header and counts the lines in each file split. The window
        that computes line offsets has one row per split, no more than Spark holds to plan the scan.
        """
        _pin_file_splits(text_df.sparkSession)
        split_key = [*FILE_KEY, "file_path", "split_start"]
        indexed_df = text_df.withColumn("place", row_index_in_partition())
        is_first_split = F.col("split_start") == 0
        source_window = Window.partitionBy("source_name").orderBy(*split_key[1:])
        splits_df, counts = _materialize_split_index(
            indexed_df.groupBy(*split_key)
            .agg(
                F.min("place").alias("first_place"),
                F.count("*").alias("lines"),
                F.count_if(has_odd_quotes(F.col("line_text"))).alias("odd_lines"),
                F.min_by(F.when(is_first_split, F.col("line_text")), "place").alias(
                    "header"
                ),
            )
            .withColumn(
                "lines_before", F.sum("lines").over(source_window) - F.col("lines")
            )
            .withColumn(
                "header", F.last("header", ignorenulls=True).over(source_window)
            ),
            is_first_split,
        )
        index_in_split = F.col("place") - F.col("first_place")
        index_in_split = F.when(
            index_in_split.between(0, F.col("lines") - 1), index_in_split
        ).otherwise(
            F.raise_error(
                "the CSV files, or how they are split, changed while they were read"
            )
        )
        line_no = F.col("lines_before") + index_in_split + 1
        lines_df = (
            indexed_df.join(splits_df, split_key, "left")
            .filter(~is_first_split | (index_in_split > 0))
            .select(*FILE_KEY, "header", line_no.alias(LINE_NO), "line_text")
        )
        return cls(
            splits_df.filter(is_first_split).select(*FILE_KEY, "header"),
            lines_df,
            **counts,
        )

    @classmethod
    def from_table(cls, table_df: DataFrame) -> CsvFiles:
        """Index files that were landed as a table of lines, preserving their line numbers."""
        index_df, counts = _materialize_split_index(
            table_df.groupBy(*FILE_KEY).agg(
                F.min(LINE_NO).alias("header_no"),
                F.count_if(has_odd_quotes(F.col("line_text"))).alias("odd_lines"),
                F.min_by("line_text", LINE_NO).alias("header"),
            ),
            opens_file=F.lit(True),
        )
        lines_df = (
            salted_join(
                table_df,
                index_df,
                FILE_KEY,
                "inner",
                HotKeys(table_df, "file_name").by(LINE_NO),
            )
            .filter(F.col(LINE_NO) > F.col("header_no"))
            .select(*FILE_KEY, "header", LINE_NO, "line_text")
        )
        return cls(index_df.select(*FILE_KEY, "header"), lines_df, **counts)

    def with_whole_records(self) -> CsvFiles:
        """Reassemble records with line breaks in quoted values, joining their lines with line feeds.

        A multiline record spans from one line with an odd number of quotes to the next, so only
        those lines are sorted and only multiline records are regrouped. Files remain splittable. A
        quote that is never properly closed makes its own line malformed without affecting others.
        """
        if self.odd_lines == 0:
            return self
        spans_df = materialize(_find_multiline_records(self.lines))
        lines_df = self.lines.join(spans_df, [*FILE_KEY, LINE_NO], "left")
        sorted_lines = F.sort_array(F.collect_list(F.struct(LINE_NO, "line_text")))
        multiline_df = (
            lines_df.filter(F.col("record_no").isNotNull())
            .groupBy(*FILE_KEY, "header", F.col("record_no").alias(LINE_NO))
            .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        )
        single_line_df = lines_df.filter(F.col("record_no").isNull()).drop("record_no")
        return replace(self, lines=single_line_df.unionByName(multiline_df))

    def checked_lines(self) -> DataFrame:
        """Return the lines with their parsed `fields` and, if malformed, the reason in `defect`."""
        text = F.col("line_text")
        parse_error = F.when(
            F.col("fields").isNull() | closes_quote(text), "unclosed_quote"
        ).when(F.size("fields") > F.size("header"), "too_many_fields")
        parsed_df = self.lines.withColumn(
            "fields", prevent_inlining(split_fields(text))
        )
        return parsed_df.withColumn("defect", F.when(text != "", parse_error))

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines with their raw text and rejection reason."""
        malformed_df = self.checked_lines().filter(F.col("defect").isNotNull())
        return malformed_df.select(
            *FILE_KEY, LINE_NO, "line_text", F.col("defect").alias("reason")
        )

    def extra_names(self, source: Source) -> list[str]:
        """Return the sorted header names that are not in the schema of `source`.

        A file whose first line has no declared column is treated as headerless and adds no columns.
        """
        is_header = F.arrays_overlap("header", F.lit(list(source.columns)))
        names, headerless_count = (
            self.headers.filter(F.col("source_name") == source.name)
            .select(F.explode_outer(F.when(is_header, F.col("header"))).alias("name"))
            .agg(F.collect_set("name"), F.count_if(F.col("name").isNull()))
            .first()
        )
        if headerless_count:
            logger.warning("%s: %d files have no header", source.name, headerless_count)
        return sorted(set(names).difference(source.columns))

    def records(self, source: Source, extra_names: Sequence[str] = ()) -> DataFrame:
        """Like `rows`, but also return malformed lines, with the `MALFORMED` column populated."""

        def extract_field(name: str) -> Column:
            position = F.array_position("header", name).cast("int") - 1
            return unquote(F.get("fields", position))

        non_empty_df = self.checked_lines().filter(
            (F.col("source_name") == source.name) & (F.col("line_text") != "")
        )
        reason = F.col("defect").alias("reason")
        malformed = F.when(reason.isNotNull(), F.struct("line_text", reason)).alias(
            MALFORMED
        )
        column_mapping = map_header_to_columns(source, extra_names)
        raw_fields = [
            extract_field(name).alias(column) for name, column in column_mapping.items()
        ]
        return non_empty_df.select(
            "file_name", LINE_NO, *raw_fields, malformed
        ).withColumns(
            {
                column: cast_field(named(column), source.columns.get(column, TEXT))
                for column in column_mapping.values()
            }
        )

    def rows(self, source: Source, extra_names: Sequence[str] = ()) -> DataFrame:
        """Return the typed rows of `source`, with file_name and line_no.

        Columns missing from a file or a short line are null. Empty and malformed lines are dropped.
        """
        return (
            self.records(source, extra_names)
            .filter(F.isnull(MALFORMED))
            .drop(MALFORMED)
        )


def label_text_lines(text_df: DataFrame, source_name: str) -> DataFrame:
    """Label the lines of a batch or streaming text scan with their source, file and split."""
    return text_df.select(
        F.lit(source_name).alias("source_name"),
        _file_name().alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def read_csv_files(
    spark: SparkSession, folder: str, source: Source | None = None
) -> CsvFiles:
    """Read a source's CSV data in `folder` from files or a lines table. Raise if there is none.

    If `source` is None, read all available CSV files, including those from unknown sources.
    """
    export_format = ExportFormat.of(spark)
    table_path = files.join(folder, LINES_TABLE)
    if not export_format.file_sources and files.exists(spark, table_path):
        lines_df = spark.read.schema(CSV_LINES).parquet(table_path)
        if source is not None:
            lines_df = lines_df.filter(F.col("source_name") == source.name)
        csv_files = CsvFiles.from_table(lines_df)
    else:
        if source is None:
            patterns = export_format.files_by_source(spark, folder)
        else:
            patterns = {source.name: export_format.files_of(spark, folder, source)}
        text_dfs = [
            label_text_lines(spark.read.text(paths), name)
            for name, paths in patterns.items()
            if paths
        ]
        if text_dfs:
            csv_files = CsvFiles.from_text(stack(text_dfs))
        else:
            csv_files = CsvFiles.from_table(create_empty_df(spark, CSV_LINES))
    if source is not None and csv_files.file_count == 0:
        raise FileNotFoundError(f"no {source.name} export in {folder}")
    return csv_files.with_whole_records() if export_format.multiline else csv_files


def map_header_to_columns(source: Source, extra_names: Sequence[str]) -> dict[str, str]:
    """Map header names to column names, prefixing extra columns as needed to avoid collisions."""
    column_mapping = {name: name for name in source.columns}
    used_names = {"", "file_name", LINE_NO, *source.columns}
    for name in extra_names:
        column = name
        while column.lower() in used_names or column.startswith("_"):
            column = f"{source.name}_{column}"
        used_names.add(column.lower())
        column_mapping[name] = column
    return column_mapping


def _materialize_split_index(
    splits_df: DataFrame, opens_file: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize each file split's parsed `header` and counts, and collect the overall totals."""
    return materialize_with_metrics(
        splits_df.withColumn("header", parse_header(F.col("header"))),
        file_count=F.count_if(opens_file),
        odd_lines=total("odd_lines"),
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's first line number, `record_no`.

    Most lines with an odd number of quotes can only open or only close a quoted value, which
    determines the quote state after them. Ambiguous lines, which could do either, toggle the state
    starting from the last unambiguous line.
    """
    text = F.col("line_text")
    can_open = split_fields(text).isNull().alias("opens")
    can_close = closes_quote(text).alias("closes")
    odd_quotes_df = materialize(
        lines_df.filter(has_odd_quotes(text)).select(
            *FILE_KEY, LINE_NO, can_open, can_close
        )
    )
    position = F.col("place")
    next_unquoted_position = (position + 1 + F.col("opens").cast("int")).alias("at")
    known_state = F.when(
        ~(F.col("opens") & F.col("closes")), F.struct(-position, next_unquoted_position)
    )
    quote_states = (
        OrderedRows.of(odd_quotes_df, FILE_KEY, [LINE_NO])
        .with_running(
            place=sum_before(F.lit(1)), record_no=previous_value(F.col(LINE_NO))
        )
        .with_running(outside=min_before(known_state))
    )
    is_in_quotes = (position - F.coalesce("outside.at", F.lit(0))) % 2 != 0
    return quote_states.rows.filter(is_in_quotes & F.col("closes")).select(
        *FILE_KEY,
        "record_no",
        F.explode(F.sequence("record_no", LINE_NO)).alias(LINE_NO),
    )


def _file_name() -> Column:
    # Spark percent-encodes the name. Escape plus signs, which `url_decode` would turn into spaces.
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits identical in both passes. By default they vary with the executor count."""
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
