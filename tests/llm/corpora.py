"""Small synthetic test corpora. All words, insults, pages and licence holders are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size score label fold draw pattern block content length words seeds variant ranges "
    "statistics component_id kept start host licenses category taken"
).split()


class TextGenerator:
    """Generate random sentences of synthetic words with a skewed frequency distribution."""

    def __init__(self, seed: int = 0, syllables: list[str] = SYLLABLES):
        self.random = random.Random(seed)
        self.syllables = syllables

    def words(self, count: int) -> list[str]:
        lengths = self.random.choices([1, 2, 3, 4], k=count)
        return [
            "".join(self.random.choices(self.syllables, k=length)) for length in lengths
        ]

    def text(self, word_count: int) -> str:
        separators = self.random.choices(
            [" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=word_count
        )
        return "".join(
            word + separator
            for word, separator in zip(self.words(word_count), separators)
        ).strip()

    def edited(self, text: str, edit_count: int) -> str:
        """Apply `edit_count` random word substitutions, insertions or deletions to the text."""
        words = text.split(" ")
        for _ in range(edit_count):
            index, (delete_count, insert_count) = self.random.randrange(
                len(words)
            ), self.random.choice(_EDITS)
            words[index : index + delete_count] = self.words(insert_count)
        return " ".join(words)


_EDITS = ((1, 1), (0, 1), (1, 0))


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank or very long text and null, duplicate or conflicting IDs."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(40)
    null_id_text = generator.text(40)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\u00a0",
        "…",
        "東京 😀 Ünï\x00code",
        "x" * 50_000,
    ]
    return [
        *enumerate([*texts, generator.text(400_000)], first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 20, generator.text(40)),
        (None, null_id_text),
        (None, generator.text(40)),
        (first_id + 21, null_id_text),
        (-(2**62), generator.text(3)),
    ]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names, which every operator must tolerate."""
    return df.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, any `extra_ddl` columns and the conflicting columns."""
    return with_conflicting_columns(
        table(spark, f"doc_id long, text string{extra_ddl}", rows)
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `label` columns."""
    return table(spark, "doc_id long, label int", rows)
