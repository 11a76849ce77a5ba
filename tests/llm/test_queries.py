"""Tests for corpus queries on the sample data and for the pipeline on a synthetic corpus."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from ordermill.llm import queries
from ordermill.queries import sql
from tests.compare import (
    Result,
    assert_results_equal,
    collect_result,
    collect_sorted_rows,
)
from tests.llm.corpora import TextGenerator, documents, table


def query_duckdb(folder, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        relation = connection.sql(statement)
        return Result(relation.columns, relation.fetchall())


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "query", [queries.jaccard_components, queries.exact_duplicates]
)
def test_query_matches_reference_sql(spark, sample, query):
    statement = sql.statement(query.__name__, Path(queries.__file__).with_name("sql"))
    assert_results_equal(
        collect_result(query(spark, sample)), query_duckdb(sample, statement)
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, sample, query, label):
    labels_df = queries.read_table(spark, sample, "labels")
    held_out = (
        query(spark, sample).filter("held_out").join(labels_df, "doc_id").collect()
    )
    assert (
        sum(row.predicted == row[label] for row in held_out)
        >= 0.95 * len(held_out)
        > 50
    )


def test_page_language_matches_url_path(spark, sample):
    predictions = queries.page_languages(spark, sample).collect()
    assert (
        sum(f"/{row.lang}/" in row.url for row in predictions)
        >= 0.98 * len(predictions)
        > 200
    )


def write_corpus(spark, folder, rows, quality_labels, benchmark_items):
    documents(spark, rows, ", source string").write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", quality_labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    generator = TextGenerator(10)
    benchmark_text = generator.text(30)
    clean = {n: generator.text(100 + n) for n in range(120)}
    low_quality = {
        n: " ".join(f"{word.upper()}$$$" for word in generator.words(90))
        for n in range(200, 240)
    }
    duplicates = {300: clean[0], 301: generator.edited(clean[1], 1)}
    contaminated = {400: f"{generator.text(80)} {generator.edited(benchmark_text, 2)}"}
    texts = clean | low_quality | duplicates | contaminated | {500: None, 501: ""}
    rows = [(n, text, ["a", "b", None][n % 3]) for n, text in texts.items()]
    quality_labels = [(n, int(n in clean)) for n in [*clean, *low_quality]]
    folder = write_corpus(
        spark, tmp_path, [*rows, rows[5]], quality_labels, [(1, benchmark_text)]
    )

    docs, id_counts_by_stage = queries.read_table(spark, folder, "documents"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts_by_stage[0] == Counter([*clean, 5, *duplicates, *contaminated])
    assert id_counts_by_stage[1:3] == [
        Counter([*clean, *contaminated]),
        Counter([*clean]),
    ]
    word_counts = {n: len(text.split()) for n, text in clean.items()}
    assert (
        set(id_counts_by_stage[3].values()) == {1, 2}
        and id_counts_by_stage[4] == id_counts_by_stage[3]
    )
    mixed_word_count = sum(word_counts[n] for n in id_counts_by_stage[3].elements())
    assert mixed_word_count == pytest.approx(1.5 * sum(word_counts.values()), rel=0.01)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (result.columns, collect_sorted_rows(result)) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
