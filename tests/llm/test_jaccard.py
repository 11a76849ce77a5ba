"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.llm import jaccard
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, edge_case_rows


def shingles(text, n=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def all_links(rows, threshold=Fraction(3, 4), n=5):
    shingle_sets = [shingles(text, n) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= threshold * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def brute_force(rows):
    components = [{index} for index in range(len(rows))]
    for i, j in all_links(rows):
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    return Counter(
        (
            doc_id,
            len(shingles(text)),
            min({rows[i][0] for i in component} - {None}, default=None),
        )
        for (doc_id, text), component in zip(rows, components)
    )


@pytest.fixture(scope="module")
def corpus():
    generator, texts = TextGenerator(1), []
    for word_count in (9, 30, 60, 120):
        base_text = generator.text(word_count)
        texts += [
            generator.edited(base_text, generator.random.randint(0, 3))
            for _ in range(30)
        ]
    edited_text = generator.text(80)
    for _ in range(25):
        texts.append(edited_text := generator.edited(edited_text, 2))
    template = generator.text(70)
    texts += [f"{template} {generator.text(length % 30)}" for length in range(60)]
    texts += [
        "One Two",
        "one\ttwo\n",
        "one two three",
        "É a",
        "é a",
        "a a a a a a",
        "a " * 9,
    ]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force(at_scale, corpus):
    rows = corpus + edge_case_rows()
    result_df = jaccard.jaccard_components(documents(at_scale, rows))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(collect_sorted_rows(result_df)) == brute_force(rows)


def test_pairs_and_members_match_brute_force_at_custom_threshold(spark, corpus):
    links = jaccard.find_similar_pairs(
        documents(spark, corpus), threshold=0.6, shingle_words=3
    )
    group_by_doc_id = dict(collect_sorted_rows(links.members))
    pair_counts = Counter(
        frozenset(row[:2]) for row in collect_sorted_rows(links.pairs)
    )
    assert set(pair_counts.values()) == {1}
    assert set(all_links(corpus, Fraction(3, 5), 3)) == {
        (i, j)
        for i, j in combinations(sorted(group_by_doc_id), 2)
        if group_by_doc_id[i] == group_by_doc_id[j]
        or frozenset((group_by_doc_id[i], group_by_doc_id[j])) in pair_counts
    }


def test_threshold_is_inclusive_and_one_row_per_component_is_retained(spark):
    def make_text(prefix, shingle_count):
        return " ".join(f"{prefix}{n}" for n in range(shingle_count + 4))

    rows = [
        (4, make_text("a", 100)),
        (3, make_text("a", 75)),
        (2, make_text("b", 100)),
        (1, make_text("b", 74)),
    ]
    docs = documents(
        spark, [*rows, rows[1], (None, make_text("a", 100)), (5, None), (6, None)]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    generator = TextGenerator(2)
    pair_counts = []
    original_verify = jaccard._GroupedJoin.verified
    base_text = generator.text(200)
    rows = [(n, f"{generator.edited(base_text, n % 3)} copy{n}") for n in range(900)]

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._GroupedJoin, "verified", count_and_verify)
    result_df = jaccard.jaccard_components(documents(spark, rows))
    assert collect_sorted_rows(result_df.groupBy("component_id").agg(F.count("*"))) == [
        (0, 900)
    ]
    assert sum(pair_counts) < 10 * len(rows)


def test_empty_input_has_no_components_and_zero_threshold_is_rejected(spark):
    assert collect_sorted_rows(jaccard.jaccard_components(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_components(documents(spark, []), threshold=0)
