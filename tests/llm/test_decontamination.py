"""Test detection of exact, edited and partial benchmark copies, and Smith-Waterman alignment."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.alignment import smith_waterman
from ordermill.llm.decontamination import (
    DecontaminationSettings,
    detect_contamination,
    drop_contaminated,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    documents,
    edge_case_rows,
    table,
    with_conflicting_columns,
)


def reference_alignment_score(left, right):
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal_score = scores[i, j] + (2 if left[i] == right[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14).map(np.array)] * 2)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(item, passage)
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


@pytest.fixture(scope="module")
def planted():
    generator = TextGenerator(8)
    instruction = " ".join(generator.words(16))
    items = [generator.words(40) for _ in range(8)]
    prompts = [f"{instruction} {generator.text(20)}" for _ in range(30)]
    reworded = [word if n % 4 else "other" for n, word in enumerate(items[2])]
    copies = [
        items[0],
        [f"“{word.upper()}”,\n" for word in items[1]],
        reworded,
        generator.edited(" ".join(items[3]), 8).split(),
        items[4][20:33],
        [*items[5][:20], *generator.words(6), *items[5][20:], *items[6]],
    ]
    rows = [
        (n, " ".join([*generator.words(50), *copy])) for n, copy in enumerate(copies)
    ]
    rows += [(10, " ".join([*generator.words(60_000), *items[0]])), (11, prompts[0])]
    rows += [(100 + n, " ".join([*items[7], *generator.words(5)])) for n in range(100)]
    clean_texts = [
        " ".join(items[4][20:28]),
        f"{instruction} {generator.text(30)}",
        " ".join(items[0][::-1]),
    ]
    rows += enumerate(clean_texts + [generator.text(200) for _ in range(150)], 1000)
    benchmark_texts = [
        *map(" ".join, items),
        *prompts,
        None,
        "",
        "ba de",
        " ".join(items[0]).upper(),
    ]
    return rows + edge_case_rows(), list(enumerate(benchmark_texts))


def test_flags_only_contaminated_documents(at_scale, planted):
    rows, items = planted
    results = collect_sorted_rows(
        detect_contamination(
            documents(at_scale, rows), create_benchmark_df(at_scale, items)
        )
    )
    assert len(results) == len(rows)
    assert {row[0]: row[3] for row in results if row[1]} == {
        **{0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 10: 0, 11: 8},
        **dict.fromkeys(range(100, 200), 7),
    }
    results_by_id = {row[0]: row[1:] for row in results}
    assert results_by_id[0] == (True, 1, 0, 1.0, 50, 90)
    assert results_by_id[5] == (True, 2, 6, 1.0, 96, 136)
    assert results_by_id[9000] == (False, 0, None, None, None, None)


def test_splitting_benchmark_into_blocks_drops_same_documents(spark, planted):
    rows, items = planted
    docs = documents(spark, [*rows, (None, rows[0][1]), (1000, rows[1][1])])
    decontaminated_df = drop_contaminated(
        docs,
        create_benchmark_df(spark, items),
        DecontaminationSettings(block_words=800),
    )
    assert decontaminated_df.columns == docs.columns
    clean_rows = [row for row in rows if row[0] not in range(1000)]
    assert collect_sorted_rows(decontaminated_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


@pytest.fixture(scope="module")
def shared(at_scale):
    """Return detection results for synthetic items sharing passages, a template or an instruction."""
    generator = TextGenerator(21)
    instruction = generator.words(16)
    prefix = generator.words(15)
    suffix = generator.words(15)
    passages = [generator.words(200) for _ in range(4)]
    item_groups = [
        [[*passages[0], *generator.words(10)] for _ in range(20)],
        [[*passages[1], *generator.words(10)] for _ in range(21)],
        [[*instruction, *passages[2], *generator.words(10)] for _ in range(60)],
        [[*passages[3], *generator.words(250)] for _ in range(21)],
        [[*prefix, f"slot{n}", *suffix] for n in range(25)],
        [
            [*instruction, *[f"own{n}x{position}" for position in range(20)]]
            for n in range(30)
        ],
    ]
    reworded = [
        word if n < 16 or n % 2 else "other" for n, word in enumerate(item_groups[5][7])
    ]
    copies = [
        *passages,
        passages[1][90:103],
        [*prefix, "other", *suffix],
        instruction,
        reworded,
    ]
    rows = [
        (n, " ".join([*generator.words(50), *copy])) for n, copy in enumerate(copies)
    ]
    items = [
        (100 * group_index + n, " ".join(words))
        for group_index, group in enumerate(item_groups)
        for n, words in enumerate(group)
    ]
    # Include every benchmark word in the corpus, with no two adjacent in this document.
    rows.append(
        (
            99,
            " other other ".join(
                sorted({w for _, text in items for w in text.split()})
            ),
        )
    )
    results = collect_sorted_rows(
        detect_contamination(
            documents(at_scale, rows), create_benchmark_df(at_scale, items)
        )
    )
    return {row[0]: row[1:] for row in results}


def test_detects_passage_shared_by_any_number_of_items(shared):
    assert shared[0] == (True, 20, 0, pytest.approx(200 / 210), 50, 250)
    assert shared[1] == (True, 21, 100, pytest.approx(200 / 210), 50, 250)
    assert shared[2] == (True, 60, 200, pytest.approx(200 / 226), 50, 250)
    assert shared[3] == (True, 21, 300, pytest.approx(200 / 450), 50, 250)
    assert shared[4] == (True, 21, 100, pytest.approx(13 / 210), 50, 63)


def test_detects_template_without_variant_specific_word(shared):
    assert shared[5] == (True, 25, 400, pytest.approx(59 / 62), 50, 81)


def test_shared_instruction_is_flagged_only_with_item_specific_text(shared):
    assert shared[6] == shared[99] == (False, 0, None, None, None, None)
    assert shared[7] == (True, 1, 507, pytest.approx(42 / 72), 50, 86)


def test_empty_inputs_have_no_contamination(spark):
    docs = documents(spark, [(1, "a b c")])
    items = create_benchmark_df(spark, [(1, "a b c")])
    assert collect_sorted_rows(detect_contamination(docs.limit(0), items)) == []
    assert collect_sorted_rows(
        detect_contamination(docs, items.limit(0)).select("contaminated")
    ) == [(False,)]
