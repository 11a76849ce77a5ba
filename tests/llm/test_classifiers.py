"""Test the quality and toxicity classifiers on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import quality, recurrent, toxicity
from ordermill.llm.labels import training_labels, to_predictions
from ordermill.llm.text_statistics import STATISTICS, text_statistics
from ordermill.llm.toxicity_model import Windows
from ordermill.llm.words import split_casefolded_words
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, create_labels_df, edge_case_rows

# Made-up insults.
INSULTS = [
    stem + suffix for stem in ("grox", "snyrk") for suffix in ("", "er", "ish", "face")
]

JUNK_TRANSFORMS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(12)),
    lambda words: " ".join(f"{word}$$$" for word in words),
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_training_uses_only_valid_labels_outside_held_out_fold(spark):
    held_out_id = next(filter(is_held_out, range(99)))
    a, b, c, *_ = (n for n in range(99) if not is_held_out(n))
    label_rows = [
        (held_out_id, 1),
        (None, 1),
        (a, 0),
        (a, 0),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (c, 7),
    ]
    assert collect_sorted_rows(
        training_labels(create_labels_df(spark, label_rows), "label")
    ) == [(a, 0), (b, 1)]
    scores_df = spark.sql(f"VALUES ({held_out_id}, 0.3d), (null, 0.29d)").toDF(
        "doc_id", "score"
    )
    assert collect_sorted_rows(to_predictions(scores_df, 0.3)) == [
        (held_out_id, True, 0.3, 1),
        (None, False, 0.29, 0),
    ]


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Ab, 12 12\nAb, 12 12\n\né$"), (2, None), (3, " ")])
    stats_by_id = dict(
        collect_sorted_rows(docs.select("doc_id", text_statistics("text")))
    )
    ratios = [
        2 / 16,
        8 / 16,
        2 / 16,
        1 / 16,
        4 / 7,
        1,
        4 / 7,
        3 / 7,
        2 / 7,
        1 / 7,
        1 / 3,
    ]
    assert stats_by_id[1] == pytest.approx(
        [*np.log([8, 16 / 7, 7 / 3]), *np.sqrt(ratios)]
    )
    assert stats_by_id[2] == stats_by_id[3] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-0.5 * (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2))
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_regression_pools_adjacent_violators():
    _, curve = quality.fit_isotonic(
        np.arange(5.0), [0, 0.8, 0.6, 0.1, 1], [1, 1, 1, 2, 1]
    )
    assert curve == pytest.approx([0, 0.4, 0.4, 0.4, 1])


@pytest.fixture(scope="module")
def graded():
    generator = TextGenerator(5)
    texts = [generator.text(generator.random.randint(20, 300)) for _ in range(400)]
    return [
        (n, text, 1) if n % 5 else (n, JUNK_TRANSFORMS[n // 5 % 4](text.split()), 0)
        for n, text in enumerate(texts)
    ]


def test_quality_classifies_held_out_documents_and_handles_edge_cases(at_scale, graded):
    rows = [row[:2] for row in graded] + edge_case_rows()
    # Invert the held-out labels to expose any leakage into training.
    labels = create_labels_df(
        at_scale, [(n, label ^ is_held_out(n)) for n, _, label in graded]
    )
    docs = documents(at_scale, rows)
    train_labels = training_labels(labels, "label")
    score_rows = collect_sorted_rows(quality.quality_scores(docs, train_labels))
    scores = dict(score_rows)
    assert len(score_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in score_rows
    )
    assert all((scores[n] >= 0.3) == label for n, _, label in graded if is_held_out(n))
    assert scores[9000] == scores[9002] == scores[9003] == 0

    filtered_df = quality.drop_low_quality(docs, train_labels)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (n,) for n, score in score_rows if score >= 0.3
    ]


def test_aggregated_normal_equations_match_direct_ridge_fit(at_scale, graded):
    stats_df = quality.measure(documents(at_scale, [row[:2] for row in graded]))
    model = quality.fit_quality(
        stats_df, create_labels_df(at_scale, [row[::2] for row in graded]), 32
    )
    features = model.features(
        np.array([statistics for _, statistics in collect_sorted_rows(stats_df)])
    )
    targets = np.array([label for _, _, label in graded])
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(33), features.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_gradients = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    trace = recurrent.forward(weights, inputs, mask, for_training=True)
    weight_gradients, input_gradients = recurrent.backward(
        weights, trace, logit_gradients
    )
    for values, gradient in [
        (inputs, input_gradients),
        *zip(weights.values(), weight_gradients.values()),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            logit_deltas = (
                recurrent.forward(weights, inputs, mask).logits - trace.logits
            )
            values[index] -= 1e-6
            assert logit_deltas @ logit_gradients / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_windows_overlap_and_cover_all_words_within_each_text():
    word_counts = [0, 1, 32, 33, 48, 49, 100, 0]
    words = split_casefolded_words(pa.array(["a " * count for count in word_counts]))
    windows = Windows.over(words)
    assert np.diff(windows.bounds).tolist() == [0, 1, 1, 2, 2, 3, 6, 0]
    for text_index, (start, end) in enumerate(zip(windows.bounds, windows.bounds[1:])):
        spans = map(range, windows.starts[start:end], windows.ends[start:end])
        assert set().union(*spans) == set(
            range(*words.bounds[text_index : text_index + 2])
        )


def test_detects_toxicity_in_held_out_documents_at_any_position_and_in_unseen_spellings(
    spark,
):
    generator, rows = TextGenerator(6), []
    for n in range(400):
        words = generator.text(generator.random.randint(5, 200)).split(" ")
        for insult in generator.random.choices(INSULTS, k=2 * (n % 4 == 0)):
            words.insert(generator.random.randint(0, len(words)), insult)
        rows.append((n, " ".join(words)))
    unseen_toxic_rows = [
        (500, generator.text(50_000) + " groxface"),
        (501, f"{generator.text(9)} SNYRKISHLY!!!"),
    ]
    all_rows = rows + unseen_toxic_rows + edge_case_rows()
    labels = create_labels_df(
        spark, [(n, int((n % 4 == 0) ^ is_held_out(n))) for n, _ in rows]
    )
    scores_df = toxicity.toxicity_scores(
        documents(spark, all_rows), training_labels(labels, "label")
    )
    score_rows = collect_sorted_rows(scores_df)
    assert len(score_rows) == len(all_rows) and all(
        0 <= score <= 1 for _, score in score_rows
    )
    assert [n for n, score in score_rows if score >= 0.5] == [
        *range(0, 400, 4),
        500,
        501,
    ]
    assert dict(score_rows)[9000] == 0


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs = documents(spark, [(n, "x" * (100 if n % 2 else 10)) for n in range(60)] * 2)
    labels = create_labels_df(spark, [(n, n % 2) for n in range(999)])
    sample = toxicity.sample_training_data(docs, labels, rows=8, size=350, seed=0)
    assert sorted(map(len, sample["text"].to_pylist())) == [10] * 8 + [100] * 3


@pytest.mark.parametrize(
    "scores, unlabelled", [(quality.quality_scores, 1), (toxicity.toxicity_scores, 0)]
)
def test_scoring_handles_no_documents_no_labels_and_single_class(
    spark, scores, unlabelled
):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert (
        collect_sorted_rows(scores(docs.limit(0), create_labels_df(spark, [(1, 1)])))
        == []
    )
    assert collect_sorted_rows(scores(docs, create_labels_df(spark, []))) == [
        (1, unlabelled),
        (2, 0),
    ]
    opposite_label = 1 - unlabelled
    assert collect_sorted_rows(
        scores(docs, create_labels_df(spark, [(1, opposite_label)]))
    ) == [(1, opposite_label), (2, 0)]
