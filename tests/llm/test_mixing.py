"""Tests for data mixing: target allocation, min-cost flow optimality and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordermill.llm import routing
from ordermill.llm.mixing import plan_mix
from ordermill.llm.queries import plan_standard_mix
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, edge_case_rows


def test_excess_over_cap_is_redistributed():
    weights = {"a": 3, "b": 1, "c": 2, "d": 0}
    caps = {"a": 20, "b": 200, "c": 70, "d": 9, "e": 9}
    assert routing.allocate_capped_shares(150, weights, caps) == {
        "a": 20,
        "b": 60,
        "c": 70,
        "d": 0,
        "e": 0,
    }


@pytest.mark.parametrize("seed", range(40))
def test_min_cost_max_flow_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(routing, "COST_STEPS", 2)
    rng = random.Random(seed)
    memberships = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c")], 3
    )
    patterns = {pattern: rng.choice([2, 4]) for pattern in memberships}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(inflow[s] > quotas[s] for s in inflow) or any(
            outflow[p] > 2 * patterns[p] for p in outflow
        ):
            return -1, 0
        return sum(amounts), -sum(
            2 * n // patterns[p] for p in outflow for n in range(outflow[p])
        )

    flows = routing.min_cost_max_flow(patterns, quotas, max_repeats=2)
    best_score = max(
        map(score_flow, product(*[range(quotas[source] + 1) for _, source in arcs]))
    )
    assert (
        score_flow([flows[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_standard_mix_meets_targets_regardless_of_partitioning(spark, at_scale):
    generator = TextGenerator(9)
    sources = ["Z", *["a"] * 6, "b", "b", "é", None, None]
    rows = [(n, generator.text(n * 7 % 90), sources[n % 12]) for n in range(600)]
    mix = plan_standard_mix(documents(at_scale, rows, ", source string"))
    decisions = {row.doc_id: row for row in mix.decisions().collect()}

    sizes, sampled_sizes = Counter(), Counter()
    for n, text, source in rows:
        assert decisions[n].size == len(text.split())
        assert decisions[n].taken in (0, decisions[n].size, 2 * decisions[n].size)
        sizes[source] += decisions[n].size
        sampled_sizes[source] += decisions[n].taken
    # With weights 3, 1, 2, 3 and 1, every source except the largest reaches its cap.
    targets = {source: 2 * size for source, size in sizes.items() if source != "a"}
    targets["a"] = 1.5 * sizes.total() - sum(targets.values())
    for n, _, source in rows:
        assert (decisions[n].source_size, decisions[n].target) == (
            sizes[source],
            targets[source],
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.001)
    target_error = abs(targets["a"] - sampled_sizes["a"])
    assert all(
        row.size >= 2 * target_error
        for row in decisions.values()
        if row.taken < row.size
    )

    copy_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert copy_counts == {
        n: row.taken // row.size for n, row in decisions.items() if row.taken
    }
    repartitioned_mix = plan_standard_mix(
        documents(spark, rows[::-1], ", source string").repartition(3)
    )
    assert collect_sorted_rows(repartitioned_mix.decisions()) == collect_sorted_rows(
        mix.decisions()
    )


def test_shared_documents_are_assigned_to_minimize_repeats(spark):
    memberships = [["web"]] * 60 + [["web", "books", "web"]] * 20 + [["books"]] * 20
    rows = [(n, f"w{n} " * 10, sources) for n, sources in enumerate(memberships)]
    docs = documents(spark, rows, ", sources array<string>")

    def get_assignments(seed):
        mix = plan_mix(
            docs, F.col("sources"), {"web": 1, "books": 1}, scale=0.8, seed=seed
        )
        return [
            names
            for _, names in collect_sorted_rows(
                mix.decisions().select("doc_id", "taken_for")
            )
        ]

    assignments = get_assignments(seed=0)
    assert assignments[60:] == [["books"]] * 40
    assert sorted(assignments[:60]) == [[]] * 20 + [["web"]] * 40
    assert get_assignments(seed=1) != assignments


def test_mix_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (*row, "ab"[n % 2] if n < 9 else None) for n, row in enumerate(edge_case_rows())
    ]
    docs = documents(spark, [*rows, (1, None, "wordless")], ", source string")
    mix = plan_standard_mix(docs)
    decisions = mix.decisions().collect()
    assert len(decisions) == len(rows) + 1
    assert all(0 <= row.taken <= 2 * row.size for row in decisions)
    assert mix.documents().columns == docs.columns
    assert mix.documents().count() == sum(len(row.taken_for) for row in decisions)
    assert collect_sorted_rows(plan_standard_mix(docs.limit(0)).decisions()) == []
