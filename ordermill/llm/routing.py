"""Compute per-source word quotas for a mix and allocate words to them from aggregate counts.

A pattern is the set of sources that a document belongs to. Documents with the same pattern are
interchangeable, so only the word count per pattern matters here.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the cost per word increases during one pass over a pattern.
COST_STEPS = 8


def sort_sources(sources: Iterable[Source]) -> list[Source]:
    """Sort sources by code point, nulls last."""
    return sorted(sources, key=lambda source: (source is None, source or ""))


def source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return the word count per source. A document counts toward every source it belongs to."""
    sizes: Counter[Source] = Counter()
    for pattern, words in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, words))
    return {source: sizes[source] for source in sort_sources(sizes)}


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source)]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        uncapped_share = (
            total * weights[source] / max(remaining_weight, weights[source])
        )
        shares[source] = float(min(caps[source], uncapped_share))
        total -= shares[source]
        remaining_weight -= weights[source]
    return shares


def min_cost_max_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's words to its sources by solving a minimum-cost maximum flow.

    A pattern's words enter the network through parallel arcs of increasing cost, each with capacity
    for a fraction of one pass, so repetition is spread as evenly as the overlaps allow. All other
    arcs have zero cost. The shortest augmenting path therefore always starts with the cheapest arc
    that has residual capacity, and the rest of the path is found by breadth-first search.

    If sources overlap too much to meet all their quotas, they receive only the remaining capacity.
    """
    network = _ResidualNetwork(quotas)
    for step in range(max_repeats * COST_STEPS):
        for pattern, words in pattern_sizes.items():
            network.push(
                pattern, words * (step + 1) // COST_STEPS - words * step // COST_STEPS
            )
    return {
        pattern: {
            source: flow
            for source in pattern
            if (flow := network.flows[source][pattern])
        }
        for pattern in pattern_sizes
    }


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.unmet = Counter(quotas)
        self.flows: dict[Source, Counter[Pattern]] = defaultdict(Counter)
        self.dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, words: int) -> None:
        """Push up to `words` units of flow from `pattern` along augmenting paths."""
        while words and (path := self._path(pattern)):
            back_arcs = [
                (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
            ]
            sink = path[-1][1]
            bottleneck = min(
                words, self.unmet[sink], *[self.flows[s][p] for p, s in back_arcs]
            )
            for arcs, delta in ((path, bottleneck), (back_arcs, -bottleneck)):
                for supplier, source in arcs:
                    self.flows[source][supplier] += delta
            self.unmet[sink] -= bottleneck
            words -= bottleneck

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of an augmenting path to an unmet quota, or an empty list.

        The path can pass through a saturated source by rerouting another pattern's flow.
        """
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source in visited or source in self.dead_ends:
                    continue
                visited.add(source)
                path = [*prefix, (pattern, source)]
                if self.unmet[source]:
                    return path
                queue.extend(
                    (supplier, path)
                    for supplier, flow in self.flows[source].items()
                    if flow
                )
        self.dead_ends |= visited
        return []
