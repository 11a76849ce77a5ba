"""Sample documents from possibly overlapping sources to match target weights.

Word counts are aggregated by pattern (the set of sources a document belongs to), and a minimum-cost
flow allocates each pattern's words to its sources. A pattern's documents are then sorted by a
seeded hash (`draw`) and repeated for as many passes as needed. The final pass selects documents
while they fit the word budget, plus the one that best fills the remainder. Documents are never
truncated.

The selection is stored as a few hash ranges per pattern, so applying it does not shuffle any text.
A null source is treated like any other source. Documents with no words are never sampled, and rows
with the same id and text are sampled the same number of times.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import routing
from ordermill.llm.routing import Pattern, Source
from ordermill.llm.words import WORD
from ordermill.operators.ordered import OrderedRows, sum_before
from ordermill.scratch import materialize

# The flow is solved on the driver and its result is broadcast, so exceeding this limit is an error.
MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_ALLOCATION_SCHEMA = """
    pattern array<string>, source_size long, target double, words long, passes long, extra long,
    shares array<struct<source: string, until: long>>
"""


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `ranges` has one row per pattern, and `measured` has one per document."""

    docs: DataFrame
    pattern: Column
    draw: Column
    measured: DataFrame
    ranges: DataFrame

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken` and `taken_for`.

        Sizes are in words. `taken_for` lists the source that each sampled copy is assigned to. For
        a document in multiple sources, `source_size` and `target` are summed over those sources.
        """
        assigned_sources = F.filter(
            _sources_for_draw(F.col("draw")), lambda _: F.col("size") > 0
        )
        return self.measured.join(F.broadcast(self.ranges), "pattern").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.size(assigned_sources) * F.col("size")).alias("taken"),
            assigned_sources.alias("taken_for"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated as many times as it is sampled."""
        return (
            self.docs.where(F.col("text").rlike(WORD))
            .select(F.struct("*").alias("row"), self.pattern, self.draw)
            .join(F.broadcast(self.ranges), "pattern")
            .select("row", F.explode(_sources_for_draw(F.col("draw"))))
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus word count, with up to `max_repeats` copies per row.

    `sources` is an array column of each document's sources. `weights` maps sources to weights, or
    is a function that builds that mapping from the sorted sources. Sources without a weight get a
    target of zero. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed.
    """
    source_set = F.sort_array(F.array_distinct(sources.cast("array<string>")))
    null_source = F.array(F.lit(None).cast("string"))
    pattern = (
        F.when(F.size(source_set) > 0, source_set)
        .otherwise(null_source)
        .alias("pattern")
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(docs.select("doc_id", pattern, draw, size))

    pattern_sizes = _count_words_by_pattern(doc_sizes)
    source_sizes = routing.source_sizes(pattern_sizes)
    targets = routing.allocate_capped_shares(
        scale * sum(pattern_sizes.values()),
        weights(list(source_sizes)) if callable(weights) else weights,
        {
            source: max_repeats * word_count
            for source, word_count in source_sizes.items()
        },
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = routing.min_cost_max_flow(pattern_sizes, quotas, max_repeats)
    allocations = _build_allocations(
        docs.sparkSession, pattern_sizes, source_sizes, targets, flows
    )
    return MixPlan(
        docs,
        pattern,
        draw,
        doc_sizes,
        materialize(_build_sampling_ranges(doc_sizes, allocations)),
    )


def _count_words_by_pattern(doc_sizes: DataFrame) -> dict[Pattern, int]:
    rows = doc_sizes.groupBy("pattern").sum("size").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"there are more than {MAX_PATTERNS} combinations of sources")
    return {
        tuple(pattern): word_count for pattern, word_count in sorted(rows, key=repr)
    }


def _build_allocations(
    spark: SparkSession,
    pattern_sizes: Mapping[Pattern, int],
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    flows: Mapping[Pattern, Mapping[Source, int]],
) -> DataFrame:
    """Build one row per pattern with its full `passes`, `extra` words and cumulative `shares`."""
    rows = []
    for pattern, word_count in pattern_sizes.items():
        full_passes, extra_words = divmod(
            sum(flows[pattern].values()), max(word_count, 1)
        )
        rows.append(
            {
                "pattern": pattern,
                "source_size": sum(source_sizes[source] for source in pattern),
                "target": sum(targets[source] for source in pattern),
                "words": word_count,
                "passes": full_passes,
                "extra": extra_words,
                "shares": list(
                    zip(flows[pattern], accumulate(flows[pattern].values()))
                ),
            }
        )
    schema = StructType.fromDDL(_ALLOCATION_SCHEMA)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _build_sampling_ranges(doc_sizes: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compute each pattern's sampled `ranges` of `draw` values, one per source and pass."""
    draw_sizes = doc_sizes.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    ordered = OrderedRows.of(draw_sizes.where(F.col("size") > 0), ["pattern"], ["draw"])
    with_offsets = materialize(
        ordered.with_running(before=sum_before(F.col("size"))).rows
    ).join(F.broadcast(allocations), "pattern")
    gap = F.col("extra") - F.col("before")
    fits_budget = F.col("size") <= gap

    midpoint = F.col("pass") * F.col("words") + F.col("before") + F.col("size") / 2
    assigned_source = F.filter("shares", lambda share: share["until"] > midpoint)[0][
        "source"
    ]
    copies = F.array_repeat(
        F.lit(0), F.col("passes").cast("int") + fits_budget.cast("int")
    )
    pass_ranges = (
        with_offsets.select("*", F.posexplode(copies).alias("pass", "copy"))
        .groupBy("pattern", assigned_source.alias("source"), "pass")
        .agg(F.min("draw").alias("low"), F.max("draw").alias("high"))
        .drop("pass")
    )

    gaps = with_offsets.where(~fits_budget & (gap > 0)).select(
        "pattern", gap.alias("gap")
    )
    size_error = F.abs(F.col("size") - F.col("gap"))
    best_fit_draw = F.min(F.struct(size_error, "draw"))["draw"]
    remainder_ranges = (
        with_offsets.join(F.broadcast(gaps), "pattern")
        .where(~fits_budget & (size_error < F.col("gap")))
        .groupBy("pattern", F.element_at("shares", -1)["source"].alias("source"))
        .agg(best_fit_draw.alias("low"), best_fit_draw.alias("high"))
    )
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("source", "low", "high"))
    ).alias("ranges")
    ranges_by_pattern = (
        pass_ranges.union(remainder_ranges).groupBy("pattern").agg(sorted_ranges)
    )
    return allocations.join(ranges_by_pattern, "pattern", "left").select(
        "pattern",
        "source_size",
        "target",
        F.coalesce("ranges", F.array()).alias("ranges"),
    )


def _sources_for_draw(draw: Column) -> Column:
    return F.filter(
        "ranges", lambda bounds: draw.between(bounds["low"], bounds["high"])
    )["source"]
