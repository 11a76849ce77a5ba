"""An exact Jaccard self-join on word shingles: the grouped prefix join (Bouros et al., 2012).

Two sets can only be similar if their prefixes (their rarest shingles) overlap. Documents with the
same prefix and size are collapsed into a group. Candidate group pairs are pruned by size, position
and bit signature, then expanded into member pairs and verified against the full sets. The filters
produce no false negatives. Documents with identical sets are deduplicated into one member.

Tokenization lower-cases A to Z and splits on ASCII whitespace. A text shorter than the shingle
length yields one shingle. A text without words has an empty set and matches nothing. Rows that
share an id are separate documents, and a null id is never chosen over a non-null component id.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import document_key, keeps_only_result, with_group_aggregates
from ordermill.llm.shingle_sets import SIGNATURE_WORDS, build_ordered_shingle_sets
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join, excluding pairs of documents with identical sets.

    `members` maps each candidate `doc_id` to its `member` id. `pairs` lists each pair of similar
    members once, as `one`, `other` and their `similarity`.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct sets. For clusters only, use `jaccard_components`."""
    join = _GroupedJoin.of(docs, threshold, shingle_words)
    singletons = join.members.withColumn("component", F.col("member"))
    members = join.sets.join(join.members, "set_key").select("key.doc_id", "member")
    return SimilarityJoinResult(members, join.verified(join.pairs_across(singletons)))


def jaccard_components(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id)."""
    return (
        _find_components(docs, threshold, shingle_words)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the lowest id in each component, dropping exact duplicates of it too."""
    canonical = _find_components(docs, threshold, shingle_words).filter(
        F.col("key") == F.col("first")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return (
        deduplicate_by_key(keyed_docs, ["key"], ["key"])
        .join(canonical, "key", "left_semi")
        .select("row.*")
    )


@keeps_only_result
def _find_components(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each set's `key`, `repeats`, `size` and its component's canonical key as `first`.

    A cluster of n near duplicates has O(n^2) edges, but O(n) are enough to connect it. A first pass
    therefore verifies only pairs with a hub, and the full join skips pairs already connected.
    """
    join = _GroupedJoin.of(docs, threshold, shingle_words)
    assignments = join.members.withColumn("component", F.col("member"))
    assignments = _merge_components(assignments, join.verified(join.pairs_with_hubs()))
    assignments = _merge_components(
        assignments, join.verified(join.pairs_across(assignments))
    )

    columns = ["key", "repeats", "size"]
    assigned_sets = materialize(
        join.sets.join(assignments, "set_key").select(*columns, "component")
    )
    canonical_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    singletons = join.sets.filter(F.col("set_key").isNull()).withColumn(
        "first", F.col("key")
    )
    return (
        with_group_aggregates(assigned_sets, "component", first=canonical_key)
        .select(*columns, "first")
        .union(singletons.select(*columns, "first"))
    )


def _merge_components(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each member's `component` by merging the components connected by `edges`."""
    roots = connected_components(
        edges.select("one", "other").union(assignments.select("member", "component"))
    )
    return materialize(
        assignments.join(roots, F.col("member") == F.col("node"), "left")
        .withColumn("component", F.coalesce("root", "member"))
        .select(assignments.columns)
    )


@dataclass(frozen=True)
class _GroupedJoin:
    """The materialized shingle sets, prefix groups and group members, identified by row ids.

    A shingle that occurs only once cannot match, so such shingles are excluded from prefixes.
    """

    sets: DataFrame
    groups: DataFrame
    members: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, threshold: float, shingle_words: int) -> _GroupedJoin:
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        ordered_sets = build_ordered_shingle_sets(docs, shingle_words, ratio)
        sets = materialize(
            ordered_sets.withColumn("row", F.monotonically_increasing_id())
        )
        min_overlap = F.ceil(F.col("size") * ratio.numerator / ratio.denominator).cast(
            "int"
        )
        prefixed = sets.filter(F.col("set_key").isNotNull()).withColumn(
            "prefix", F.slice("shared", 1, F.size("shared") - min_overlap + 1)
        )
        group_keys = ["size", "shared", "prefix"]
        distinct_sets = materialize(
            prefixed.withColumn("shared", F.size("shared"))
            .groupBy(*group_keys, "set_key", "signature")
            .agg(F.min("row").alias("member"))
        )
        groups = materialize(
            distinct_sets.groupBy(group_keys).agg(F.min("member").alias("group"))
        )
        members = materialize(distinct_sets.join(groups, group_keys).drop(*group_keys))
        return cls(sets, groups, members, ratio)

    def pairs_with_hubs(self) -> DataFrame:
        """Pair members with their group's representative, and groups with each prefix shingle's hub.

        A shingle's hub is the group whose maximum possible overlap has the most slack.
        """
        postings = self._postings(self.groups)
        numerator, denominator = self.threshold.as_integer_ratio()
        slack = F.col("rest") * (numerator + denominator) - F.col("size") * numerator
        hubs = materialize(
            postings.filter(self._may_be_smaller())
            .groupBy("shingle")
            .agg(F.max(F.struct(slack, "group", "size", "rest")).alias("hub"))
        )
        may_match_hub = (F.col("group") != F.col("hub.group")) & self._suffices(
            F.least("rest", "hub.rest"), F.col("size") + F.col("hub.size")
        )
        inter_group = (
            postings.join(hubs, "shingle")
            .filter(may_match_hub)
            .select("group", "hub.group")
        )
        intra_group = self.members.filter(F.col("member") != F.col("group")).select(
            "member", "group"
        )
        return inter_group.toDF("one", "other").distinct().union(intra_group)

    def pairs_across(self, assignments: DataFrame) -> DataFrame:
        """Return all candidate pairs of members in different components that pass the filters.

        To avoid comparing all postings of a shingle, each one probes only the set sizes that can
        reach the threshold. Postings in the main component probe only those outside it.
        """
        postings = self._contested_postings(assignments)
        subgroup = F.struct("size", "group", "component", "rest", "shared", "signature")
        index_side = postings.filter(self._may_be_smaller()).select(
            "shingle", F.struct("size", "in_main").alias("kind"), subgroup.alias("a")
        )
        buckets = materialize(
            index_side.groupBy("shingle").agg(F.collect_set("kind").alias("kinds"))
        )

        def should_probe(bucket: Column) -> Column:
            size = bucket["size"]
            both_in_main = bucket["in_main"] & F.col("in_main")
            may_match = self._suffices(F.col("rest"), F.col("size") + size)
            return (size <= F.col("size")) & may_match & ~both_in_main

        probe_side = postings.join(buckets, "shingle").select(
            "shingle",
            F.explode(F.filter("kinds", should_probe)).alias("kind"),
            subgroup.alias("b"),
        )
        hamming_distance = sum(
            F.bit_count(
                F.col("a.signature")[word].bitwiseXOR(F.col("b.signature")[word])
            )
            for word in range(SIGNATURE_WORDS)
        )
        max_overlap = F.floor(
            (F.col("a.shared") + F.col("b.shared") - hamming_distance) / 2
        )
        subgroup_pairs = (
            index_side.join(probe_side, ["shingle", "kind"])
            .filter(
                (F.col("a") < F.col("b"))
                & (F.col("a.component") != F.col("b.component"))
            )
            .filter(
                self._suffices(
                    F.least("a.rest", max_overlap), F.col("a.size") + F.col("b.size")
                )
            )
            .select(
                *[
                    F.struct(f"{side}.group", f"{side}.component").alias(side)
                    for side in "ab"
                ]
            )
            .distinct()
        )
        subgroup_members = assignments.select(F.struct("group", "component"), "member")
        return (
            subgroup_pairs.join(subgroup_members.toDF("a", "one"), "a")
            .join(subgroup_members.toDF("b", "other"), "b")
            .select("one", "other")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact `similarity`."""
        candidates = materialize(candidates)
        member_ids = candidates.select(
            F.explode(F.array("one", "other")).alias("row")
        ).distinct()
        sets = materialize(
            self.sets.filter(F.col("set_key").isNotNull())
            .join(member_ids, "row", "left_semi")
            .select("row", F.struct("size", "shared").alias("set"))
        )
        overlap = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
        total_size = F.col("a.size") + F.col("b.size")
        return (
            candidates.join(sets.toDF("one", "a"), "one")
            .join(sets.toDF("other", "b"), "other")
            .filter(self._suffices(overlap, total_size))
            .select(
                "one", "other", (overlap / (total_size - overlap)).alias("similarity")
            )
        )

    def _contested_postings(self, assignments: DataFrame) -> DataFrame:
        """Return postings per group and `component` for shingles that may connect components.

        `in_main` flags the component with the most groups for that shingle. Postings that
        represent several members have a null `signature`.
        """
        signature = F.when(F.count("*") == 1, F.first("signature")).alias("signature")
        subgroups = assignments.groupBy("group", "component").agg(signature)
        subgroups = materialize(self.groups.join(subgroups, "group"))
        postings = self._postings(subgroups.drop("signature"))
        may_pair = F.max("has_early") & (F.count("*") > 1)
        candidate_shingles = materialize(
            postings.groupBy("shingle", "component")
            .agg(
                F.count("*").alias("groups"),
                F.max(self._may_be_smaller()).alias("has_early"),
            )
            .groupBy("shingle")
            .agg(
                F.max_by("component", "groups").alias("main"),
                may_pair.alias("may_pair"),
            )
            .filter("may_pair")
        )
        return materialize(
            postings.join(candidate_shingles, "shingle")
            .select(
                *postings.columns,
                (F.col("component") == F.col("main")).alias("in_main"),
            )
            .join(
                subgroups.select("group", "component", "signature"),
                ["group", "component"],
            )
        )

    @staticmethod
    def _postings(groups: DataFrame) -> DataFrame:
        """Explode prefixes to one row per `shingle`. `rest` counts it and all later shingles."""
        exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
        suffix_length = (F.col("shared") - F.col("place")).cast("long")
        return exploded.withColumn("rest", suffix_length).drop("prefix", "place")

    def _may_be_smaller(self) -> Column:
        """Check whether a posting can be a set's first overlap with a match at least as large."""
        return self._suffices(F.col("rest"), 2 * F.col("size"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with the given overlap and sum of sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * denominator >= (total_size - overlap) * numerator
