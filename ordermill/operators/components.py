"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import HotKeys, salted_join, with_key_totals
from ordermill.scratch import materialize, materialize_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. Roots themselves are omitted.

    `input_edges` must have two columns. Alternates large-star and small-star steps (Kiveris et al.,
    2014): the edge count never increases, and a path of length n takes about log n iterations.
    """
    src, dst = map(F.col, input_edges.columns)
    edges = materialize(
        input_edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while True:
        updated_edges, metrics = materialize_with_metrics(
            _run_star_steps(edges), moved=F.count_if("moved")
        )
        edges = updated_edges.drop("moved")
        if metrics["moved"] == 0:
            return edges


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Redirect edges to their minimum grandparent, then link each node's roots to the smallest."""
    min_parents = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("beyond")
    )
    root_salt = HotKeys(edges, "root").by("node")
    compressed_edges = salted_join(
        edges, min_parents, "root", "left", root_salt
    ).select(
        "node",
        F.coalesce("beyond", "root").alias("root"),
        F.col("beyond").isNotNull().alias("moved"),
    )
    node_salt = HotKeys(edges, "node").by("root")
    if node_salt:
        # A hot node may now have duplicate edges, which would all get the same salt.
        compressed_edges = compressed_edges.distinct()
    needs_relink = F.col("root") != F.col("lowest")
    return (
        with_key_totals(compressed_edges, "node", node_salt, lowest=F.min("root"))
        .select(
            F.when(needs_relink, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
