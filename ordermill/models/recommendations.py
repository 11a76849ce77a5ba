"""Product recommendations based on purchases by customers in the same cluster.

Clusters (the `taste` column) are communities in the customer-product graph, found by label
propagation. Each iteration is two joins over all purchases, so the cost is linear regardless of the
size of any one customer's history. Propagation and ranking use numeric surrogate keys, which are
much smaller than the customer and product IDs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import time_literal
from ordermill.operators.dedup import top_n_per_key
from ordermill.operators.ranks import with_global_row_number
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys, SaltSpec, salted_join
from ordermill.plans.ledger import join_order_items, order_ledger
from ordermill.scratch import materialize, materialize_with_metrics
from ordermill.sources.exports import Exports

PERSON = "customer_unique_id"
NUM_RECOMMENDATIONS = 10
NUM_ITERATIONS = 4

# Cluster labels are product popularity ranks, starting at 1. Label 0 represents all customers.
_GLOBAL_CLUSTER = 0


def purchase_history(exports: Exports, cutoff: datetime) -> DataFrame:
    """Return the distinct (customer, product) pairs for purchases before `cutoff`."""
    orders = order_ledger(exports, items=False, payments=False).filter(
        F.col("purchased_at") < time_literal(cutoff)
    )
    purchases = join_order_items(orders.select("order_id", PERSON), exports)
    return purchases.select(PERSON, "product_id").dropna().distinct()


def recommend(
    history: DataFrame, count: int = NUM_RECOMMENDATIONS, sweeps: int = NUM_ITERATIONS
) -> DataFrame:
    """Return each customer's top `count` products that only other customers have purchased.

    Products are ranked by buyers in the customer's cluster, then by total buyers. For a customer
    with n products, the candidates are the top n + `count` of the cluster and global rankings,
    which are guaranteed to include the best products they have not purchased.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    purchases, metrics = materialize_with_metrics(history, rows=F.count("*"))
    catalogue = with_global_row_number(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")),
        [F.desc("buyers"), "product_id"],
        "popularity",
    )
    customer_ids = materialize(
        purchases.select(PERSON)
        .distinct()
        .withColumn("person", F.monotonically_increasing_id())
    )
    product_ids = catalogue.drop("buyers")
    products = catalogue.drop("product_id")
    edges = _remap_key(
        purchases, customer_ids, HotKeys(purchases, PERSON).by("product_id")
    )
    edges = materialize(
        _remap_key(edges, product_ids, HotKeys(purchases, "product_id").by("person"))
    )
    customer_labels, cluster_counts = _propagate_labels(
        edges, products, metrics["rows"], sweeps
    )

    global_products = products.withColumns(
        {"taste": F.lit(_GLOBAL_CLUSTER), "fans": F.lit(0)}
    )
    rankings = with_global_row_number(
        stack([cluster_counts.filter(F.col("fans") > 0), global_products]),
        ["taste", F.desc("fans"), "popularity"],
        "place",
    )
    rank_bounds = rankings.groupBy("taste").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    max_rank = F.least(F.col("first") + F.col("owned") + count - 1, "last")
    candidate_ranks = materialize(
        customer_labels.withColumn(
            "taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER)))
        )
        .join(materialize(rank_bounds), "taste")
        .select("person", F.explode(F.sequence("first", max_rank)).alias("place"))
    )
    candidates = salted_join(
        candidate_ranks,
        rankings,
        "place",
        "inner",
        HotKeys(candidate_ranks, "place").by("person"),
    )
    unpurchased = (
        stack([candidates, edges.withColumn("is_owned", F.lit(True))])
        .groupBy("person", "popularity")
        .agg(*[F.max(name).alias(name) for name in ("fans", "is_owned")])
        .filter(F.col("is_owned").isNull())
    )
    top_products = materialize(
        top_n_per_key(
            unpurchased,
            ["person"],
            [F.desc("fans"), "popularity"],
            count,
            "suggestion_rank",
        )
    )
    recommendations = _remap_key(
        top_products, product_ids, HotKeys(top_products, "popularity").by("person")
    )
    return recommendations.join(customer_ids, "person").select(
        PERSON, "suggestion_rank", "product_id"
    )


def _remap_key(df: DataFrame, mapping_df: DataFrame, salt_spec: SaltSpec) -> DataFrame:
    """Replace the join key of `salt_spec` with the other column of `mapping_df`."""
    return salted_join(df, mapping_df, salt_spec.hot.key, "inner", salt_spec).drop(
        salt_spec.hot.key
    )


def _propagate_labels(
    edges: DataFrame, products: DataFrame, num_purchases: int, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's cluster and product count, and each product's buyers per cluster.

    Each product starts with its own label. Each iteration assigns customers the most common label
    among their products, then assigns products the cluster where their buyer count (`fans`) most
    exceeds the count expected by chance. Customers with a single product provide no co-purchase
    signal, so they are excluded from `fans`.
    """
    product_salt = HotKeys(edges, "popularity").by("person")
    customer_salt = HotKeys(edges, "person").by("popularity")
    product_labels = products.select("popularity", F.col("popularity").alias("taste"))
    for remaining_iterations in reversed(range(sweeps)):
        customer_labels = materialize(
            salted_join(edges, product_labels, "popularity", "inner", product_salt)
            .groupBy("person", "taste")
            .agg(F.count("*").alias("votes"))
            .groupBy("person")
            .agg(
                F.min_by("taste", F.struct(-F.col("votes"), "taste")).alias("taste"),
                F.sum("votes").alias("owned"),
            )
        )
        cluster_counts = materialize(
            salted_join(edges, customer_labels, "person", "inner", customer_salt)
            .groupBy("taste", "popularity")
            .agg(F.count_if(F.col("owned") > 1).alias("fans"))
            .join(products, "popularity")
        )
        if remaining_iterations:
            cluster_shares = customer_labels.groupBy("taste").agg(
                (F.sum("owned") / num_purchases).alias("share")
            )
            expected_minus_observed = F.col("buyers") * F.col("share") - F.col("fans")
            product_labels = materialize(
                cluster_counts.join(materialize(cluster_shares), "taste")
                .groupBy("popularity")
                .agg(
                    F.min_by("taste", F.struct(expected_minus_observed, "taste")).alias(
                        "taste"
                    )
                )
            )
    return customer_labels, cluster_counts
