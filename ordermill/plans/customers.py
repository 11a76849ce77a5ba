"""Customer analytics: rankings, RFM scores, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.numbers import ceil_divide, floor_divide, percent
from ordermill.functions.times import DAY, elapsed_floor, months_apart
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import top_n_per_key
from ordermill.operators.ordered import sum_before
from ordermill.operators.ranks import rank_distinct_values
from ordermill.operators.shapes import stack
from ordermill.operators.skew import (
    HotKeys,
    repartition_unless_skewed,
    salted_join,
    with_key_totals,
)
from ordermill.plans.dashboard import TOP_CUSTOMERS, sales_sort_order, region_totals
from ordermill.plans.sales import sales_month
from ordermill.scratch import materialize, materialize_with_metrics

PERSON_KEY = "customer_unique_id"
SCORE_LEVELS = 5


def top_customers_by_region(
    sales_summary: DataFrame, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each region's top customers by sales, with their percentage of the regional total."""
    customers_df = materialize(
        sales_summary.select("region", PERSON_KEY, "total_sales").dropna()
    )
    totals_df = region_totals(customers_df).toDF("region", "region_sales")
    share = percent(F.col("total_sales"), F.col("region_sales"))
    return (
        top_n_per_key(customers_df, ["region"], sales_sort_order(), top_n, "sales_rank")
        .join(totals_df, "region")
        .select(
            "region",
            "sales_rank",
            PERSON_KEY,
            "total_sales",
            share.alias("percent_of_region"),
        )
    )


def revenue_concentration(sales_summary: DataFrame) -> DataFrame:
    """Compute exact cumulative sales for the top 1, 2, ... 100 percent of customers."""
    sales, row_count, rows_before, total_customers = map(
        F.col, ("total_sales", "rows", "rows_before", "group_rows")
    )
    counts_df = sales_summary.groupBy("total_sales").agg(F.count("*").alias("rows"))
    ranked_df = rank_distinct_values(
        counts_df.withColumn("descending", -sales),
        group=[],
        value="descending",
        sales_before=sum_before(sales * row_count),
    )
    # Range of percentiles whose cutoff falls on this sales amount; empty for most amounts.
    min_percent = floor_divide(100 * rows_before, total_customers) + 1
    max_percent = floor_divide(100 * (rows_before + row_count), total_customers)
    customer_count = ceil_divide(total_customers * F.col("top_percent"), F.lit(100))
    percentiles_df = (
        ranked_df.filter(min_percent <= max_percent)
        .withColumn(
            "top_percent",
            F.explode(F.sequence(min_percent, max_percent).cast("array<int>")),
        )
        .select(
            "top_percent",
            customer_count.alias("customer_count"),
            sales.alias("min_sales"),
            (F.col("sales_before") + sales * (customer_count - rows_before)).alias(
                "cumulative_sales"
            ),
        )
    )
    grand_total = F.max_by("cumulative_sales", "top_percent").over(Window.partitionBy())
    return percentiles_df.withColumn(
        "cumulative_percent", percent(F.col("cumulative_sales"), grand_total)
    )


def purchase_profiles(sales_summary: DataFrame) -> DataFrame:
    """Return order count, sales and recency in whole days for each customer with a dated order.

    Recency is relative to the latest order overall. Materialized because callers read it twice.
    """
    customers_df, metrics = materialize_with_metrics(
        sales_summary.select(
            PERSON_KEY, "last_order_date", "total_orders", "total_sales"
        ).dropna(),
        newest=F.max("last_order_date").cast("string"),
    )
    max_order_date = F.lit(metrics["newest"]).cast("timestamp_ntz")
    recency = elapsed_floor(F.col("last_order_date"), max_order_date, DAY)
    return customers_df.select(
        PERSON_KEY, recency.alias("recency_days"), "total_orders", "total_sales"
    )


def customer_rfm(sales_summary: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value 1-5 by the share of customers ranked lower.

    Only distinct values are ranked. This yields a minimum threshold for each score, at most 15 in
    total, so customers can be scored without another shuffle.
    """
    profiles_df = purchase_profiles(sales_summary)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("total_orders"),
        "monetary_score": F.col("total_sales"),
    }
    counts_df = (
        profiles_df.select(*[metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], None, "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("rows"))
    )
    level = floor_divide(SCORE_LEVELS * F.col("rows_before"), F.col("group_rows")) + 1
    thresholds = (
        rank_distinct_values(counts_df, ["measure"], "merit")
        .groupBy("measure", level.alias("level"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        score = F.lit(1)
        for threshold in sorted(row for row in thresholds if row.measure == name):
            score = F.when(
                metrics[name] >= F.lit(threshold.merit), threshold.level
            ).otherwise(score)
        return score

    return profiles_df.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first purchase month."""
    cohort_month = F.min("sales_month").over(Window.partitionBy(PERSON_KEY))
    months_since = months_apart(F.col("cohort_month"), F.col("sales_month"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        ledger.dropna(subset=[PERSON_KEY, "purchased_at"])
        .groupBy(PERSON_KEY, sales_month())
        .agg(F.sum("paid").alias("paid"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("paid").alias("total_sales"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            percent(F.col("active_customers"), cohort_size).alias("retention_percent"),
            "total_sales",
        )
    )


def identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster person IDs that are transitively linked by a shared `customer_id`.

    Within each `customer_id`, person IDs are linked to the minimum one rather than pairwise, and
    only linked IDs enter the connected components search. Each `customer_id` is counted once,
    under its minimum person ID.
    """
    identified_df = customers_df.select("customer_id", PERSON_KEY).dropna(
        subset=PERSON_KEY
    )
    id_pairs_df = identified_df.dropna()
    hot_keys = HotKeys(id_pairs_df, "customer_id")
    edges_df = repartition_unless_skewed(id_pairs_df, hot_keys).distinct()
    edges_df = materialize(
        with_key_totals(
            edges_df, "customer_id", hot_keys.by(PERSON_KEY), lowest=F.min(PERSON_KEY)
        )
    )
    members_df = materialize(
        stack([edges_df, identified_df.filter(F.col("customer_id").isNull())])
        .groupBy(PERSON_KEY)
        .agg(F.count_if(F.col(PERSON_KEY) == F.col("lowest")).alias("records"))
        .join(
            connected_components(edges_df.select(PERSON_KEY, "lowest")).toDF(
                PERSON_KEY, "root"
            ),
            PERSON_KEY,
            "left",
        )
        .withColumn("cluster_id", F.coalesce("root", PERSON_KEY))
    )
    cluster_stats_df = materialize(
        members_df.groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_size"), F.sum("records").alias("record_count"))
        .filter(F.col("cluster_size") > 1)
    )
    salt_spec = HotKeys(members_df, "cluster_id").by(PERSON_KEY)
    return salted_join(
        members_df, cluster_stats_df, "cluster_id", "left", salt_spec
    ).select(
        PERSON_KEY,
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        F.coalesce("record_count", "records").alias("record_count"),
    )
