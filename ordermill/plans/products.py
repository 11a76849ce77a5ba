"""Product ABC classification and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import percent, safe_divide
from ordermill.operators.baskets import find_frequent_itemsets, find_cooccurring_pairs
from ordermill.operators.ordered import OrderedRows, sum_before
from ordermill.operators.skew import HotKeys, repartition_unless_skewed, with_key_totals
from ordermill.plans.tables import deduplicate_export
from ordermill.schemas import ITEMS
from ordermill.scratch import materialize_with_metrics
from ordermill.sources.exports import Exports

# A frequent itemset must meet both thresholds: a fraction of all orders and an absolute count.
MIN_SUPPORT = Fraction(1, 1000)
MIN_ORDERS = 3

# Cumulative revenue cutoffs for classes A and B, with products sorted by descending revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_abc_classes(exports: Exports) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    products = (
        deduplicate_export(exports, ITEMS)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("units"), total("price").alias("revenue"))
    )
    revenue = F.col("revenue")
    ordered = OrderedRows.of(
        products.withColumn("lower", -revenue), [], ["lower", "product_id"]
    )
    ranked = ordered.with_running(
        ahead=sum_before(F.lit(1)), revenue_ahead=sum_before(revenue)
    )
    preceding_revenue = F.col("revenue_ahead")
    total_revenue = F.col("overall")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.rows.withColumn(
        "overall", ordered.rows.agg(F.sum(revenue)).scalar()
    ).select(
        "product_id",
        (F.col("ahead") + 1).alias("revenue_rank"),
        "units",
        "revenue",
        percent(preceding_revenue + revenue, total_revenue).alias("cumulative_percent"),
        abc_class.alias("abc_class"),
    )


def _materialize_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized distinct (basket, item) rows with `basket_size`, and the basket count."""
    rows = items.select("order_id", "product_id").toDF("basket", "item").dropna()
    hot_keys = HotKeys(rows, "basket")
    with_basket_size = with_key_totals(
        repartition_unless_skewed(rows, hot_keys).distinct(),
        "basket",
        hot_keys.by("item"),
        basket_size=F.count("*"),
        first_item=F.min("item"),
    )
    basket_items, metrics = materialize_with_metrics(
        with_basket_size.withColumn("first_item", F.col("item") == F.col("first_item")),
        baskets=F.count_if("first_item"),
    )
    return basket_items.drop("first_item"), metrics["baskets"]


def products_bought_together(items: DataFrame) -> DataFrame:
    """Find all product pairs that co-occur in at least two orders, ignoring quantities.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items, basket_count = _materialize_baskets(items)
    expected = safe_divide(
        F.col("orders_a").cast("double") * F.col("orders_b"), F.lit(basket_count)
    )
    return (
        find_cooccurring_pairs(basket_items)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("lift", safe_divide(F.col("pair_orders"), expected))
    )


def frequent_baskets(
    items: DataFrame, min_support: Fraction = MIN_SUPPORT, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Find all frequent itemsets of two or more products, with no upper size limit."""
    basket_items, basket_count = _materialize_baskets(items)
    threshold = max(min_orders, math.ceil(min_support * basket_count))
    return find_frequent_itemsets(basket_items, threshold).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        safe_divide(F.col("baskets"), F.lit(basket_count)).alias("support"),
    )
