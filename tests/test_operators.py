"""Tests comparing operators with plain Spark or brute-force results on skewed data."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators import baskets, keys, ranks
from ordermill.operators.allocation import allocate
from ordermill.operators.components import connected_components
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.ordered import (
    OrderedRows,
    min_before,
    previous_value,
    sum_before,
)
from ordermill.operators.shapes import conform_to_schema
from ordermill.operators.skew import HotKeys, salted_join
from ordermill.schemas import DELIVERY_RECORD
from ordermill.scratch import materialize
from tests.compare import collect_result, collect_sorted_rows


def create_materialized_df(spark, columns, rows):
    return materialize(
        spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))
    )


def create_skewed_df(spark, num_rows, hot_key, index_column):
    """Create numbered rows with `hot_key` in 1/3, a null key in 1/6 and varied keys in the rest."""
    n = F.col("id")
    key = F.when(n % 3 == 0, hot_key).when(n % 6 != 1, n % 500)
    return materialize(
        spark.range(num_rows).select(key.alias("key"), n.alias(index_column))
    )


def get_largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_hot_keys_are_detected_only_for_skewed_columns_at_scale(spark, at_scale):
    assert set(HotKeys(create_skewed_df(at_scale, 3000, 7, "n"), "key").parts) == {
        7,
        None,
    }
    assert not HotKeys(create_skewed_df(at_scale, 3000, 7, "n"), "n")
    assert not HotKeys(create_skewed_df(spark, 3000, 7, "n"), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_on_the_right", [7, 8])
def test_salted_join_equals_plain_join(at_scale, how, hot_on_the_right):
    left = create_skewed_df(at_scale, 300, 7, "a")
    right = create_skewed_df(at_scale, 90, hot_on_the_right, "b")
    right_salting = HotKeys(right, "key").by("b") if how in ("inner", "left") else None
    salted_df = salted_join(
        left, right, "key", how, HotKeys(left, "key").by("a"), right_salting
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left.join(right, "key", how)
    )


def test_salting_reduces_partition_skew(at_scale):
    session = at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    left = create_skewed_df(session, 30_000, 7, "a")
    right = session.range(500).toDF("key")
    assert get_largest_partition_fraction(left.join(right, "key", "left")) > 0.33
    salted_df = salted_join(left, right, "key", "left", HotKeys(left, "key").by("a"))
    assert get_largest_partition_fraction(salted_df) < 0.1


def test_key_filters_match_null_numbers_but_not_null_ids(at_scale):
    identifier = F.when(F.col("id") != 400, F.md5(F.col("id").cast("string"))).alias(
        "key"
    )
    number = F.nullif(F.col("id") % 3, F.lit(0)).alias("number")
    df = materialize(at_scale.range(20_000).select("id", identifier, number))
    keys_df = materialize(df.filter("id % 100 = 0").select("key", "number"))
    matched_ids = set(range(0, 20_000, 100)) - {400}
    assert [
        row[0] for row in collect_sorted_rows(keys.semi_join_keys(df, keys_df))
    ] == sorted(matched_ids)
    unmatched_ids = sorted(set(range(20_000)) - matched_ids)
    assert [
        row[0] for row in collect_sorted_rows(keys.anti_join_keys(df, keys_df))
    ] == unmatched_ids


def test_partial_deduplication_runs_before_shuffle(spark, capsys):
    deduplicate_by_key(create_skewed_df(spark, 100, 7, "line_no"), ["key"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("group", [["key"], []])
def test_running_values_equal_plain_window_functions(at_scale, group):
    df = create_skewed_df(at_scale, 2000, 7, "n").withColumn(
        "value", F.hash("n") % 1000
    )
    ordered = OrderedRows.of(df, group, ["n"])
    value = F.col("value")
    running = ordered.with_running(
        sum=sum_before(value), previous=previous_value(value)
    ).with_running(lowest=min_before(F.col("sum")))
    window = Window.partitionBy(*group).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = (
        df.withColumn("sum", F.coalesce(F.sum(value).over(preceding_window), F.lit(0)))
        .withColumn("previous", F.lag(value).over(window))
        .withColumn("lowest", F.min("sum").over(preceding_window))
    )
    assert collect_sorted_rows(
        running.rows.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    assert ordered.slice_count == 4
    assert get_largest_partition_fraction(running.rows) < 0.33


def test_global_row_number_and_deep_pagination_follow_sort_order(at_scale):
    df = at_scale.range(3000)
    assert collect_sorted_rows(
        ranks.with_global_row_number(df, [F.desc("id")], "rank")
    ) == [(n, 3000 - n) for n in range(3000)]
    page_df = ranks.paginate(df, [F.desc("id")], page=700, page_size=3)
    assert collect_result(page_df).rows == [(902,), (901,), (900,)]


def test_allocation_is_exact_beyond_long_range(spark):
    large_weight = 2 * 10**18
    rows = [("huge", n, -(10**18) - 1, large_weight) for n in range(6)]
    rows += [
        ("uneven", 6, 100, 1),
        ("uneven", 7, 100, 2),
        ("free", 8, 1, 0),
        ("free", 9, 1, 0),
    ]
    df = create_materialized_df(spark, ["key", "place", "amount", "weight"], rows)
    shares = collect_sorted_rows(
        allocate(df, HotKeys(df, "key"), "place").select("place", "share")
    )
    base_share = (-(10**18) - 1) // 6
    assert [share for _, share in shares] == [
        base_share + 1,
        *[base_share] * 5,
        33,
        67,
        1,
        0,
    ]


def test_connected_components_of_long_chain_and_two_hubs(at_scale):
    chain = random.Random(3).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), (5, 5), (999, None)]
    edges += [(200, n) for n in range(201, 260)] + [(n, 400) for n in range(300, 360)]
    assert dict(
        collect_sorted_rows(
            connected_components(create_materialized_df(at_scale, "ab", edges))
        )
    ) == {
        **dict.fromkeys(range(101, 164), 100),
        **dict.fromkeys(range(201, 260), 200),
        **dict.fromkeys([*range(301, 360), 400], 300),
    }


def create_basket_items_df(spark, basket_items):
    rows = [
        (n, item, len(basket))
        for n, basket in enumerate(basket_items)
        for item in basket
    ]
    return create_materialized_df(spark, ["basket", "item", "basket_size"], rows)


def test_cooccurring_pairs_in_large_overlapping_baskets_equal_brute_force(at_scale):
    rng = random.Random(5)
    sizes = [600, 600, 300, 40, 40, 33, 32, *[3] * 300]
    basket_items = [sorted(rng.sample(range(2 * size + 50), size)) for size in sizes]
    item_counts = Counter(item for basket in basket_items for item in basket)
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(basket, 2)
    )
    assert collect_sorted_rows(
        baskets.find_cooccurring_pairs(create_basket_items_df(at_scale, basket_items))
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_cooccurring_pairs_avoid_row_explosion_for_basket_of_all_items(spark):
    basket_items = [range(100_000), [1, 2], *[[item] for item in range(100_000)]]
    assert collect_sorted_rows(
        baskets.find_cooccurring_pairs(create_basket_items_df(spark, basket_items))
    ) == [(1, 2, 2, 3, 3)]


def test_frequent_itemsets_equal_brute_force(spark):
    rng = random.Random(7)
    basket_items = [sorted(rng.sample(range(9), rng.randint(1, 7))) for _ in range(60)]
    itemset_counts = Counter(
        items
        for basket in basket_items
        for size in range(2, 8)
        for items in combinations(basket, size)
    )
    assert collect_sorted_rows(
        baskets.find_frequent_itemsets(create_basket_items_df(spark, basket_items), 3)
    ) == sorted(
        (list(items), count) for items, count in itemset_counts.items() if count >= 3
    )


def test_frequent_itemsets_handle_basket_of_all_frequent_items(spark):
    basket_items = [range(1500), [1, 2], [1, 2], *[[item] for item in range(1500)] * 2]
    assert collect_sorted_rows(
        baskets.find_frequent_itemsets(create_basket_items_df(spark, basket_items), 3)
    ) == [([1, 2], 3)]


def test_null_in_required_field_is_rejected(spark):
    df = spark.range(1).withColumns(dict.fromkeys(DELIVERY_RECORD.names, F.col("id")))
    assert conform_to_schema(
        df.withColumn("percent_late", F.lit(None)), DELIVERY_RECORD
    ).collect()
    with pytest.raises(PySparkException, match="required field total_late is null"):
        conform_to_schema(
            df.withColumn("total_late", F.lit(None)), DELIVERY_RECORD
        ).collect()
