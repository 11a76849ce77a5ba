"""The three tables written by the refresh, and the order facts underlying the two summaries.

Null join keys never match and all order statuses are included. Only the wide table is deduplicated:
in the summaries, duplicate rows contribute to every sum, but not to the distinct order count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import first_non_null, total
from ordermill.functions.delivery import delivery_measures
from ordermill.functions.ids import packed_ids, unpacked_ids
from ordermill.functions.numbers import null_to_zero, percent, safe_divide
from ordermill.functions.times import parse_time_columns
from ordermill.operators.dedup import deduplicate_by_key
from ordermill.operators.shapes import named, stack
from ordermill.operators.skew import (
    repartition_unless_skewed,
    salted_join,
    split_skew_join,
)
from ordermill.operators.versions import filter_keyed_rows
from ordermill.schemas import (
    CUSTOMERS,
    ID_COLUMNS,
    ITEMS,
    LINE_NO,
    MONEY_TOTAL,
    ORDERS,
    PAYMENTS,
    SOURCES,
    Source,
)
from ordermill.scratch import materialize
from ordermill.sources.exports import Exports

MONEY_COLUMNS = ("price", "freight_value", "payment_value")


def parse_export_timestamps(exports: Exports, source: Source) -> DataFrame:
    """Parse an export's timestamp columns. Parsing early also reduces shuffle size."""
    return exports[source].withColumns(parse_time_columns(source.times))


def deduplicate_export(exports: Exports, source: Source) -> DataFrame:
    """Parse timestamps, drop rows without an id and keep the first row per business key."""
    df = filter_keyed_rows(parse_export_timestamps(exports, source), source)
    if len(source.key) > 1:
        df = repartition_unless_skewed(df, exports.hot_ids(source))
    return deduplicate_by_key(df, source.key)


def materialize_customer_join(exports: Exports) -> Exports:
    """Materialize the join of orders and customers for reuse by all of `TABLES`.

    Each order row is joined to the first customer row per `customer_unique_id` and state within its
    `customer_id`. `_copies` is that group's row count, `_region` is the first non-null state per
    (`customer_id`, `customer_unique_id`), and `_is_later` flags all but the first customer row per
    `customer_id`.
    """
    exports = _prefix_conflicting_columns(exports)
    hot_keys = exports.hot_ids(CUSTOMERS)
    group_cols = ["customer_id", "customer_unique_id", "customer_state"]
    payload = F.struct(
        *[named(name) for name in exports.customers.columns if name not in group_cols]
    )
    first_state = first_non_null(F.col("customer_state"), F.col(LINE_NO))
    customers = (
        repartition_unless_skewed(
            filter_keyed_rows(exports.customers, CUSTOMERS), hot_keys
        )
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_copies"), F.min_by(payload, LINE_NO).alias("_first"))
        .select(*group_cols, "_copies", "_first.*")
        .withColumn(
            "_is_later",
            F.rank().over(Window.partitionBy(group_cols[0]).orderBy(LINE_NO)) > 1,
        )
        .withColumn("_region", first_state.over(Window.partitionBy(*group_cols[:2])))
        .withColumnRenamed(LINE_NO, "_customer_no")
    )
    salt_specs = exports.hot(ORDERS, "customer_id").by(LINE_NO), hot_keys.by(
        "_customer_no"
    )
    joined = split_skew_join(
        parse_export_timestamps(exports, ORDERS),
        customers,
        "customer_id",
        "left",
        *salt_specs,
    )
    return replace(exports, customer_orders=materialize(joined.drop("_customer_no")))


def raw_orders(exports: Exports) -> DataFrame:
    """Build the wide table: one row per order, item number and payment number, with all columns.

    Unmatched joins produce nulls, and missing amounts default to 0. The first of any duplicate rows
    is kept. Deduplicating each side before the join gives the same result as deduplicating after
    it, but avoids the fan-out. Orders with a null id collapse into a single row.
    """
    exports = _prefix_conflicting_columns(exports)
    if exports.customer_orders is None:
        customers = deduplicate_export(exports, CUSTOMERS).drop(LINE_NO)
        salt_spec = exports.hot(ORDERS, "customer_id").by(LINE_NO)
        orders = salted_join(
            parse_export_timestamps(exports, ORDERS),
            customers,
            "customer_id",
            "left",
            salt_spec,
        )
    else:
        orders = exports.customer_orders.filter(~F.col("_is_later").eqNullSafe(True))
    # Deduplicating the orders last leaves them partitioned by id for the next two joins.
    wide_df = with_payments(
        with_items(deduplicate_by_key(orders, ORDERS.key), exports), exports
    )
    columns = dict.fromkeys(
        name for source in SOURCES for name in exports[source].columns
    )
    zero_filled = {name: null_to_zero(name) for name in MONEY_COLUMNS}
    return wide_df.select(*map(named, columns)).withColumns(zero_filled).drop(LINE_NO)


def with_items(orders: DataFrame, exports: Exports) -> DataFrame:
    """Left join the deduplicated order items on `order_id`."""
    items = deduplicate_export(exports, ITEMS).drop(LINE_NO)
    item_salt_spec = exports.hot_ids(ITEMS).by("order_item_id")
    return salted_join(orders, items, "order_id", "left", right_spread=item_salt_spec)


def with_payments(items: DataFrame, exports: Exports) -> DataFrame:
    """Left join the deduplicated payments to the output of `with_items` on `order_id`."""
    payments = deduplicate_export(exports, PAYMENTS).drop(LINE_NO)
    item_salt_spec = exports.hot_ids(ITEMS).by("order_item_id")
    payment_salt_spec = exports.hot_ids(PAYMENTS).by("payment_sequential")
    return salted_join(
        items, payments, "order_id", "left", item_salt_spec, payment_salt_spec
    )


def _prefix_conflicting_columns(exports: Exports) -> Exports:
    """Prefix undeclared columns with their source name when they collide across sources."""
    name_counts = Counter(
        name.lower() for source in SOURCES for name in exports[source].columns
    )

    def make_unique_name(source: Source, name: str) -> str:
        if name in source.schema.names or name_counts[name.lower()] == 1:
            return name
        while name.lower() in name_counts:
            name = f"{source.name}_{name}"
        name_counts[name.lower()] += 1
        return name

    renamed = {}
    for source in SOURCES:
        names = [make_unique_name(source, name) for name in exports[source].columns]
        if names != exports[source].columns:
            renamed[source.name] = exports[source].toDF(*names)
    return replace(exports, **renamed) if renamed else exports


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum the payments per order, including duplicate rows."""
    per_order = filter_keyed_rows(payments, PAYMENTS).groupBy("order_id")
    return per_order.agg(total("payment_value").alias("payment_value"))


def orders_with_delivery_metrics(exports: Exports, *extra_columns: str) -> DataFrame:
    """Return every order row with parsed timestamps, delivery days and delivery flags."""
    return _with_delivery_metrics(
        parse_export_timestamps(exports, ORDERS).select(
            LINE_NO, *ORDERS.columns, *extra_columns
        )
    )


def _with_delivery_metrics(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        delivery_measures(
            status=F.col("order_status"),
            purchased=F.col("order_purchase_timestamp"),
            delivered=F.col("order_delivered_customer_date"),
            estimated=F.col("order_estimated_delivery_date"),
        )
    )


def orders_with_payment_totals(exports: Exports) -> DataFrame:
    """Add each order's total `payment_value` (0 if unpaid) to `orders_with_delivery_metrics`."""
    totals = payment_totals(exports.order_payments)
    salt_spec = exports.hot(ORDERS, "order_id").by(LINE_NO)
    joined = salted_join(
        orders_with_delivery_metrics(exports), totals, "order_id", "left", salt_spec
    )
    return joined.withColumn("payment_value", null_to_zero("payment_value"))


def with_customer_rows(orders: DataFrame, exports: Exports) -> DataFrame:
    """Left join all customer rows, including duplicates, on `customer_id`."""
    customers = exports.customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_state",
        F.col(LINE_NO).alias("_customer_no"),
    )
    return salted_join(
        orders,
        customers,
        "customer_id",
        "left",
        exports.hot(ORDERS, "customer_id").by(LINE_NO),
        exports.hot_ids(CUSTOMERS).by("_customer_no"),
    ).drop("_customer_no")


def with_customer_groups(
    orders: DataFrame, exports: Exports, column: str, *aggregates: Column
) -> DataFrame:
    """Inner join orders to customers pre-aggregated by `customer_id` and non-null `column`.

    `copies` is each group's row count. Weighting by it gives the same sums as joining every row,
    while avoiding the fan-out for a customer with many orders and many duplicate rows.
    """
    hot_keys = exports.hot_ids(CUSTOMERS)
    groups = (
        repartition_unless_skewed(
            exports.customers.dropna(subset=["customer_id", column]), hot_keys
        )
        .groupBy("customer_id", column)
        .agg(F.count("*").alias("copies"), *aggregates)
    )
    salt_spec = exports.hot(ORDERS, "customer_id").by(LINE_NO)
    return salted_join(
        orders, groups, "customer_id", "inner", salt_spec, hot_keys.by(column)
    )


def _customer_groups_from_shared_join(
    exports: Exports, column: str, *extra_columns: Column | str
) -> DataFrame:
    """Like `with_customer_groups`, using the materialized join. A group may span several rows."""
    df = exports.customer_orders.filter(F.isnotnull(column))
    return df.select(*extra_columns, column, F.col("_copies").alias("copies"))


def order_facts(exports: Exports) -> DataFrame:
    """Return every order row joined to its customer rows, with payment total and delivery metrics."""
    return with_customer_rows(orders_with_payment_totals(exports), exports).select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "payment_value",
        "delivery_days",
        "is_delivered",
        "is_late",
        "is_pending",
    )


def sales_summary(exports: Exports) -> DataFrame:
    """Aggregate lifetime orders and sales per `customer_unique_id`.

    `customer_id` and `region` each take the first non-null value in export row order, not
    chronological order, so all of a unique customer's sales are attributed to one region.
    """
    build_partial_aggregates = (
        _sales_per_customer_record
        if exports.customer_orders is None
        else _sales_from_shared_join
    )
    return (
        build_partial_aggregates(exports)
        .groupBy("customer_unique_id")
        .agg(
            F.min_by("customer_id", LINE_NO).alias("customer_id"),
            first_non_null(F.col("region"), F.col(LINE_NO)).alias("region"),
            F.sum("orders").alias("total_orders"),
            F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
            F.max("bought").alias("last_order_date"),
        )
        .transform(with_order_value)
    )


def _sales_per_customer_record(exports: Exports) -> DataFrame:
    """Compute partial aggregates for `sales_summary`, one per record of each unique customer.

    Distinct orders are flagged while the rows are partitioned by order for the payment join. After
    that, order rows only need hash aggregation; first values are selected among customer records.
    """
    customer_key = "customer_unique_id"
    record_key = ["customer_unique_id", "customer_id", "region"]
    first_state = first_non_null(F.col("customer_state"), F.col(LINE_NO)).alias(
        "region"
    )
    orders = parse_export_timestamps(exports, ORDERS).select(
        LINE_NO,
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("bought"),
    )
    min_max_aggs = [F.min(LINE_NO).alias(LINE_NO), F.max("bought").alias("bought")]
    order_window = Window.partitionBy("order_id", customer_key).orderBy(LINE_NO)
    hot_keys = exports.hot(ORDERS, "order_id")
    customer_orders = (
        repartition_unless_skewed(
            with_customer_groups(orders, exports, customer_key, first_state), hot_keys
        )
        .groupBy("order_id", *record_key)
        .agg(*min_max_aggs, F.sum("copies").alias("copies"))
        .withColumn("place", F.row_number().over(order_window))
    )
    totals = payment_totals(exports.order_payments)
    return (
        salted_join(customer_orders, totals, "order_id", "left", hot_keys.by(LINE_NO))
        .groupBy(*record_key)
        .agg(
            *min_max_aggs,
            F.count(F.when(F.col("place") == 1, F.col("order_id"))).alias("orders"),
            total(F.col("payment_value") * F.col("copies")).alias("sales"),
        )
    )


def _sales_from_shared_join(exports: Exports) -> DataFrame:
    """Compute partial aggregates for `sales_summary` from the materialized join.

    Only the sums require a shuffle by order.
    """
    customer_key = "customer_unique_id"
    hot_keys = exports.hot(ORDERS, "order_id")
    attribute_cols = [
        F.col("_region").alias("region"),
        F.col("order_purchase_timestamp").alias("bought"),
    ]
    customer_orders = (
        repartition_unless_skewed(
            _customer_groups_from_shared_join(exports, customer_key, "order_id"),
            hot_keys,
        )
        .groupBy("order_id", customer_key)
        .agg(F.sum("copies").alias("copies"))
    )
    totals = payment_totals(exports.order_payments)
    order_sales = salted_join(
        customer_orders, totals, "order_id", "left", hot_keys.by(customer_key)
    ).select(
        customer_key,
        F.isnotnull("order_id").cast("long").alias("orders"),
        null_to_zero(F.col("payment_value") * F.col("copies")).alias("sales"),
    )
    return stack(
        [
            _customer_groups_from_shared_join(
                exports, customer_key, LINE_NO, "customer_id", *attribute_cols
            ),
            order_sales,
        ]
    )


def with_order_value(summary: DataFrame) -> DataFrame:
    """Set `avg_order_value` to sales per order, or 0 if there are no orders."""
    avg_order_value = safe_divide(F.col("total_sales"), F.col("total_orders"))
    return summary.withColumn("avg_order_value", null_to_zero(avg_order_value))


def delivery_totals(exports: Exports, *extra_group_cols: str) -> DataFrame:
    """The counts and sums behind `delivery_performance`. They add up over disjoint order ids."""

    def weighted_sum(value: Column) -> Column:
        return total(value.cast("long") * F.col("copies"))

    if exports.customer_orders is None:
        orders = with_customer_groups(
            orders_with_delivery_metrics(exports, *extra_group_cols),
            exports,
            "customer_state",
        )
    else:
        orders = _with_delivery_metrics(
            _customer_groups_from_shared_join(
                exports, "customer_state", *ORDERS.columns, *extra_group_cols
            )
        )
    return orders.groupBy(
        F.col("customer_state").alias("region"), *extra_group_cols
    ).agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("copies").alias("fact_rows"),
        weighted_sum(F.col("is_delivered")).alias("delivered_count"),
        weighted_sum(F.col("is_pending")).alias("pending_count"),
        weighted_sum(F.col("is_late")).alias("total_late"),
        weighted_sum(F.col("delivery_days")).alias("total_days"),
        weighted_sum(F.col("delivery_days").isNotNull()).alias("timed_count"),
    )


def delivery_percentages() -> list[Column]:
    """Return late orders as a percentage of delivered orders, and pending orders of all orders."""
    return [
        null_to_zero(percent(F.col("total_late"), F.col("delivered_count"))).alias(
            "percent_late"
        ),
        null_to_zero(percent(F.col("pending_count"), F.col("total_orders"))).alias(
            "percent_pending"
        ),
    ]


def delivery_rates(totals: DataFrame) -> DataFrame:
    """The rows of `delivery_performance` from those of `delivery_totals`."""
    return totals.select(
        "region",
        "total_orders",
        "delivered_count",
        "pending_count",
        safe_divide(F.col("total_days"), F.col("timed_count")).alias(
            "avg_delivery_days"
        ),
        "total_late",
        *delivery_percentages(),
    )


def delivery_performance(exports: Exports) -> DataFrame:
    """Compute delivery time, late delivery rate and backlog per region."""
    return delivery_rates(delivery_totals(exports))


# Output tables, in the order a refresh overwrites them.
TABLES = {
    "raw_orders": raw_orders,
    "sales_summary": sales_summary,
    "delivery_performance": delivery_performance,
}


def build_shared_plans(exports: Exports) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each of `TABLES`, all sharing one materialized customer join.

    The plans only compare ids for equality, so string ids stay packed until the final projection.
    """
    has_string_ids = all(
        (name, "string") in exports[s].dtypes for s in SOURCES for name in s.ids
    )
    if has_string_ids:
        packed = {s.name: exports[s].withColumns(packed_ids(s.ids)) for s in SOURCES}
        exports = replace(exports, **packed)
    shared_exports = materialize_customer_join(exports)

    def build_table(plan: Callable[[Exports], DataFrame]) -> DataFrame:
        df = plan(shared_exports)
        id_cols = [name for name in ID_COLUMNS if name in df.columns]
        return df.withColumns(unpacked_ids(id_cols)) if has_string_ids else df

    return {name: partial(build_table, plan) for name, plan in TABLES.items()}
