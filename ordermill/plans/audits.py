"""Audits of data quality issues in the exports and their impact on the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.numbers import null_to_zero
from ordermill.functions.times import HOUR, MICROSECOND, descending_time_key, parse_time
from ordermill.operators.keys import semi_join_keys
from ordermill.operators.ordered import OrderedRows, min_before
from ordermill.operators.shapes import prevent_inlining, stack
from ordermill.operators.skew import repartition_unless_skewed, salted_join
from ordermill.operators.versions import is_deletion, filter_keyed_rows
from ordermill.schemas import (
    CUSTOMERS,
    ITEMS,
    LINE_NO,
    NUMBER,
    ORDERS,
    PAYMENTS,
    SOURCES,
    TEXT,
    Source,
)
from ordermill.scratch import materialize
from ordermill.sources.csv_files import FILE_KEY, CsvFiles
from ordermill.sources.exports import Exports


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    return F.concat(
        *[
            F.when(condition, F.lit([name])).otherwise(F.array())
            for name, condition in conditions.items()
        ]
    )


def csv_file_audit(csv_files: CsvFiles) -> DataFrame:
    """Report each file's line counts by parse status and its missing or extra header columns."""
    line_status = (
        F.when(F.col("line_text") == "", "empty")
        .when(F.col("defect").isNotNull(), "malformed")
        .when(F.size("fields") < F.size("header"), "short")
        .otherwise("complete")
    )
    statuses = ("complete", "short", "malformed", "empty")
    counts_df = (
        csv_files.checked_lines()
        .withColumn("condition", line_status)
        .groupBy(*FILE_KEY)
        .agg(*[F.count_if(F.col("condition") == name).alias(name) for name in statuses])
    )
    expected_cols = F.coalesce(
        *[
            F.when(F.col("source_name") == s.name, F.lit(list(s.columns)))
            for s in SOURCES
        ],
        F.array(),
    )

    def format_column_diff(names: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(names, exclude)), ",")

    return csv_files.headers.join(counts_df, FILE_KEY, "left").select(
        *FILE_KEY,
        *[null_to_zero(name).alias(f"{name}_lines") for name in statuses],
        format_column_diff(expected_cols, exclude=F.col("header")).alias(
            "missing_columns"
        ),
        format_column_diff(F.col("header"), exclude=expected_cols).alias(
            "extra_columns"
        ),
    )


def source_profile(exports: Exports) -> DataFrame:
    """Profile each column's nulls, exact cardinality, top frequency and max length in one scan."""

    def profile_columns(source: Source) -> DataFrame:
        column_names = list(source.columns)
        values = F.array(*[F.col(name).cast("string") for name in column_names])
        counts_df = (
            exports[source]
            .select(F.posexplode(values).alias("position", "value"))
            .groupBy("position", "value")
            .agg(F.count("*").alias("rows"))
        )
        positions_df = counts_df.sparkSession.range(
            0, len(column_names), numPartitions=1
        ).toDF("position")
        is_text = F.lit([dtype == TEXT for dtype in source.columns.values()])[
            F.col("position")
        ]
        value, row_count = F.col("value"), F.col("rows")
        return (
            stack([counts_df, positions_df])
            .groupBy("position")
            .agg(
                F.lit(source.table).alias("table_name"),
                F.lit(column_names)[F.col("position")].alias("column_name"),
                total(row_count).alias("row_count"),
                total(F.when(value.isNull(), row_count)).alias("null_count"),
                F.count(value).alias("distinct_count"),
                null_to_zero(F.max(F.when(value.isNotNull(), row_count))).alias(
                    "top_value_rows"
                ),
                F.when(is_text, F.max(F.length(value))).alias("max_length"),
            )
            .drop("position")
        )

    return stack(map(profile_columns, SOURCES))


def timestamp_audit(exports: Exports) -> DataFrame:
    """Report null, invalid and valid counts and the value range for each timestamp column."""

    def audit_source(source: Source) -> DataFrame:
        parsed_df = exports[source].withColumns(
            {f"parsed_{name}": parse_time(name) for name in source.times}
        )
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count("*") - F.count(name)).alias("null_count"),
                (F.count(name) - F.count(f"parsed_{name}")).alias("invalid_count"),
                F.count(f"parsed_{name}").alias("valid_count"),
                F.min(f"parsed_{name}").alias("earliest"),
                F.max(f"parsed_{name}").alias("latest"),
            )
            for name in source.times
        ]
        return parsed_df.agg(F.array(*column_stats).alias("findings")).select(
            F.inline("findings")
        )

    return stack(audit_source(source) for source in SOURCES if source.times)


def duplicate_audit(exports: Exports) -> DataFrame:
    """Find duplicate business keys. A `version_count` of 1 means the rows are exact duplicates."""

    def find_duplicate_keys(source: Source) -> DataFrame:
        id_col, *sequence_cols = source.key
        return (
            repartition_unless_skewed(
                filter_keyed_rows(exports[source], source), exports.hot_ids(source)
            )
            .groupBy(*source.columns)
            .agg(F.count("*").alias("rows"), F.min(LINE_NO).alias(LINE_NO))
            .groupBy(*source.key)
            .agg(
                F.lit(source.table).alias("table_name"),
                F.col(id_col).alias("key_id"),
                (
                    F.col(*sequence_cols) if sequence_cols else F.lit(None).cast(NUMBER)
                ).alias("key_number"),
                F.sum("rows").alias("row_count"),
                F.count("*").alias("version_count"),
                F.min(LINE_NO).alias("first_line_no"),
            )
            .filter(F.col("row_count") > 1)
            .drop(*source.key)
        )

    return stack(map(find_duplicate_keys, SOURCES))


def feed_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Count redeliveries, null keys, deletes and out-of-order versions per non-empty change feed.

    A version is out of order if one with a lower `change_no` has a later `changed_at`. The maximum
    lag is the watermark delay that a consumer using event-time windows would have needed.
    """
    versions_df = stack(
        feed_df.groupBy(
            F.lit(name).alias("feed"),
            "change_no",
            descending_time_key(F.col("changed_at")).alias("age"),
            F.isnull("order_id").alias("keyless"),
            is_deletion().alias("deletion"),
        ).agg(F.count("*").alias("rows"))
        for name, feed_df in feeds.items()
    )
    ordered = OrderedRows.of(versions_df, ["feed"], ["change_no"])
    lag = F.greatest(F.col("age") - F.col("youngest"), F.lit(0))
    return (
        ordered.with_running(youngest=min_before(F.col("age")))
        .rows.groupBy("feed")
        .agg(
            F.count("*").alias("version_count"),
            (F.sum("rows") - F.count("*")).alias("redeliveries"),
            F.count_if("keyless").alias("keyless_versions"),
            F.count_if("deletion").alias("deletions"),
            F.count_if(lag > 0).alias("out_of_order"),
            (F.max(lag) / (HOUR // MICROSECOND)).alias("max_lag_hours"),
        )
    )


# Maps each check name to (source to check, join key, referenced source).
_FOREIGN_KEY_CHECKS = {
    "order_without_customer": (ORDERS, "customer_id", CUSTOMERS),
    "order_without_items": (ORDERS, "order_id", ITEMS),
    "order_without_payments": (ORDERS, "order_id", PAYMENTS),
    "customer_without_order": (CUSTOMERS, "customer_id", ORDERS),
    "item_without_order": (ITEMS, "order_id", ORDERS),
    "payment_without_order": (PAYMENTS, "order_id", ORDERS),
}


def orphan_rows(exports: Exports) -> DataFrame:
    """Find rows whose ID has no match in a related export. Null IDs never match.

    Only IDs are shuffled to find the unmatched ones, which are usually few enough to broadcast.
    """

    def find_unmatched_ids(key: str) -> DataFrame:
        key_sources = [source for source in SOURCES if key in source.columns]
        ids_df = stack(
            exports[s].select(key, F.lit(True).alias(s.name)).dropna()
            for s in key_sources
        )
        presence_df = ids_df.groupBy(key).agg(
            *[(F.count(s.name) > 0).alias(s.name) for s in key_sources]
        )
        return materialize(
            presence_df.filter(~F.least(*[source.name for source in key_sources]))
        )

    unmatched_ids = {
        key: find_unmatched_ids(key) for key in ("order_id", "customer_id")
    }

    def find_orphans(
        check_name: str, source: Source, key: str, ref_source: Source
    ) -> DataFrame:
        orphan_ids_df = (
            unmatched_ids[key]
            .filter(F.col(source.name) & ~F.col(ref_source.name))
            .select(key)
        )
        unmatched_df = semi_join_keys(
            exports[source], orphan_ids_df, exports.hot(source, key).by(LINE_NO)
        )
        orphans_df = stack([unmatched_df, exports[source].filter(F.isnull(key))])
        return orphans_df.select(F.lit(check_name), LINE_NO, key).toDF(
            "problem", LINE_NO, "unmatched_id"
        )

    return stack(
        find_orphans(name, *check) for name, check in _FOREIGN_KEY_CHECKS.items()
    )


def with_rule_violations(exports: Exports) -> DataFrame:
    """Return every order row with an added `rules` array of the validation rules it violates."""
    duplicate_ids_df = materialize(
        filter_keyed_rows(exports.orders, ORDERS)
        .groupBy("order_id")
        .agg(F.min(LINE_NO).alias("_first_no"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    salt_spec = exports.hot(ORDERS, "order_id").by(LINE_NO)
    orders_df = salted_join(
        exports.orders, duplicate_ids_df, "order_id", "left", salt_spec
    )

    parsed_times = F.struct(*[parse_time(name).alias(name) for name in ORDERS.times])
    times = F.col("_times")
    purchased_at = times["order_purchase_timestamp"]
    delivered_at = times["order_delivered_customer_date"]
    rules = {
        "missing_order_id": F.isnull("order_id"),
        "missing_customer_id": F.isnull("customer_id"),
        "repeated_order_id": F.col(LINE_NO) > F.col("_first_no"),
        "missing_purchase_time": purchased_at.isNull(),
        "invalid_time": F.greatest(
            *[F.isnotnull(name) & times[name].isNull() for name in ORDERS.times]
        ),
        "delivered_before_purchase": delivered_at < purchased_at,
        "delivered_without_time": (F.col("order_status") == "delivered")
        & delivered_at.isNull(),
    }
    return orders_df.withColumn("_times", prevent_inlining(parsed_times)).select(
        *exports.orders.columns, _matching_condition_names(rules).alias("rules")
    )


def _count_facts_per_order(
    exports: Exports, customers_df: DataFrame, unmatched: int
) -> DataFrame:
    """Compute `fact_rows`, the row count per order ID after joining orders to `customers_df`.

    An order row with no matching customer counts as `unmatched` rows.
    """
    match_counts_df = customers_df.groupBy("customer_id").agg(
        F.count("*").alias("matches")
    )
    salt_spec = exports.hot(ORDERS, "customer_id").by(LINE_NO)
    return (
        salted_join(
            filter_keyed_rows(exports.orders, ORDERS),
            match_counts_df,
            "customer_id",
            "left",
            salt_spec,
        )
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("matches", F.lit(unmatched))).alias("fact_rows"))
    )


def join_fanout_audit(exports: Exports) -> DataFrame:
    """Group orders by item and payment count, with joined row counts before and after dedup.

    Row counts are computed by multiplying per-order counts, without running the full join.
    """

    def count_per_order(source: Source, prefix: str) -> DataFrame:
        keys_df = filter_keyed_rows(exports[source], source).select(*source.key)
        return (
            repartition_unless_skewed(keys_df, exports.hot_ids(source))
            .groupBy(*source.key)
            .count()
            .groupBy("order_id")
            .agg(
                F.count("*").alias(f"{prefix}_count"),
                F.sum("count").alias(f"{prefix}_rows"),
            )
        )

    def null_to_one(name: str) -> Column:
        return F.coalesce(name, F.lit(1))

    joined_count = (
        F.col("fact_rows") * null_to_one("item_rows") * null_to_one("payment_rows")
    )
    deduplicated_count = null_to_one("item_count") * null_to_one("payment_count")
    return (
        _count_facts_per_order(exports, exports.customers, unmatched=1)
        .join(count_per_order(ITEMS, "item"), "order_id", "left")
        .join(count_per_order(PAYMENTS, "payment"), "order_id", "left")
        .groupBy(
            *[
                null_to_zero(name).alias(name)
                for name in ("item_count", "payment_count")
            ]
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum(joined_count).alias("joined_rows"),
            F.sum(deduplicated_count).alias("kept_rows"),
        )
    )


def sales_reconciliation(exports: Exports) -> DataFrame:
    """Reconcile payment and sales summary totals, bucketed by how often a payment is counted."""
    identified_customers_df = exports.customers.dropna(subset="customer_unique_id")
    fanout = F.col("fact_rows")
    bucket = (
        F.when(fanout.isNull(), "no_order")
        .when(fanout == 0, "no_person")
        .when(fanout == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        exports.order_payments.groupBy("order_id")
        .agg(F.count("*").alias("rows"), F.sum("payment_value").alias("paid"))
        .join(
            _count_facts_per_order(exports, identified_customers_df, unmatched=0),
            "order_id",
            "left",
        )
        .groupBy(bucket.alias("bucket"))
        .agg(
            F.sum("rows").alias("payment_rows"),
            total("paid").alias("payment_total"),
            total(F.col("paid") * fanout).alias("summary_total"),
        )
    )
