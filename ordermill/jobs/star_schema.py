"""Star schema with item and payment fact tables, conformed dimensions and stable surrogate keys.

Items and payments are stored in separate tables, so SQL clients can sum either without fan-out.
Every assigned key is recorded in an append-only log, which a load writes before it replaces any
table. An id therefore keeps its key across interrupted loads and loads in which it is absent.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import scratch
from ordermill.functions.numbers import null_to_zero
from ordermill.jobs.refresh import replace_tables
from ordermill.operators.ranks import with_global_row_number
from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys, KeySample, SaltSpec, salted_join
from ordermill.plans.ledger import (
    join_order_items,
    join_order_payments,
    deduplicate_customers,
    deduplicate_orders,
)
from ordermill.schemas import ITEMS, LINE_NO, ORDERS
from ordermill.session import run_concurrently
from ordermill.sources.exports import Exports
from ordermill.sources.warehouse import Warehouse

# Key of the unknown member: an otherwise null row that facts reference when no member applies.
UNKNOWN_MEMBER_KEY = 0

ITEM_FACTS = "fact_items"
PAYMENT_FACTS = "fact_payments"


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, natural key column (`id`) and surrogate key column (`key`)."""

    table: str
    id: str
    key: str


CUSTOMER = Dimension("dim_customers", "customer_id", "customer_key")
PRODUCT = Dimension("dim_products", "product_id", "product_key")
SELLER = Dimension("dim_sellers", "seller_id", "seller_key")
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)


def load_star_schema(exports: Exports, warehouse: Warehouse) -> dict[str, int]:
    """Replace the dimension and fact tables, validate foreign keys and return the row counts."""
    with scratch.scope(warehouse.spark):
        builders = [
            partial(_build_dimension, exports, warehouse, dim) for dim in DIMENSIONS
        ]
        customers, products, sellers = run_concurrently(warehouse.spark, *builders)
        orders = scratch.materialize(_orders_with_customer_key(exports, customers))
        tables = {
            CUSTOMER.table: lambda: customers,
            PRODUCT.table: lambda: products,
            SELLER.table: lambda: sellers,
            ITEM_FACTS: lambda: _build_item_facts(exports, orders, products, sellers),
            PAYMENT_FACTS: lambda: _build_payment_facts(exports, orders),
        }
        row_counts = replace_tables(tables, warehouse)
    validate_foreign_keys(warehouse)
    return row_counts


def validate_foreign_keys(warehouse: Warehouse) -> None:
    """Raise `ValueError` unless every stored fact's foreign keys match exactly one dimension row."""
    facts = stack(_align_fact_schemas(warehouse))

    def validate_dimension(dimension: Dimension) -> None:
        fact_keys = facts.select(dimension.key, F.lit(True).alias("used"))
        dim_keys = warehouse.read(dimension.table).select(
            dimension.key, F.lit(False).alias("used")
        )
        violation = (
            stack([fact_keys, dim_keys])
            .groupBy(dimension.key)
            .agg(
                F.bool_or("used").alias("used"),
                F.count_if(~F.col("used")).alias("found"),
            )
            .filter(F.col("used") & (F.col("found") != 1))
            .first()
        )
        if violation:
            raise ValueError(
                f"key {violation[0]} finds {violation.found} rows in {dimension.table}"
            )

    run_concurrently(
        warehouse.spark, *[partial(validate_dimension, dim) for dim in DIMENSIONS]
    )


def read_denormalized_facts(warehouse: Warehouse) -> DataFrame:
    """Return all stored item and payment facts joined to their dimensions."""
    dim_dfs = {dim: warehouse.read(dim.table) for dim in DIMENSIONS}

    def join_dimensions(facts: DataFrame, *applicable_dims: Dimension) -> DataFrame:
        sample = KeySample(facts, [dim.key for dim in applicable_dims])
        df = facts
        for dimension in applicable_dims:
            salt_spec = HotKeys(facts, dimension.key, sample).by("_fact")
            df = df.withColumn("_fact", F.hash("order_id", "fact_number"))
            df = salted_join(df, dim_dfs[dimension], dimension.key, "inner", salt_spec)
        for dimension in (dim for dim in DIMENSIONS if dim not in applicable_dims):
            unknown_member = dim_dfs[dimension].filter(
                F.col(dimension.key) == UNKNOWN_MEMBER_KEY
            )
            df = df.join(F.broadcast(unknown_member), dimension.key)
        columns = [name for dim_df in dim_dfs.values() for name in dim_df.columns]
        return df.select(
            "fact", "order_id", "fact_number", "purchase_day", *columns, "amount"
        )

    # Join the widest dimension last to avoid shuffling its columns in later joins.
    items, payments = _align_fact_schemas(warehouse)
    return stack(
        [
            join_dimensions(items, SELLER, PRODUCT, CUSTOMER),
            join_dimensions(payments, CUSTOMER),
        ]
    )


def _build_dimension(
    exports: Exports, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Build a dimension from the exports, with surrogate keys and the unknown member row."""
    if dimension is CUSTOMER:
        members = scratch.materialize(deduplicate_customers(exports))
    else:
        members = scratch.materialize(
            exports.order_items.select(dimension.id).dropna().distinct()
        )
    key_map = _assign_surrogate_keys(members.select(dimension.id), warehouse, dimension)
    unknown_member = warehouse.spark.range(
        UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
    ).toDF(dimension.key)
    return scratch.materialize(
        stack([unknown_member, members.join(key_map, dimension.id)])
    )


def _assign_surrogate_keys(
    ids: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Log an unused surrogate key for each new id and return the full id-to-key mapping."""
    key_log = warehouse.log(f"{dimension.key}s")
    key_log.create(StructType().add(dimension.id, "string").add(dimension.key, "long"))
    existing_keys = key_log.read()
    (max_key,) = existing_keys.agg(
        F.coalesce(F.max(dimension.key), F.lit(UNKNOWN_MEMBER_KEY))
    ).first()
    new_keys = with_global_row_number(
        ids.join(existing_keys, dimension.id, "left_anti"),
        [dimension.id],
        dimension.key,
    )
    key_log.write(
        new_keys.withColumn(dimension.key, F.col(dimension.key) + max_key),
        batch=max_key,
    )
    return key_log.read().drop("batch")


def _with_surrogate_key(
    rows: DataFrame, dimension: Dimension, dim_df: DataFrame, spread: SaltSpec
) -> DataFrame:
    key_map = dim_df.select(dimension.id, dimension.key)
    joined = salted_join(rows, key_map, dimension.id, "left", spread).drop(dimension.id)
    return joined.withColumn(
        dimension.key, F.coalesce(dimension.key, F.lit(UNKNOWN_MEMBER_KEY))
    )


def _orders_with_customer_key(exports: Exports, customers: DataFrame) -> DataFrame:
    purchase_day = F.col("purchased_at").cast("date").alias("purchase_day")
    orders = deduplicate_orders(exports).select("order_id", "customer_id", purchase_day)
    return _with_surrogate_key(
        orders, CUSTOMER, customers, exports.hot(ORDERS, CUSTOMER.id).by("order_id")
    )


def _build_item_facts(
    exports: Exports, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    items = join_order_items(orders, exports)
    for dimension, dim_df in ((PRODUCT, products), (SELLER, sellers)):
        items = _with_surrogate_key(
            items, dimension, dim_df, exports.hot(ITEMS, dimension.id).by(LINE_NO)
        )
    amount_cols = [
        null_to_zero(name).alias(name) for name in ("price", "freight_value")
    ]
    key_cols = [dim.key for dim in DIMENSIONS]
    facts = items.select(
        "order_id", "order_item_id", "purchase_day", *key_cols, *amount_cols
    )
    return facts.withColumn("amount", F.col("price") + F.col("freight_value"))


def _build_payment_facts(exports: Exports, orders: DataFrame) -> DataFrame:
    return join_order_payments(orders, exports).select(
        "order_id",
        "payment_sequential",
        "purchase_day",
        CUSTOMER.key,
        "payment_type",
        "payment_installments",
        null_to_zero("payment_value").alias("amount"),
    )


def _align_fact_schemas(warehouse: Warehouse) -> list[DataFrame]:
    """Add common columns to both fact tables. Payments get the unknown product and seller keys."""
    unknown_key = F.lit(UNKNOWN_MEMBER_KEY).cast("long")
    item_cols = {"fact": F.lit("item"), "fact_number": F.col("order_item_id")}
    payment_cols = {
        "fact": F.lit("payment"),
        "fact_number": F.col("payment_sequential"),
    }
    payment_cols |= {PRODUCT.key: unknown_key, SELLER.key: unknown_key}
    cols_by_table = {ITEM_FACTS: item_cols, PAYMENT_FACTS: payment_cols}
    return [
        warehouse.read(name).withColumns(cols) for name, cols in cols_by_table.items()
    ]
