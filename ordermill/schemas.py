"""Schemas for the four exports, their change feeds and the response records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = IntegerType()
COUNT = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATIO = DoubleType()
TIME = TimestampNTZType()

# A row's position in its export. The "first" row always means the one with the lowest value.
LINE_NO = "line_no"

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Source:
    """Definition of a shop export. Timestamps are read as strings because some are invalid."""

    name: str
    table: str
    key: tuple[str, ...]
    times: tuple[str, ...]
    columns: dict[str, DataType]

    @property
    def ids(self) -> list[str]:
        """The names of the export's ID columns."""
        return [name for name in ID_COLUMNS if name in self.columns]

    @property
    def schema(self) -> StructType:
        """The export's schema, including the line number."""
        return _build_schema(line_no=COUNT, **self.columns)

    @property
    def feed_schema(self) -> StructType:
        """The change feed schema: each record is a full-row upsert or a delete for one key."""
        return _build_schema(
            change_no=COUNT, changed_at=TIME, is_deleted=BooleanType(), **self.columns
        )


_ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDERS = Source(
    name="orders",
    table="src_orders",
    key=("order_id",),
    times=_ORDER_TIMESTAMP_COLUMNS,
    columns=dict.fromkeys(
        ("order_id", "customer_id", "order_status", *_ORDER_TIMESTAMP_COLUMNS), TEXT
    ),
)

CUSTOMERS = Source(
    name="customers",
    table="src_customers",
    key=("customer_id",),
    times=(),
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
)

ITEMS = Source(
    name="order_items",
    table="src_order_items",
    key=("order_id", "order_item_id"),
    times=("shipping_limit_date",),
    columns={
        "order_id": TEXT,
        "order_item_id": NUMBER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TEXT,
        "price": MONEY,
        "freight_value": MONEY,
    },
)

PAYMENTS = Source(
    name="order_payments",
    table="src_payments",
    key=("order_id", "payment_sequential"),
    times=(),
    columns={
        "order_id": TEXT,
        "payment_sequential": NUMBER,
        "payment_type": TEXT,
        "payment_installments": NUMBER,
        "payment_value": MONEY,
    },
)

SOURCES = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS)

CSV_LINES = _build_schema(
    line_no=COUNT, source_name=TEXT, file_name=TEXT, line_text=TEXT
)

SALES_RECORD = StructType(
    [
        StructField("customer_unique_id", TEXT, nullable=False),
        StructField("customer_id", TEXT, nullable=False),
        StructField("region", TEXT),
        StructField("total_orders", COUNT, nullable=False),
        StructField("total_sales", RATIO, nullable=False),
        StructField("avg_order_value", RATIO, nullable=False),
        StructField("last_order_date", TIME),
    ]
)

DELIVERY_RECORD = StructType(
    [
        StructField("region", TEXT, nullable=False),
        StructField("total_orders", COUNT, nullable=False),
        StructField("delivered_count", COUNT, nullable=False),
        StructField("pending_count", COUNT, nullable=False),
        StructField("avg_delivery_days", RATIO),
        StructField("total_late", COUNT, nullable=False),
        StructField("percent_late", RATIO),
        StructField("percent_pending", RATIO),
    ]
)
