"""Small shop datasets for tests. All IDs, names, amounts and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.schemas import (
    CSV_LINES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    SOURCES,
    Source,
)

SCHEMAS = {
    **{source.table: source.schema for source in SOURCES},
    "order_updates": ORDERS.feed_schema,
    "payment_updates": PAYMENTS.feed_schema,
    "csv_lines": CSV_LINES,
}

INVALID_TIMES = ("", "soon", "05/01/2024 10:00", "2024-02-30", "0000-00-00 00:00:00")
STATUSES = (
    "created",
    "created",
    "shipped",
    "delivered",
    "canceled",
    "Canceled",
    "unavailable",
)
CITIES = ("são josé", 'the "old" town, north', " padded ", "back\\slash", "x" * 5000)


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write shuffled rows to Parquet. Missing values are null; `line_no` records input order."""
    numbered_rows = [{"line_no": 3 * index, **row} for index, row in enumerate(rows)]
    random.Random(0).shuffle(numbered_rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, to_arrow_schema(SCHEMAS[table])), path
    )


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Write all seven tables and return the folder path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


class EdgeCaseShop:
    """Generate random low-cardinality data with many nulls, duplicates, ties and orphaned keys.

    Each key column is skewed: one hot key accounts for about a third of the rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for all seven tables, keyed by table name."""
        return {
            ORDERS.table: self._rows(ORDERS, 420),
            CUSTOMERS.table: self._rows(CUSTOMERS, 120),
            ITEMS.table: self._rows(ITEMS, 500),
            PAYMENTS.table: self._rows(PAYMENTS, 300),
            "order_updates": self._versions(ORDERS, 150),
            "payment_updates": self._versions(PAYMENTS, 150),
            "csv_lines": [line for source in SOURCES for line in self._files(source)],
        }

    def _one_of(self, *values):
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def _id(self, prefix: str, cardinality: int, hot: int = 0) -> str | None:
        number = (
            hot if self.random.random() < 0.33 else self.random.randrange(cardinality)
        )
        return self._one_of(f"{prefix}{number:03d}")

    def _money(self) -> Decimal | None:
        cents = self._one_of(0, -550, 1000, 1000, *[self.random.randrange(500_000)] * 4)
        return None if cents is None else Decimal(cents) / 100

    def _text(self, timestamp: datetime) -> str | None:
        format_variants = [
            str(timestamp.date()),
            f"{timestamp.isoformat()}.250Z",
            f"{timestamp.isoformat()}-03:00",
        ]
        return self._one_of(
            *[str(timestamp)] * 12, *format_variants, self.random.choice(INVALID_TIMES)
        )

    def _values(self, source: Source) -> tuple:
        one_of = self._one_of
        randint = self.random.randint
        start = datetime(2023, 9, 10, 2) + timedelta(days=26 * randint(0, 18))
        start += timedelta(minutes=15 * randint(0, 9))
        if source is ORDERS:
            event_times = [
                start + timedelta(hours=12 * randint(-2, n)) for n in (3, 8, 52, 52)
            ]
            ids = self._id("o", 260, hot=1), self._id("c", 70, hot=1)
            return *ids, one_of(*STATUSES), *map(self._text, [start, *event_times])
        if source is CUSTOMERS:
            state = one_of("SP", "SP", "RJ", "MG", "sp", "SP ")
            return (
                self._id("c", 60),
                self._id("u", 150),
                one_of("00123"),
                one_of(*CITIES),
                state,
            )
        order_id = self._id("o", 280)
        sequence_no = one_of(randint(1, 40 if order_id == "o000" else 3))
        if source is ITEMS:
            product_id = one_of(f"p{randint(0, 60 if order_id == 'o000' else 7):03d}")
            seller_id = self._id("s", 9)
            shipping_limit = self._text(start)
            return (
                order_id,
                sequence_no,
                product_id,
                seller_id,
                shipping_limit,
                self._money(),
                self._money(),
            )
        payment_type = one_of("credit_card", "bank_slip", "Voucher")
        return order_id, sequence_no, payment_type, one_of(1, 2, 12), self._money()

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def _rows(self, source: Source, count: int) -> list[dict]:
        return self._with_copies(
            [dict(zip(source.columns, self._values(source))) for _ in range(count)]
        )

    def _versions(self, source: Source, count: int) -> list[dict]:
        changes = []
        for change_no, row in enumerate(self._rows(source, count)):
            is_deleted = self._one_of(False, False, False, False, True)
            changed_at = datetime(2024, 3, 8, 2) + timedelta(
                hours=6 * self.random.randint(0, 24)
            )
            payload = {name: row[name] for name in source.key} if is_deleted else row
            changes.append(
                {
                    "change_no": change_no,
                    "changed_at": changed_at,
                    "is_deleted": is_deleted,
                }
                | payload
            )
        return self._with_copies(changes)

    def _files(self, source: Source) -> list[dict]:
        columns = list(source.columns)
        headers = {
            "z": columns,
            "b": columns[::-1],
            "a 1+1": ["note", *columns],
            "m": columns[:-1],
        }
        contents = {
            suffix: self._lines(source, header) for suffix, header in headers.items()
        }
        return [
            {
                "source_name": source.name,
                "file_name": f"{source.name}_{suffix}.csv",
                "line_text": line,
            }
            for suffix, lines in (contents | {"e": [",".join(columns)]}).items()
            for line in lines
        ]

    def _lines(self, source: Source, header: list[str]) -> list[str]:
        quoting, bom = (
            (csv.QUOTE_ALL, "\ufeff") if "note" in header else (csv.QUOTE_MINIMAL, "")
        )
        lines = [
            _csv_line([self._field(row.get(name)) for name in header], quoting)
            for row in self._rows(source, 25)
        ]
        lines += [
            "",
            "  ",
            "o007",
            '"never closed,1',
            lines[0] + ",surplus",
            ",".join(header),
        ]
        self.random.shuffle(lines)
        return [bom + _csv_line(header, quoting), *lines]

    def _field(self, value) -> str:
        if value is None:
            return self.random.choice(["", "NA", "N/A", "NULL", "NaN"])
        if isinstance(value, str) or self.random.random() < 0.7:
            return str(value)
        return self.random.choice(
            ["2.0", "12.5", "12,50", "free", "-3", "1.005", "1e3"]
        )


def _csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()
