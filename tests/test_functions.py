"""Edge case tests for column expressions."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.functions import csv_fields, delivery, numbers, times
from ordermill.schemas import MONEY, NUMBER, TEXT


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected result.

    Each input is a single value or a tuple of arguments. The first `timestamp_args` arguments
    are strings that are parsed as timestamps before the function is applied.
    """

    def assert_cases(function, cases, timestamp_args=0):
        inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
        columns = {f"value_{n}": list(values) for n, values in enumerate(zip(*inputs))}
        df = spark.createDataFrame(pa.table(columns))
        df = df.withColumns(times.parse_time_columns(df.columns[:timestamp_args]))
        result_df = df.select(function(*map(F.col, columns)))
        assert dict(zip(cases, [row[0] for row in result_df.collect()])) == cases

    return assert_cases


def test_parses_valid_timestamps(check):
    check(
        lambda timestamp: timestamp,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            "2024-01-05T10:00:00Z": datetime(2024, 1, 5, 10),
            "2024-01-05T10:00:00.000001-03:00": datetime(2024, 1, 5, 10, 0, 0, 1),
            "2024-01-05 10:00:00+23:00": datetime(2024, 1, 5, 10),
        },
        timestamp_args=1,
    )


def test_invalid_timestamps_parse_to_null(check):
    invalid = [
        "",
        "now",
        "12345",
        "2023-02-29",
        "05/01/2024 10:00",
        "2024-01-05Z",
        None,
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:00.1234567",
    ]
    check(lambda timestamp: timestamp, dict.fromkeys(invalid), timestamp_args=1)


def test_converts_custom_timestamp_format_to_iso(check):
    unchanged = [
        "31/02/2024 10:00",
        "1/2/2024 3:04",
        "10/03/2024 02:30:15",
        "2024-01-05",
        None,
    ]
    cases = {
        "10/03/2024 02:30": "2024-03-10 02:30:00",
        **dict(zip(unchanged, unchanged)),
    }
    check(lambda text: times.to_iso_string(text, "dd/MM/yyyy HH:mm"), cases)


def test_elapsed_days_are_rounded_down(check):
    start = "2024-03-09 12:00:00"
    check(
        lambda start, end: times.elapsed_floor(start, end, times.DAY),
        {
            (start, "2024-03-10 12:00:00"): 1,
            (start, "2024-03-10 11:59:59.999999"): 0,
            (start, "2024-03-09 11:00:00"): -1,
            (start, "2024-03-08 12:00:00"): -1,
            (start, None): None,
        },
        timestamp_args=2,
    )


def test_hour_start_ignores_daylight_saving(check):
    check(
        times.hour_start,
        {"2024-03-10 02:59:59": datetime(2024, 3, 10, 2)},
        timestamp_args=1,
    )


def test_is_late_compares_full_timestamps(check):
    due = "2024-01-05"
    cases = {("2024-01-05 01:00:00", due): True, (due, due): False, (None, due): False}
    check(delivery.is_late, cases, timestamp_args=2)


def test_is_pending_includes_null_and_misspelled_statuses(check):
    check(
        delivery.is_pending,
        {
            (None, None): True,
            (None, "Canceled"): True,
            (None, "delivered"): False,
            ("2024-01-05", "shipped"): False,
        },
        timestamp_args=1,
    )


def test_rounds_half_away_from_zero(check):
    check(
        lambda value: numbers.round_half_away(value, 2),
        {
            23 / 160 * 100: Decimal("14.38"),
            1.005: Decimal("1.01"),
            -0.125: Decimal("-0.13"),
        },
    )


def test_divide_to_cents_avoids_double_rounding(check):
    check(
        numbers.divide_to_cents,
        {
            (Decimal("9873.00"), 8): Decimal("1234.13"),
            (Decimal("-0.01"), 2): Decimal("-0.01"),
            (Decimal("4999.99"), 1_000_000): Decimal("0.00"),
            (Decimal("5.00"), 0): Decimal("0.00"),
        },
    )


def test_splits_and_unquotes_csv_fields(check):
    # The lines with unclosed quotes are intentionally malformed.
    check(
        lambda line: F.transform(csv_fields.split_fields(line), csv_fields.unquote),
        {
            ",a,": ["", "a", ""],
            '"x ""y"", z",,""': ['x "y", z', "", ""],
            '"ends in \\",5" pipe': ["ends in \\", '5" pipe'],
            '"' + '""' * 50_000 + '"': ['"' * 50_000],
            'a,"open': None,
            'a,"open""': None,
        },
    )


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            TEXT,
            {"007": "007", "na": "na", " NA": " NA", "NA": None, "NaN": None, "": None},
        ),
        (NUMBER, {"2.0": 2, "-3": -3, "2.5": None, "1e3": None, "99999999999": None}),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                ".5": 0.5,
                "12,50": None,
                "free": None,
                "9" * 30: None,
            },
        ),
    ],
)
def test_casts_csv_fields(check, kind, cases):
    check(lambda text: csv_fields.cast_field(text, kind), cases)
