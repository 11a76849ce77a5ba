"""Timezone-naive date and time helpers. Days are 24 hours regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches an ISO date, optionally followed by a time with an optional UTC offset.
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"


def parse_time(name: str) -> Column:
    """Parse an ISO string column. Date-only values become midnight and invalid values become null.

    Time zones are ignored. Offsets are stripped first because the cast rejects out-of-range ones.
    """
    return F.expr(f"""try_cast(CASE
            WHEN NOT {name} RLIKE r'{_ISO_TIME}' THEN NULL
            WHEN octet_length({name}) > 24 AND substr({name}, -3, 1) = ':'
                THEN left({name}, octet_length({name}) - 6)
            ELSE {name}
        END AS timestamp_ntz)""")


def parse_time_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each string column's name to its parsed timestamp, for `withColumns`."""
    return {name: parse_time(name) for name in names}


def to_iso_string(text: Column, pattern: str) -> Column:
    """Convert strings matching a Spark datetime pattern to ISO format; leave others unchanged."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    time = time_literal(datetime(1970, 1, 1)) + F.unix_micros(utc_timestamp) * interval(
        MICROSECOND
    )
    return F.coalesce(time.cast("string"), text)


def time_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a null date for None."""
    return F.lit(value and value.isoformat()).cast("date")


def interval(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, interval(MICROSECOND))


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the time from `start` to `end` in fractional `unit`s."""
    return elapsed_micros(start, end) / (unit // MICROSECOND)


def elapsed_floor(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed `unit`s, rounded down: in days, 26 hours is 1 and -1 hour is -1."""
    return floor_divide(elapsed_micros(start, end), F.lit(unit // MICROSECOND))


def descending_time_key(time: Column) -> Column:
    """Return a numeric key that puts the latest timestamp first when sorted ascending."""
    return elapsed_micros(time, time_literal(datetime.max))


def time_bucket(time: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains `time`."""
    return elapsed_floor(time_literal(datetime.min), time, bucket_width)


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which converts via the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    offsets = F.sequence(F.lit(0), F.datediff(end, start))
    return F.explode(F.transform(offsets, lambda offset: F.date_add(start, offset)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row per month from `start` to `end`, inclusive. Both must be month starts."""
    offsets = F.sequence(F.lit(0), months_apart(start, end))
    return F.explode(F.transform(offsets, lambda offset: F.add_months(start, offset)))
