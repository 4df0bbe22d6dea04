"""Timestamp arithmetic in UTC, independent of the session time zone."""

from collections.abc import Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnLike, all_of, column

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def period_index(timestamp: ColumnLike, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def in_periods(
    timestamp: ColumnLike, period: timedelta, indices: Collection[int]
) -> Column:
    """Check whether ``timestamp`` falls in any of the periods with the given indices."""
    ranges = []
    for index in sorted(indices):
        if ranges and ranges[-1][1] == index:
            ranges[-1][1] += 1
        else:
            ranges.append([index, index + 1])
    # Use plain range predicates on the timestamp so scans can skip files by their statistics.
    bounds = [
        [F.timestamp_micros(F.lit(n * to_micros(period))) for n in pair]
        for pair in ranges
    ]
    return ~all_of(
        (column(timestamp) < start) | (column(timestamp) >= end)
        for start, end in bounds
    )


def period_start(timestamp: ColumnLike, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other period."""
    return F.timestamp_micros(period_index(timestamp, period) * to_micros(period))


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def date_start(date: ColumnLike) -> Column:
    """Return the timestamp of midnight UTC on ``date``."""
    return F.timestamp_micros(F.unix_date(date).cast("bigint") * to_micros(DAY))


def add_duration(timestamp: ColumnLike, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
