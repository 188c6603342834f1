"""Time arithmetic that does not depend on the session time zone.

Timestamps are UTC instants; truncation is done on epoch microseconds so a job
gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity (exact below 2**53)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def epoch_ms(ts: Column | str) -> Column:
    """Whole epoch milliseconds, rounded down."""
    return floor_div(F.unix_micros(_c(ts)), MICROS_PER_MS)


def truncate_us(ts: Column | str, unit_us: int) -> Column:
    """The timestamp cut down to a whole multiple of ``unit_us`` since the epoch (UTC)."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int"))


def diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds, rounded down."""
    return floor_div(F.unix_micros(_c(later)) - F.unix_micros(_c(earlier)), MICROS_PER_MS)


def diff_us(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
