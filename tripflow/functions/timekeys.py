"""Time keys on wall-clock timestamps.

Trip times are ``timestamp_ntz``: local wall-clock values with no zone.
Every key here is built from the calendar fields (year, month, day, hour),
so the session time zone and daylight-saving changes never move a trip into
another hour, day or month. Month arguments are validated ``YYYY-MM`` strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

_MONTH_RE = re.compile(r"\d{4}-(0[1-9]|1[0-2])")


def validate_month(month: object) -> str:
    """Return ``month`` if it is exactly ``YYYY-MM`` with month 01-12, else raise.

    No trimming: surrounding white space, a one-digit month or a month of 13
    are errors, raised before any data is read.
    """
    if not isinstance(month, str) or not _MONTH_RE.fullmatch(month):
        raise ValueError(f"month must be 'YYYY-MM' with month 01-12, got {month!r}")
    return month


def next_month(month: str) -> str:
    """The ``YYYY-MM`` key after ``month``."""
    year, mon = (int(p) for p in validate_month(month).split("-"))
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}"


def _ntz_literal(month: str) -> Column:
    return F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))


def month_bounds(month: str) -> tuple[Column, Column]:
    """First instant of ``month`` and of the next month, as ``timestamp_ntz`` literals."""
    return _ntz_literal(validate_month(month)), _ntz_literal(next_month(month))


def in_month(ts: Column | str, month: str) -> Column:
    """``ts`` lies in calendar ``month``: a half-open range that Parquet can push down."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    start, end = month_bounds(month)
    return (ts >= start) & (ts < end)


def hour_bucket(ts: Column | str) -> Column:
    """Start of the wall-clock hour of ``ts`` (minutes and below zeroed), as ``timestamp_ntz``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``ts`` on the wall clock, with its fraction of a second."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = (ts - F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))).cast("interval second")
    return (seconds.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23 of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts)


def date_of(ts: Column | str) -> Column:
    """Wall-clock calendar date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_date(F.year(ts), F.month(ts), F.dayofmonth(ts))


def month_key(ts: Column | str) -> Column:
    """``YYYY-MM`` of ``ts``'s wall-clock calendar month."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_start(ts: Column | str) -> Column:
    """First day of ``ts``'s calendar month, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_date(F.year(ts), F.month(ts), F.lit(1))


def year_months(spark: SparkSession, year: int = 2016) -> DataFrame:
    """Twelve rows of ``batch_month`` keys ``YYYY-01`` .. ``YYYY-12`` for ``year``."""
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    last = F.make_date(F.lit(year), F.lit(12), F.lit(1))
    months = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return months.select(F.date_format("m", "yyyy-MM").alias("batch_month"))
