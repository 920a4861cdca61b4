"""Arithmetic on device timestamps (epoch milliseconds) and arrival hours (``yyyyMMddHH``).

Device timestamps can hold any value, so these expressions are overflow-safe and independent of the
session time zone. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
_YEAR_2100_MS = 4_102_444_800_000


def floor_div(value: str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return F.expr(f"({value}) div {divisor}L - IF(({value}) % {divisor}L < 0, 1, 0)")


def elapsed_ms(start: str, end: str) -> Column:
    """Return ``end - start`` as a decimal wide enough for any two bigints."""
    return F.expr(f"CAST({end} AS DECIMAL(20)) - CAST({start} AS DECIMAL(20))")


def timestamp_range_aggs(
    min_column: str = "min_ts", max_column: str = "max_ts"
) -> list[Column]:
    """Return aggregates for ``min_ts`` and ``max_ts``, by default over columns of the same name."""
    return [F.min(min_column).alias("min_ts"), F.max(max_column).alias("max_ts")]


def arrival_day(ptime: str = "ptime") -> Column:
    """Return the day (``yyyyMMdd``) of an arrival hour."""
    return floor_div(ptime, 100)


def arrival_month(ptime: str = "ptime") -> Column:
    """Return the month (``yyyyMM``) of an arrival hour."""
    return floor_div(ptime, 10_000)


def device_day(timestamp_ms: str = "timestamp_ms") -> Column:
    """Return the UTC day (``yyyyMMdd``) of a device timestamp, or null outside 1970 to 2099."""
    date = f"date_from_unix_date(int({timestamp_ms} div {DAY_MS}))"
    return F.expr(
        f"IF({timestamp_ms} >= 0 AND {timestamp_ms} < {_YEAR_2100_MS},"
        f" year({date}) * 10000L + month({date}) * 100 + day({date}), NULL)"
    )
