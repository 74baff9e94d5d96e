"""Column expressions used across the jobs. All stay JVM-side (no UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """Round half up to cents and type as DECIMAL(18,2)."""
    return F.round(col(c), 2).cast("decimal(18,2)")


def money_sum(c: ColumnOrName) -> Column:
    """Sum of money, typed DECIMAL(18,2); NULL over no rows."""
    return F.sum(col(c)).cast("decimal(18,2)")


def percent(part: ColumnOrName, whole: ColumnOrName, scale: str = "decimal(5,2)") -> Column:
    """100 x part / whole, rounded half up to 2 places; NULL when whole is 0 or NULL.

    The division runs in decimal arithmetic so no binary floating point
    rounding shifts a half-cent case.
    """
    num = col(part).cast("decimal(20,0)") * F.lit(100)
    return F.round(F.try_divide(num, col(whole).cast("decimal(20,0)")), 2).cast(scale)


def divide_money(total: ColumnOrName, count: ColumnOrName) -> Column:
    """total / count rounded half up to cents, NULL when count is 0."""
    return F.round(F.try_divide(col(total), col(count).cast("decimal(20,0)")), 2) \
        .cast("decimal(18,2)")


def normalised(c: ColumnOrName) -> Column:
    """Trimmed, upper-cased text for free-text codes such as payment method."""
    return F.upper(F.trim(col(c)))


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight(value: str | dt.date) -> Column:
    d = as_date(value)
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Half-open [1 Jan, next 1 Jan) so the filter reaches Parquet statistics."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year_ts(c: ColumnOrName, year: int) -> Column:
    lo, hi = year_bounds(year)
    lo_ts = dt.datetime(lo.year, lo.month, lo.day)
    hi_ts = dt.datetime(hi.year, hi.month, hi.day)
    return (col(c) >= F.lit(lo_ts).cast("timestamp_ntz")) & \
        (col(c) < F.lit(hi_ts).cast("timestamp_ntz"))


def in_year_date(c: ColumnOrName, year: int) -> Column:
    lo, hi = year_bounds(year)
    return (col(c) >= F.lit(lo)) & (col(c) < F.lit(hi))
