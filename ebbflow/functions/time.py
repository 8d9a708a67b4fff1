"""Time arithmetic on integer epoch microseconds.

Everything works on the raw ``bigint`` microseconds and Spark's date type built
from days since the epoch, so results never depend on the session time zone and
day boundaries are UTC midnights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c



def int_div(a: str | Column, b: int | Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``), exact on longs."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.call_function("div", _col(a), b)


def floor_units(c: str | Column, unit: int) -> Column:
    """Floor division of microseconds by ``unit`` as an exact long."""
    c = _col(c)
    return int_div(c - F.pmod(c, F.lit(unit)), unit)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond instant."""
    return F.date_from_unix_date(floor_units(ts, DAY_MICROS).cast("int"))


def hour_start(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour, as a timestamp."""
    ts = _col(ts)
    return F.timestamp_micros(ts - F.pmod(ts, F.lit(HOUR_MICROS)))


def week_start(ts: str | Column) -> Column:
    """Monday (UTC) of the week holding the instant; 1970-01-01 was a Thursday."""
    days = floor_units(ts, DAY_MICROS)
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))


def elapsed_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole elapsed days between two instants, truncated toward zero.

    Unlike ``datediff`` this counts 24-hour periods, not midnights crossed.
    """
    return int_div(_col(later) - _col(earlier), DAY_MICROS)


def is_valid_shard_date(d: str | Column) -> Column:
    """True when the string is exactly eight ASCII digits forming a real
    Gregorian ``yyyyMMdd`` date; false otherwise (never NULL)."""
    d = _col(d)
    return F.coalesce(
        d.rlike("^[0-9]{8}$") & F.try_to_date(d, "yyyyMMdd").isNotNull(), F.lit(False)
    )
