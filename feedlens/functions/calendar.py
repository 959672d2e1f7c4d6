"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_WEEK_MICROS = 7 * _DAY_MICROS
# 1970-01-01 was a Thursday; the first Monday of the epoch is four days later.
_MONDAY_OFFSET_MICROS = 4 * _DAY_MICROS


def _floor_div(value: Column, unit: int) -> Column:
    return (value - F.pmod(value, F.lit(unit))) / F.lit(unit)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return _floor_div(F.unix_micros(ts), _DAY_MICROS).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    micros = F.unix_micros(ts) - F.lit(_MONDAY_OFFSET_MICROS)
    start = _floor_div(micros, _WEEK_MICROS).cast("long") * F.lit(_WEEK_MICROS) + F.lit(_MONDAY_OFFSET_MICROS)
    return F.timestamp_micros(start)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(-F.floor(-diff / F.lit(1_000_000))).cast("long")
