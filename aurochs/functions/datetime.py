"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(None, F.lit("UTC"), _col(ts))


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall(ts))


def from_utc_wall(wall) -> Column:
    """The instant whose UTC wall-clock time is ``wall`` (``TIMESTAMP_NTZ``)."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(),
                              _col(wall).cast("timestamp_ntz")).cast("timestamp")


def utc_midnight(day) -> Column:
    """The instant 00:00 UTC of a date."""
    return from_utc_wall(_col(day).cast("timestamp_ntz"))


def format_utc(ts, pattern: str) -> Column:
    """Format an instant in UTC whatever the session time zone."""
    return F.date_format(utc_wall(ts), pattern)


# Departure periods by scheduled HHMM, bounds inclusive; everything else,
# null included, is night.
DAY_PERIODS = [
    (600, 959, "morning(6AM-10AM)"),
    (1000, 1359, "midday(10AM-2PM)"),
    (1400, 1759, "afternoon(2PM-6PM)"),
    (1800, 2159, "evening(6PM-10PM)"),
]
NIGHT = "night(10PM-6AM)"


def time_of_day(hhmm) -> Column:
    hhmm = _col(hhmm)
    expr = None
    for lo, hi, label in DAY_PERIODS:
        cond = hhmm.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


_MICROS_PER_DAY = 86_400_000_000


def add_days_exact(ts, days) -> Column:
    """``ts`` plus ``days`` times 24 hours, on the instant (no calendar or
    daylight-saving adjustment of the session time zone)."""
    days = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + days.cast("long") * _MICROS_PER_DAY)


def instant_steps(start, end, step_days: int) -> Column:
    """Instants ``start, start + step, ...`` strictly before ``end``."""
    s, e = F.unix_micros(_col(start)), F.unix_micros(_col(end))
    micros = F.sequence(s, e - 1, F.lit(step_days * _MICROS_PER_DAY))
    return F.when(s < e, F.transform(micros, lambda m: F.timestamp_micros(m))) \
        .otherwise(F.array().cast("array<timestamp>"))
