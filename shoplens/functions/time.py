"""Calendar helpers that always work in UTC.

Spark's ``to_date`` and ``date_trunc`` follow the session time zone. The
analyses are defined on UTC days and Monday weeks whatever the session zone
is, so days are derived from the instant's microseconds since the epoch with
integer arithmetic. That is exact, time-zone free and code-generated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day (``date``) of a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def week_start(day_or_ts: Column | str, *, is_date: bool = False) -> Column:
    """Monday (``date``) of the UTC week containing a timestamp or a date."""
    day = _col(day_or_ts) if is_date else utc_day(day_or_ts)
    return F.trunc(day, "week")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour containing a timestamp."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_day_start(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86_400)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, e.g. ``'2026-10-01 00:00:00 UTC'``.

    The trailing zone name, if any, must be UTC; the value does not depend on
    the session time zone.
    """
    body = text.strip()
    if body.upper().endswith(" UTC"):
        body = body[:-4]
    elif body.upper().endswith("Z"):
        body = body[:-1]
    date_part, _, time_part = body.replace("T", " ").partition(" ")
    h, m, s = (time_part or "00:00:00").split(":")
    micros = (int(h) * 3600 + int(m) * 60) * 1_000_000 + int(Decimal(s) * 1_000_000)
    return F.timestamp_micros(F.unix_date(F.lit(date_part).cast("date")).cast("long") * 86_400_000_000 + micros)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates), as ``int``."""
    return F.datediff(_col(later), _col(earlier))
