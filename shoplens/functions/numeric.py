"""Exact percentages and rounding.

Rates are computed in decimal arithmetic and rounded half away from zero,
as a SQL ``ROUND(numeric, s)`` does, then handed out as ``double``. Doing the
division in floating point first would round 201 of 20,000 to 1.0 instead of
1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n: Column | str, d: Column | str, scale: int) -> Column:
    """``100 * n / d`` computed exactly, rounded half away from zero to
    ``scale`` places, as ``double``; NULL when ``d`` is 0 or NULL.

    ``100 * n`` and ``d`` are both ``decimal(20,0)``, which leaves 18
    fraction digits in the quotient: enough for an exact half-up rounding
    for any count below 10**15.
    """
    n, d = _col(n), _col(d)
    hundred_n = (n * 100).cast("decimal(20,0)")
    quotient = hundred_n / d.cast("decimal(20,0)")
    return F.when(d != 0, F.round(quotient, scale).cast("double"))


def round_half_away(x: Column | str, scale: int) -> Column:
    """Round a numeric value half away from zero and return ``double``.

    Doubles go through ``decimal(38,12)`` first, so a value printed as
    2.35 rounds to 2.4 as its decimal reading says.
    """
    return F.round(_col(x).cast("decimal(38,12)"), scale).cast("double")


def as_double(x: Column | str) -> Column:
    return _col(x).cast("double")
