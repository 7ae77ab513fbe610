"""Fragments for the DuckDB reference SQL kept beside each operator.

The operators are tested against hand-written SQL run by DuckDB over the
same tables. These fragments spell the shared conventions once: UTC days
and Monday weeks, and exact half-up percentages in integer arithmetic.
"""

from __future__ import annotations


def utc_day_sql(col: str = "event_time") -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def week_sql(col: str = "event_time") -> str:
    return f"CAST(date_trunc('week', {utc_day_sql(col)}) AS DATE)"


def pct_sql(n: str, d: str, scale: int) -> str:
    """100*n/d rounded half up to ``scale`` places, exactly, as DOUBLE."""
    f = 10**scale
    return (
        f"CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"CAST(((CAST({n} AS HUGEINT) * {200 * f} + ({d})) // (2 * CAST({d} AS HUGEINT))) AS DOUBLE) / {f} END"
    )


def round_sql(x: str, scale: int) -> str:
    """Half-away rounding of a numeric through DECIMAL(38,12), as DOUBLE."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), {scale}) AS DOUBLE)"
