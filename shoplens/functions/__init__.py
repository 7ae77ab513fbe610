"""Column-expression helpers shared by all operators.

All helpers return plain Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from shoplens.functions.numeric import as_double, pct, round_half_away
from shoplens.functions.steps import count_step, has_step, is_step
from shoplens.functions.time import (
    days_between,
    utc_day,
    utc_day_start,
    utc_hour,
    utc_timestamp,
    week_start,
)

__all__ = [
    "as_double",
    "count_step",
    "days_between",
    "has_step",
    "is_step",
    "pct",
    "round_half_away",
    "utc_day",
    "utc_day_start",
    "utc_hour",
    "utc_timestamp",
    "week_start",
]
