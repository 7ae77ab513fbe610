"""Funnel-step predicates.

A step is a row whose ``event_type`` equals the step name exactly; other
spellings (``VIEW``, ``view ``) are not that step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_step(step: str, column: str = "event_type") -> Column:
    """True for rows of the step; false or NULL (for a NULL type) otherwise.

    A plain equality, so a filter on it reaches the Parquet scan.
    """
    return F.col(column) == F.lit(step)


def count_step(step: str, column: str = "event_type") -> Column:
    """Aggregate: number of rows of the step (``bigint``)."""
    return F.count_if(is_step(step, column))


def has_step(step: str, column: str = "event_type") -> Column:
    """Aggregate: 1 if the group has a row of the step, else 0 (``int``)."""
    return F.max(F.when(is_step(step, column), 1).otherwise(0))
