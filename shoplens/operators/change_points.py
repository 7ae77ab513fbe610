"""When the logging of cart events changed, category by category.

A release that breaks (or repairs) tracking moves a category's cart rate from one
day to the next and leaves its purchase rate alone. The day is found by a
likelihood ratio: how much better do two cart rates, one before the day and one
from it on, explain the category's visits than a single rate does?
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import has_step, pct, utc_day
from shoplens.schema import CART, PURCHASE, VIEW


def _times_log(k: Column, of: Column) -> Column:
    """k ln(k / of), which is 0 for k = 0."""
    return F.when(k == 0, 0.0).otherwise(k * F.log(k / of))


def _log_likelihood(carted: Column, visits: Column) -> Column:
    """Of the best single cart rate for these visits."""
    return _times_log(carted, visits) + _times_log(visits - carted, visits)


def cart_logging_breaks(ev: DataFrame) -> DataFrame:
    """The day on which each category's cart rate changed most.

    A visit is a session's day in a category with a view. One row per category
    with visits on two days and any cart: ``break_day`` (the earliest among equals),
    ``strength`` (twice the logarithm of the likelihood ratio; above 11 it is
    rarely chance), and the share of visits with a cart and with a purchase before
    and from that day. If purchases moved too, shoppers changed, not the logging.
    """
    keys = ["user_session", "category_code", utc_day("event_time").alias("day")]
    steps = [has_step(step).alias(step) for step in (VIEW, CART, PURCHASE)]
    visits = ev.where("user_session IS NOT NULL AND category_code IS NOT NULL").groupBy(*keys).agg(*steps).where(F.col(VIEW) == 1)
    # From here on there is a row per category and day.
    days = visits.groupBy("category_code", "day").agg(F.count("*").alias("visits"), F.sum(CART).alias("carted"), F.sum(PURCHASE).alias("bought"))
    counts = ["visits", "carted", "bought"]
    whole = Window.partitionBy("category_code")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.sum(c).over(earlier).alias(f"{c}_before") for c in counts]
    splits = days.select("category_code", "day", *before, *[F.sum(c).over(whole).alias(c) for c in counts])
    splits = splits.where("visits_before IS NOT NULL AND carted > 0")
    splits = splits.withColumns({f"{c}_after": F.col(c) - F.col(f"{c}_before") for c in counts})

    likelihood = {side: _log_likelihood(F.col(f"carted{side}"), F.col(f"visits{side}")) for side in ("_before", "_after", "")}
    gain = 2 * (likelihood["_before"] + likelihood["_after"] - likelihood[""])
    splits = splits.withColumn("strength", F.greatest(F.round(gain, 6), F.lit(0.0)))
    best = F.max_by(F.struct(*splits.columns), F.struct("strength", -F.unix_date("day"))).alias("best")
    found = splits.groupBy("category_code").agg(best).select("best.*")
    rates = [pct(f"{n}_{side}", f"visits_{side}", 2).alias(f"{name}_pct_{side}") for name, n in (("cart", "carted"), ("purchase", "bought")) for side in ("before", "after")]
    return found.select("category_code", F.col("day").alias("break_day"), "strength", *rates).orderBy(F.desc("strength"), "category_code")
