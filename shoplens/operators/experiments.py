"""A/B test read-outs with two-proportion z tests: purchases per arm, and carts per category."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import is_step, pct
from shoplens.schema import CART, PURCHASE, VIEW

USER = "user_id"


@F.pandas_udf(T.DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided normal p-value, erfc(|z| / sqrt 2). Spark has no normal
    CDF; this runs once per experiment arm, on aggregated rows."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else None).astype("float64")


def clean_assignments(assign: DataFrame) -> DataFrame:
    """One row per (experiment, user) whose non-NULL arms all agree.

    Arms are compared trimmed and lower-cased; NULL arms are ignored; users
    seen in two arms of one experiment are dropped as contaminated. Start
    is the least non-NULL ``assigned_at``.
    """
    arm = F.lower(F.regexp_replace(F.col("arm"), r"^\s+|\s+$", ""))
    a = assign.where(F.col("arm").isNotNull()).select("experiment", USER, arm.alias("arm"), "assigned_at")
    per_user = a.groupBy("experiment", USER).agg(
        F.min("arm").alias("arm"),
        F.max("arm").alias("_arm_max"),
        F.min("assigned_at").alias("start"),
    )
    return per_user.where(F.col("arm") == F.col("_arm_max")).drop("_arm_max")


def ab_test_proportions(assign: DataFrame, ev: DataFrame, control: str = "control") -> DataFrame:
    """Conversion per (experiment, arm) with a pooled two-proportion z test
    against the control arm.

    A user converts with a purchase at or after their start. Each user's
    latest purchase time is enough to decide that, so purchases are reduced
    to one row per user before the equi-join with the assignments.
    """
    users = clean_assignments(assign)
    last_purchase = (
        ev.where(is_step(PURCHASE) & F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.max("event_time").alias("_last_purchase"))
    )
    joined = users.join(last_purchase, USER, "left").withColumn(
        "converted",
        F.col("_last_purchase").isNotNull()
        & (F.col("start").isNull() | (F.col("_last_purchase") >= F.col("start"))),
    )
    arms = joined.groupBy("experiment", "arm").agg(
        F.count("*").alias("users"),
        F.count_if("converted").alias("converted"),
    )
    w = Window.partitionBy("experiment")
    is_control = F.col("arm") == F.lit(control)
    nc = F.max(F.when(is_control, F.col("users"))).over(w)
    xc = F.max(F.when(is_control, F.col("converted"))).over(w)
    n, x = F.col("users"), F.col("converted")
    p = x / n
    pc = xc / nc
    q = (x + xc) / (n + nc)
    se = F.sqrt(q * (1 - q) * (F.lit(1.0) / n + F.lit(1.0) / nc))
    z = F.when(~is_control & (n > 0) & (nc > 0) & (se > 0), (p - pc) / se)
    out = arms.select(
        "experiment",
        "arm",
        "users",
        "converted",
        pct("converted", "users", 2).alias("conversion_pct"),
        z.alias("z"),
    )
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), _two_sided_p("z"))).orderBy(
        "experiment", "arm"
    )


def cart_rate_by_category(assign: DataFrame, ev: DataFrame, experiment: str, control: str = "control", variant: str = "variant") -> DataFrame:
    """Whether a product-page experiment changes the share of viewers who cart, in
    each category that logs carts at all.

    Viewers saw the category at or after their exposure; carters are viewers who
    also carted there since. The latest view and cart of a user in a category decide
    both, so the log is reduced to such pairs before the join. ``lift_points`` is the
    variant's rate minus the control's, in percentage points. Testing many categories
    finds some by chance: ``adjusted_p`` is Holm's correction over all of them.
    Categories without viewers in both arms are left out.
    """
    code = "category_code"
    users = clean_assignments(assign.where(F.col("experiment") == experiment)).drop("experiment")
    last = [F.max(F.when(is_step(step), F.col("event_time"))).alias(name) for step, name in ((VIEW, "last_view"), (CART, "last_cart"))]
    pairs = ev.where((is_step(VIEW) | is_step(CART)) & F.col(code).isNotNull()).groupBy(USER, code).agg(*last)
    viewed, carted = (F.col(c).isNotNull() & (F.col("start").isNull() | (F.col(c) >= F.col("start"))) for c in ("last_view", "last_cart"))
    counts = [
        F.count_if((F.col("arm") == arm) & who).alias(f"{side}_{name}")
        for side, arm in (("control", control), ("variant", variant))
        for name, who in (("viewers", viewed), ("carters", viewed & carted))
    ]
    # Users outside the experiment stay until here, since their carts too show that the event fires.
    tested = pairs.join(users, USER, "left").groupBy(code).agg(*counts, F.count("last_cart").alias("carts"))
    tested = tested.where("carts > 0 AND control_viewers > 0 AND variant_viewers > 0").drop("carts")

    n, m = F.col("control_viewers"), F.col("variant_viewers")
    lift = F.col("variant_carters") / m - F.col("control_carters") / n
    carters = F.col("control_carters") + F.col("variant_carters")
    rate = carters / (n + m)
    z = F.when((carters > 0) & (carters < n + m), lift / F.sqrt(rate * (1 - rate) * (1 / n + 1 / m)))
    tested = tested.withColumns({"lift_points": 100 * lift, "p_value": _two_sided_p(z)})

    with_p = Window.partitionBy(F.col("p_value").isNull())
    ascending = with_p.orderBy("p_value", code)
    scaled = F.least(F.lit(1.0), (F.count("p_value").over(with_p) - F.row_number().over(ascending) + 1) * F.col("p_value"))
    highest = F.max("scaled").over(ascending.rowsBetween(Window.unboundedPreceding, 0))
    return tested.withColumn("scaled", scaled).withColumn("adjusted_p", F.when(F.col("p_value").isNotNull(), highest)).drop("scaled").orderBy(code)
