"""One report row per category, in place of conversion over the whole shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import is_step, pct
from shoplens.operators.funnel import SESSION
from shoplens.schema import CART, PURCHASE, VIEW

CODE = "category_code"


def category_scorecard(ev: DataFrame) -> DataFrame:
    """Traffic, cart rate, conversion, revenue and time to decide of each category.

    Sessions with a view, a cart or a purchase in the category are counted
    independently; sessions without an id are one. The cart rate is NULL where carts
    are never logged, instead of a misleading 0. ``median_minutes`` runs from a
    session's first view to its first purchase in the category. Redelivered rows
    count once. Categories without a code share a row.
    """
    times = {"viewed": VIEW, "carted": CART, "purchased": PURCHASE}
    first = [F.min(F.when(is_step(step), F.unix_micros("event_time"))).alias(name) for name, step in times.items()]
    sessions = ev.where(is_step(VIEW) | is_step(CART) | is_step(PURCHASE)).groupBy(CODE, SESSION).agg(*first)
    counts = sessions.groupBy(CODE).agg(
        F.count("viewed").alias("view_sessions"),
        F.count("carted").alias("cart_sessions"),
        F.count("purchased").alias("purchase_sessions"),
        F.median(F.col("purchased") - F.col("viewed")).alias("median_us"),
    )
    # Only purchases need their repeats removed: they alone are summed up.
    sales = ev.where(is_step(PURCHASE)).distinct().groupBy(F.col(CODE).alias("sold")).agg(F.sum("price").alias("revenue"))
    nothing = F.lit(0).cast("decimal(28,2)")
    rows = counts.join(sales, F.col(CODE).eqNullSafe(F.col("sold")), "left").withColumn("revenue", F.coalesce("revenue", nothing))

    whole = Window.partitionBy()  # a row per category
    cents = (F.col("revenue") * 100).cast("long")
    minutes = F.col("median_us").cast("decimal(38,6)") / F.lit(60_000_000).cast("decimal(20,0)")
    return rows.select(
        CODE,
        "view_sessions",
        pct("view_sessions", F.sum("view_sessions").over(whole), 2).alias("traffic_pct"),
        "cart_sessions",
        F.when(F.col("cart_sessions") > 0, pct("cart_sessions", "view_sessions", 2)).alias("view_to_cart_pct"),
        "purchase_sessions",
        pct("purchase_sessions", "view_sessions", 2).alias("view_to_purchase_pct"),
        "revenue",
        pct(cents, F.sum(cents).over(whole), 2).alias("revenue_pct"),
        F.round(minutes, 1).cast("double").alias("median_minutes"),
    ).orderBy(F.desc("view_sessions"), CODE)
