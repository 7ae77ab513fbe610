"""One profile row per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import count_step, is_step, utc_day, week_start
from shoplens.functions.sql import utc_day_sql, week_sql
from shoplens.schema import PURCHASE

USER = "user_id"


def user_activity_profile(ev: DataFrame) -> DataFrame:
    """First and last activity, volume, sessions, active and purchase days,
    longest streak and cohort week of every known user.

    Two per-user aggregates joined on the user: one over events, one over
    the user's distinct days (which also yields the streaks). Both sides
    are one row per user, so the join moves no raw events.
    """
    known = ev.where(F.col(USER).isNotNull())
    totals = known.groupBy(USER).agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("events"),
        F.count_distinct("user_session").alias("sessions"),
        count_step(PURCHASE).alias("purchases"),
    )
    days = known.groupBy(USER, utc_day("event_time").alias("day")).agg(
        F.max(F.when(is_step(PURCHASE), 1).otherwise(0)).alias("bought")
    )
    rn = F.row_number().over(Window.partitionBy(USER).orderBy("day"))
    runs = (
        days.select(USER, "bought", F.date_sub(F.col("day"), rn).alias("_island"))
        .groupBy(USER, "_island")
        .agg(F.count("*").alias("run_days"), F.sum("bought").alias("bought_days"))
    )
    per_day = runs.groupBy(USER).agg(
        F.sum("run_days").cast("int").alias("active_days"),
        F.sum("bought_days").cast("int").alias("purchase_days"),
        F.max("run_days").cast("int").alias("longest_streak_days"),
    )
    return totals.join(per_day, USER).select(
        USER,
        "first_seen",
        "last_seen",
        "events",
        "sessions",
        "active_days",
        "purchases",
        "purchase_days",
        "longest_streak_days",
        week_start("first_seen").alias("cohort_week"),
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH d AS (
  SELECT user_id, {utc_day_sql()} AS day, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1, 2
), i AS (
  SELECT user_id, day, bought,
         day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island
  FROM d
), s AS (
  SELECT user_id, max(n) AS longest FROM (SELECT user_id, count(*) AS n FROM i GROUP BY user_id, island)
  GROUP BY user_id
), dd AS (
  SELECT user_id, CAST(count(*) AS INTEGER) AS active_days, CAST(sum(bought) AS INTEGER) AS purchase_days
  FROM d GROUP BY user_id
), t AS (
  SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
         count(DISTINCT user_session) AS sessions,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT t.user_id, first_seen, last_seen, events, sessions, active_days, purchases, purchase_days,
       CAST(longest AS INTEGER) AS longest_streak_days, {week_sql('first_seen')} AS cohort_week
FROM t JOIN dd USING (user_id) JOIN s USING (user_id)
"""
