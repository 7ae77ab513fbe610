"""Funnels and retention split by where a session landed.

The tracker keeps, per session, the traffic source, landing page template
and device (see ``funnel.session_landing``). Joining that landing to the
event log shows whether a tracking defect or a change in behaviour belongs
to one client, one page or one channel.

Both sides are first reduced to one row per session, or per session and
category, with partial aggregates, so the joins move per-session rows rather
than raw events, and a hot session or user (a crawler, the NULL session) is
collapsed map-side before any shuffle. Sessions without a landing record
keep NULL source, template and device; the NULL session never matches one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import pct, week_start
from shoplens.functions.sql import pct_sql, week_sql
from shoplens.operators.funnel import SESSION, funnel_from_flags, session_flags, session_landing

USER = "user_id"


def funnel_by_device(ev: DataFrame, ctx: DataFrame) -> DataFrame:
    """The session funnel per device and traffic source of each session.

    Same counts and rates as the session funnel, one row per (device,
    traffic_source) pair that has a session, NULLs kept as their own group.
    """
    seg = session_flags(ev).join(session_landing(ctx), SESSION, "left")
    out = funnel_from_flags(seg, by=["device", "traffic_source"])
    return out.orderBy(F.asc_nulls_last("device"), F.asc_nulls_last("traffic_source"))


def zero_cart_sessions_by_template(ev: DataFrame, ctx: DataFrame) -> DataFrame:
    """Viewed session-category pairs that never log a cart, per landing template.

    A pair is a session and a category code (NULL code included). For each
    landing template: pairs with a view, those among them without a cart
    event and their share, and pairs that purchase without any cart event,
    which cannot happen when the cart event fires. Ordered by that share,
    highest first, then template with NULL last.
    """
    pairs = session_flags(ev, by=["category_code"])
    seg = pairs.join(session_landing(ctx).select(SESSION, "landing_template"), SESSION, "left")
    viewed = F.col("viewed") == 1
    no_cart = F.col("carted") == 0
    counts = seg.groupBy("landing_template").agg(
        F.count_if(viewed).alias("viewed_pairs"),
        F.count_if(viewed & no_cart).alias("view_only_pairs"),
        F.count_if((F.col("purchased") == 1) & no_cart).alias("purchase_without_cart_pairs"),
    )
    return counts.select(
        "landing_template",
        "viewed_pairs",
        "view_only_pairs",
        pct("view_only_pairs", "viewed_pairs", 2).alias("view_only_pct"),
        "purchase_without_cart_pairs",
    ).orderBy(F.desc_nulls_last("view_only_pct"), F.asc_nulls_last("landing_template"))


def cart_firing_by_template_and_category(ev: DataFrame, ctx: DataFrame) -> DataFrame:
    """Viewed session-category pairs per category and landing template, by whether
    they log a cart, a purchase without one, or neither.

    If a category's ``view_only_pct`` is high on every template, its cart event is
    missing whatever page the session began on. A session lands on the template of
    its first record; sessions without one have a NULL template.
    """
    known = ev.where(F.col(SESSION).isNotNull() & F.col("category_code").isNotNull())
    pairs = session_flags(known, by=["category_code"]).where("viewed = 1")
    first = F.min(F.struct("first_seen", "landing_template"))["landing_template"]
    landings = ctx.groupBy(SESSION).agg(first.alias("landing_template"))
    carted, bought = F.col("carted") == 1, F.col("purchased") == 1
    counts = pairs.join(landings, SESSION, "left").groupBy("category_code", "landing_template").agg(
        F.count("*").alias("viewed_pairs"),
        F.count_if(carted).alias("carted_pairs"),
        F.count_if(~carted & bought).alias("uncarted_purchase_pairs"),
        F.count_if(~carted & ~bought).alias("view_only_pairs"),
    )
    return counts.select("*", pct("view_only_pairs", "viewed_pairs", 2).alias("view_only_pct")).orderBy("category_code", F.asc_nulls_last("landing_template"))


def first_sessions(ev: DataFrame) -> DataFrame:
    """Each known user's first session: that of their earliest event with a
    session, ties broken by the least session id. One row per user."""
    first = F.min(F.struct(F.col("event_time"), F.col(SESSION))).alias("f")
    return (
        ev.where(F.col(USER).isNotNull() & F.col(SESSION).isNotNull())
        .groupBy(USER)
        .agg(first)
        .select(USER, F.col(f"f.{SESSION}").alias(SESSION))
    )


def weekly_retention_by_source(ev: DataFrame, ctx: DataFrame) -> DataFrame:
    """Weekly cohort retention split by the traffic source of each user's
    first session.

    Known users only. The cohort is the Monday of the week of a user's first
    event of any type; ``week_n`` counts whole weeks after it. A user whose
    first session has no landing record, or who has no session at all, falls
    in the NULL source. ``retention_pct`` is active users over the size of
    the (source, cohort) group, one decimal.
    """
    known = ev.where(F.col(USER).isNotNull())
    weeks = known.select(USER, week_start("event_time").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy(USER))
    tagged = weeks.select(
        USER,
        cohort.alias("cohort_week"),
        (F.datediff(F.col("week"), cohort) / 7).cast("int").alias("week_n"),
    )
    source = first_sessions(known).join(
        session_landing(ctx).select(SESSION, "traffic_source"), SESSION, "left"
    ).select(USER, "traffic_source")
    cells = (
        tagged.join(source, USER, "left")
        .groupBy("traffic_source", "cohort_week", "week_n")
        .agg(F.count("*").alias("active_users"))
    )
    size = F.sum(F.when(F.col("week_n") == 0, F.col("active_users"))).over(
        Window.partitionBy("traffic_source", "cohort_week")
    )
    return cells.select(
        "traffic_source",
        "cohort_week",
        "week_n",
        "active_users",
        size.cast("bigint").alias("cohort_size"),
        pct("active_users", size, 1).alias("retention_pct"),
    ).orderBy(F.asc_nulls_last("traffic_source"), "cohort_week", "week_n")


# --- reference SQL -------------------------------------------------------------

# One landing row per session, re-fired records resolved as in session_landing.
_LANDING_SQL = """
landing AS (
  SELECT user_session, traffic_source, landing_template, device FROM (
    SELECT user_session, landing_template,
           lower(regexp_replace(traffic_source, '^\\s+|\\s+$', '', 'g')) AS traffic_source,
           lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) AS device,
           row_number() OVER (
             PARTITION BY user_session
             ORDER BY first_seen,
                      lower(regexp_replace(traffic_source, '^\\s+|\\s+$', '', 'g')) NULLS LAST,
                      landing_template NULLS LAST,
                      lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) NULLS LAST) AS rn
    FROM session_context
  ) WHERE rn = 1
)"""

FUNNEL_BY_DEVICE_SQL = f"""
WITH {_LANDING_SQL}, s AS (
  SELECT user_session,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS carted,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
  FROM shop_events GROUP BY user_session
), c AS (
  SELECT l.device, l.traffic_source,
         count(*) FILTER (WHERE viewed = 1) AS view_sessions,
         count(*) FILTER (WHERE carted = 1) AS cart_sessions,
         count(*) FILTER (WHERE purchased = 1) AS purchase_sessions
  FROM s LEFT JOIN landing l ON l.user_session = s.user_session
  GROUP BY l.device, l.traffic_source
)
SELECT device, traffic_source, view_sessions, cart_sessions, purchase_sessions,
       {pct_sql('cart_sessions', 'view_sessions', 2)} AS view_to_cart_pct,
       {pct_sql('purchase_sessions', 'cart_sessions', 2)} AS cart_to_purchase_pct
FROM c
ORDER BY device NULLS LAST, traffic_source NULLS LAST
"""

ZERO_CART_SESSIONS_BY_TEMPLATE_SQL = f"""
WITH {_LANDING_SQL}, p AS (
  SELECT category_code, user_session,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS viewed,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS carted,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
  FROM shop_events GROUP BY category_code, user_session
), c AS (
  SELECT l.landing_template,
         count(*) FILTER (WHERE viewed = 1) AS viewed_pairs,
         count(*) FILTER (WHERE viewed = 1 AND carted = 0) AS view_only_pairs,
         count(*) FILTER (WHERE purchased = 1 AND carted = 0) AS purchase_without_cart_pairs
  FROM p LEFT JOIN landing l ON l.user_session = p.user_session
  GROUP BY l.landing_template
)
SELECT landing_template, viewed_pairs, view_only_pairs,
       {pct_sql('view_only_pairs', 'viewed_pairs', 2)} AS view_only_pct,
       purchase_without_cart_pairs
FROM c
ORDER BY view_only_pct DESC NULLS LAST, landing_template NULLS LAST
"""

WEEKLY_RETENTION_BY_SOURCE_SQL = f"""
WITH {_LANDING_SQL}, aw AS (
  SELECT DISTINCT user_id, {week_sql()} AS week FROM shop_events WHERE user_id IS NOT NULL
), c AS (
  SELECT user_id, min(week) AS cohort_week FROM aw GROUP BY user_id
), f AS (
  SELECT user_id, arg_min(user_session, (event_time, user_session)) AS user_session
  FROM shop_events WHERE user_id IS NOT NULL AND user_session IS NOT NULL
  GROUP BY user_id
), src AS (
  SELECT c.user_id, c.cohort_week, l.traffic_source
  FROM c LEFT JOIN f ON f.user_id = c.user_id
         LEFT JOIN landing l ON l.user_session = f.user_session
), cells AS (
  SELECT src.traffic_source, src.cohort_week,
         CAST((aw.week - src.cohort_week) / 7 AS INTEGER) AS week_n,
         count(*) AS active_users
  FROM aw JOIN src ON src.user_id = aw.user_id
  GROUP BY 1, 2, 3
), sizes AS (
  SELECT traffic_source, cohort_week, count(*) AS cohort_size
  FROM src GROUP BY 1, 2
)
SELECT cells.traffic_source, cells.cohort_week, week_n, active_users, cohort_size,
       {pct_sql('active_users', 'cohort_size', 1)} AS retention_pct
FROM cells JOIN sizes
  ON sizes.traffic_source IS NOT DISTINCT FROM cells.traffic_source
 AND sizes.cohort_week = cells.cohort_week
ORDER BY 1 NULLS LAST, 2, 3
"""
