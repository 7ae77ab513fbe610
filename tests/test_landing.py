"""Funnels and retention split by the session's landing, on small logs.

All logs and landing records here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from shoplens.operators import landing
from shoplens.schema import EVENT_SCHEMA

MON = dt.datetime(2026, 10, 5, 9, 0, 0)
CTX_SCHEMA = (
    "user_session string, user_id long, first_seen timestamp, traffic_source string, "
    "landing_template string, device string"
)


def _log(spark, rows):
    full = [
        (r.get("t", MON), r["type"], 1, 7, r.get("code", "a.b"), None, Decimal("1.00"),
         r.get("user", 1), r.get("session"))
        for r in rows
    ]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _ctx(spark, rows):
    return spark.createDataFrame(rows, CTX_SCHEMA)


def test_funnel_by_device_takes_first_landing_and_keeps_unmatched(spark):
    ev = _log(spark, [
        {"type": "view", "session": "a"}, {"type": "cart", "session": "a"},
        {"type": "purchase", "session": "a"},
        {"type": "view", "session": "b"},
        {"type": "view", "session": None},
        {"type": "view", "session": "c"}, {"type": "cart", "session": "c"},
    ])
    later = MON + dt.timedelta(seconds=5)
    ctx = _ctx(spark, [
        # the padded, upper-case record is the earliest, so it wins over the re-fired one
        ("a", 1, MON, " Email\t", "home", "Mobile "),
        ("a", 1, later, "paid_search", "search", "desktop"),
        ("c", 1, MON, None, "pdp_v1", "tablet"),
        ("c", 1, MON, None, "pdp_v1", "tablet"),
        ("z", 9, MON, "organic", "home", "mobile"),
    ])
    got = {tuple(r) for r in landing.funnel_by_device(ev, ctx).collect()}
    assert got == {
        ("mobile", "email", 1, 1, 1, 100.0, 100.0),
        ("tablet", None, 1, 1, 0, 100.0, 0.0),
        (None, None, 2, 0, 0, 0.0, None),
    }


def test_zero_cart_pairs_per_template(spark):
    ev = _log(spark, [
        {"type": "view", "session": "a", "code": "x.y"}, {"type": "cart", "session": "a", "code": "x.y"},
        {"type": "view", "session": "a", "code": "p.q"}, {"type": "purchase", "session": "a", "code": "p.q"},
        {"type": "purchase", "session": "b", "code": None},
    ])
    ctx = _ctx(spark, [("a", 1, MON, "email", "home", "mobile")])
    got = [tuple(r) for r in landing.zero_cart_sessions_by_template(ev, ctx).collect()]
    assert got == [("home", 2, 1, 50.0, 1), (None, 0, 0, None, 1)]


def test_retention_by_first_session_source(spark):
    w2 = MON + dt.timedelta(days=14)
    ev = _log(spark, [
        # user 1: a sessionless first event, then session s1, later s9 from another source
        {"type": "view", "user": 1, "session": None, "t": MON},
        {"type": "view", "user": 1, "session": "s1", "t": MON + dt.timedelta(hours=1)},
        {"type": "view", "user": 1, "session": "s9", "t": w2},
        # user 2: its session has no landing record
        {"type": "view", "user": 2, "session": "s2"},
        # user 3: two sessions start at once; the least id is the first
        {"type": "view", "user": 3, "session": "s3b"},
        {"type": "view", "user": 3, "session": "s3a"},
        # unknown user: not counted
        {"type": "view", "user": None, "session": "s4"},
    ])
    ctx = _ctx(spark, [
        ("s1", 1, MON, "email", "home", "mobile"),
        ("s9", 1, w2, "organic", "home", "mobile"),
        ("s3a", 3, MON, "social", "home", "mobile"),
        ("s3b", 3, MON, "direct", "home", "mobile"),
        ("s4", None, MON, "email", "home", "mobile"),
    ])
    got = [tuple(r) for r in landing.weekly_retention_by_source(ev, ctx).collect()]
    week = MON.date()
    assert got == [
        ("email", week, 0, 1, 1, 100.0),
        ("email", week, 2, 1, 1, 100.0),
        ("social", week, 0, 1, 1, 100.0),
        (None, week, 0, 1, 1, 100.0),
    ]
