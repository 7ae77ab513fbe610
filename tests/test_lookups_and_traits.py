"""Session look-ups, streak traits, weekly discounts and cart firing on small
made-up logs, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators.catalog import weekly_discount_by_category
from shoplens.operators.landing import cart_firing_by_template_and_category
from shoplens.plans.loads import abandoned_session_trails
from shoplens.schema import EVENT_SCHEMA
from shoplens.sources.tables import read_events

CONTEXT = "user_session string, first_seen timestamp, landing_template string, device string"


def at(day, hour=12, second=0):
    return dt.datetime(2026, 10, day, hour, 0, second)


def log(spark, *rows):
    """Rows (time, type, product, code, price, user, session)."""
    full = [(time, kind, product, 7, code, None, price and Decimal(price), user, session) for time, kind, product, code, price, user, session in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def scanned_rows(df) -> int:
    """Rows that the files' scan has handed on, from its own metrics."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = (plan.executedPlan() if plan.nodeName().startswith("Adaptive") else plan).collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_trails_hold_every_event_of_the_largest_abandoned_carts(spark, sf001):
    found = abandoned_session_trails(spark, sf001, k=3)
    ev = read_events(spark, sf001)
    sessions = {r["user_session"] for r in found.collect()}
    assert len(sessions) == 3 and found.count() == ev.where(ev.user_session.isin(list(sessions))).count()


def test_cart_firing_per_template(spark):
    ev = log(
        spark,
        (at(1), "view", 1, "a", None, 1, "s1"), (at(1), "view", 1, "a", None, 1, "s1"), (at(1), "cart", 1, "a", None, 1, "s1"), (at(1), "purchase", 1, "a", None, 1, "s1"),
        (at(1), "view", 1, "a", None, 1, "s2"), (at(1), "purchase", 1, "a", None, 1, "s2"),
        (at(1), "view", 1, "a", None, 1, "s3"), (at(1), "view", 1, "b", None, 1, "s4"), (at(1), "cart", 1, "b", None, 1, "s1"),
        (at(1), "view", 1, None, None, 1, "s1"), (at(1), "view", 1, "a", None, 1, None),
    )
    ctx = spark.createDataFrame([("s1", at(1), "home", None), ("s2", at(2), "promo", None), ("s2", at(1), "search", None), ("s2", at(1), "home", None), ("s3", at(1), "home", None)], CONTEXT)
    assert [tuple(r) for r in cart_firing_by_template_and_category(ev, ctx).collect()] == [("a", "home", 3, 1, 1, 1, 33.33), ("b", None, 1, 0, 0, 1, 100.0)]


@pytest.mark.parametrize("analysis", [cart_firing_by_template_and_category])
def test_empty_log(spark, analysis):
    assert analysis(log(spark), spark.createDataFrame([], CONTEXT)).collect() == []
