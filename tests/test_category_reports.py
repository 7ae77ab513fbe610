"""Category scorecard, cart test by category and settled retention on small made-up
logs, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.operators.experiments import cart_rate_by_category
from shoplens.operators.scorecard import category_scorecard
from shoplens.schema import EVENT_SCHEMA


def at(day, minute=0):
    return dt.datetime(2026, 10, day, 12, minute)


def log(spark, *rows):
    """Rows (time, type, code, price, user, session)."""
    full = [(time, kind, 1, 7, code, None, price and Decimal(price), user, session) for time, kind, code, price, user, session in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_scorecard(spark):
    bought = (at(1, 5), "purchase", "a", "30.00", 1, "s1")
    ev = log(
        spark,
        (at(1), "view", "a", None, 1, "s1"),
        (at(1, 1), "cart", "a", None, 1, "s1"),
        bought,
        bought,  # redelivered
        (at(2), "view", "a", None, 2, None),
        (at(2, 1), "view", "a", None, 3, None),
        (at(2, 2), "purchase", "a", None, 3, "s2"),  # no view, no price
        (at(3, 4), "view", None, None, 4, "s3"),
        (at(3, 2), "purchase", None, "10.00", 4, "s3"),  # logged before its view
        (at(3), "VIEW", "b", None, 4, "s3"),
    )
    assert [tuple(r) for r in category_scorecard(ev).collect()] == [
        ("a", 2, 66.67, 1, 50.0, 2, 100.0, Decimal("30.00"), 75.0, 5.0),
        (None, 1, 33.33, 0, None, 1, 100.0, Decimal("10.00"), 25.0, -2.0),
    ]
    assert category_scorecard(ev.limit(0)).count() == 0


def test_cart_rates_of_an_experiment(spark):
    arms = [(user, "badge", "control" if user <= 4 else " Variant", at(2)) for user in range(1, 9)]
    arms += [(9, "badge", "control", at(2)), (9, "badge", "variant", at(3)), (1, "badge", None, None), (5, "other", "control", at(1))]
    assign = spark.createDataFrame(arms, "user_id long, experiment string, arm string, assigned_at timestamp")
    views = [(at(3), "view", code, None, user, "s") for user in range(1, 10) for code in ("a", "b", "c")]
    carts = [(at(4), "cart", "a", None, user, "s") for user in (5, 6, 7, 8, 9)]
    early = [(at(1), "cart", "a", None, 1, "s"), (at(1), "view", "d", None, 1, "s")]
    outside = [(at(4), "cart", "b", None, None, "s")]  # shows that b logs carts
    ev = log(spark, *views, *carts, *carts, *early, *outside)
    a, b = cart_rate_by_category(assign, ev, "badge").collect()
    assert tuple(a)[:6] == ("a", 4, 0, 4, 4, 100.0)
    # z = 1 / sqrt(0.5 * 0.5 * 0.5) = 2.828
    assert a.p_value == pytest.approx(0.004678, abs=1e-6) and a.adjusted_p == a.p_value
    assert tuple(b) == ("b", 4, 0, 4, 0, 0.0, None, None)


def test_many_categories_are_corrected_for(spark):
    assign = spark.createDataFrame([(u, "badge", "variant" if u % 2 else "control", None) for u in range(20)], "user_id long, experiment string, arm string, assigned_at timestamp")
    carters = {"a": range(1, 20, 2), "b": range(1, 10, 2), "c": (1, 2)}
    ev = log(
        spark,
        *[(at(3), "view", code, None, user, "s") for user in range(20) for code in carters],
        *[(at(3), "cart", code, None, user, "s") for code, users in carters.items() for user in users],
    )
    a, b, c = cart_rate_by_category(assign, ev, "badge").collect()
    assert a.adjusted_p == pytest.approx(3 * a.p_value)
    assert b.adjusted_p == pytest.approx(2 * b.p_value)
    assert c.p_value == c.adjusted_p == 1
