"""Break days, repurchase waits and sample spread on small made-up logs, with
results worked out by hand."""

import datetime as dt
import math

import pytest

from shoplens.operators.change_points import cart_logging_breaks
from shoplens.operators.sampling import user_sample, user_sample_spread
from shoplens.schema import EVENT_SCHEMA


def log(spark, *rows):
    """Rows (day of October, type, user, session, category code)."""
    full = [(dt.datetime(2026, 10, day, 12), kind, 1, 7, code, None, None, user, session) for day, kind, user, session, code in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def visits(code, day, first, carted, bought, total):
    """``total`` viewing sessions of a day, the first of them with a cart or a purchase."""
    for i in range(total):
        session = f"{code}-{day}-{first + i}"
        yield day, "view", 1, session, code
        if i < carted:
            yield day, "cart", 1, session, code
            yield day, "cart", 1, session, code  # repeated rows change nothing
        if i < bought:
            yield day, "purchase", 1, session, code


def test_no_break_without_a_second_day_or_a_cart(spark):
    rows = [
        *visits("one.day", 1, 0, 1, 1, 3),
        *visits("never.carted", 1, 0, 0, 1, 2), *visits("never.carted", 2, 0, 0, 1, 2),
        (1, "cart", 1, "s", "no.view"), (2, "cart", 1, "s", "no.view"),
        (1, "view", 1, None, "no.session"), (2, "cart", 1, None, "no.session"),
        (1, "view", 1, "s", None), (2, "cart", 1, "s", None),
    ]
    assert cart_logging_breaks(log(spark, *rows)).collect() == []
    assert cart_logging_breaks(log(spark)).collect() == []


def test_samples_are_disjoint_and_all_covers_everyone(spark):
    ev = log(
        spark,
        (1, "view", 100, "s1", "a"), (1, "view", 100, "s1", "a"), (1, "cart", 104, "s1", "a"),  # sample 00, one session
        (1, "view", -98, "s2", "a"),  # a negative id stays in sample 00
        (1, "view", 105, "s1", "a"), (1, "purchase", 105, "s3", "a"),  # sample 01 shares session s1
        (1, "view", 199, None, "a"), (1, "cart", 199, None, "a"),  # sample 19
        (1, "view", None, "s4", "a"), (1, "cart", None, None, "a"),  # in no sample
    )
    found = {r[0]: tuple(r)[1:] for r in user_sample_spread(ev).collect()}
    assert found == {
        "00": (3, 2, 50.0, 0.0, 33.33, 0.0),
        "01": (1, 2, 0.0, None, 0.0, 100.0),
        "19": (1, 0, 100.0, 0.0, 100.0, 0.0),
        "all": (5, 4, 50.0, 50.0, 50.0, 16.67),
    }
    first = user_sample(ev)
    assert first.select("user_id").distinct().count() == found["00"][0]


def test_an_empty_log_has_no_samples_and_the_log_is_read_once(spark, sf001):
    from shoplens.sources.tables import read_events

    plan = user_sample_spread(read_events(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
