"""Properties that hold for any log (Hypothesis-generated, made up)."""

import datetime as dt
import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.quantiles import exact_percentiles
from shoplens.operators import  sampling
from shoplens.schema import EVENT_SCHEMA

BASE = dt.datetime(2026, 10, 1)
TYPES = ["view", "cart", "purchase", "remove_from_cart", "VIEW", None]
CODES = ["a.b", "a.c", "d.e", None]

event = st.tuples(
    st.integers(0, 40 * 24 * 60),  # minutes after the start
    st.sampled_from(TYPES),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(CODES),
    st.sampled_from([-205, -3, 1, 4, 100, 105, None]),
    st.sampled_from(["s1", "s2", "s3", "s4", None]),
)
logs = st.lists(event, min_size=0, max_size=40)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, log, partitions=1):
    data = [
        (BASE + dt.timedelta(minutes=m), t, p, 7, c, None, Decimal("1.00"), u, s)
        for m, t, p, c, u, s in log
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA).repartition(partitions)


@SETTINGS
@given(log=logs)
def test_sample_keeps_whole_users(spark, log):
    # The remainder keeps the sign of the id, as in Spark and SQL.
    def keep(u):
        return u is not None and math.fmod(u, 100) < 5

    kept = sampling.user_sample(_df(spark, log)).collect()
    assert sorted(r.user_id for r in kept) == sorted(e[4] for e in log if keep(e[4]))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50), st.floats(-1e6, 1e6, allow_nan=False)), max_size=60),
       probs=st.lists(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]), min_size=1, max_size=4))
def test_exact_percentiles_match_spark_percentile(spark, values, probs):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double").repartition(3)
    got = exact_percentiles(df, "x", probs, buckets=4).first()
    want = df.agg(F.percentile("x", probs)).first()[0]
    n = sum(v is not None for v in values)
    assert got.n == n
    if n == 0:
        assert all(got[f"p{i}"] is None for i in range(len(probs)))
    else:
        for i, w in enumerate(want):
            assert abs(got[f"p{i}"] - w) <= 1e-9 * max(1.0, abs(w))
