"""User-level sampling that keeps whole histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import count_step, pct
from shoplens.schema import CART, PURCHASE, VIEW

USER_SAMPLE_SQL = """
SELECT * FROM shop_events WHERE user_id % 100 < 5
"""


def user_sample(ev: DataFrame, keep: int = 5, modulus: int = 100) -> DataFrame:
    """Every event of the users with ``user_id % modulus < keep``.

    The sample is taken on the user, not on rows, so each kept user's
    history is whole and per-user analyses stay valid on the sample. The
    remainder takes the sign of the id (negative ids are kept); NULL users
    are dropped; repeated rows stay repeated. A pure filter: no shuffle.
    """
    return ev.where(F.col("user_id") % modulus < keep)


def user_sample_spread(ev: DataFrame) -> DataFrame:
    """Headline rates of the whole log (``all``) and of each of its twenty disjoint
    5% user samples, ``00`` being the one that ``user_sample`` takes.

    The spread between the samples tells how far a single one can be off. Rows
    without a user are in no sample. Sessions count once in each sample that has a
    user of theirs; a NULL session is one session, but isn't counted as one in
    ``sessions``. The log is read once and first reduced to users' sessions. Users and
    sessions are grouped before they are counted, so that no task holds a row for
    each of several distinct counts.
    """
    steps = (VIEW, CART, PURCHASE)
    visits = ev.groupBy("user_id", "user_session").agg(*[count_step(step).alias(step) for step in steps])
    number = F.when(F.col("user_id").isNotNull(), F.greatest(F.lit(0), F.floor(F.col("user_id") % 100 / 5)))
    samples = F.array_compact(F.array(F.lit("all"), F.lpad(number.cast("string"), 2, "0")))
    user = F.struct(F.col("user_id").alias("user"), F.lit(None).cast("string").alias("session"), F.lit(False).alias("visit"))
    session = F.struct(F.lit(None).cast("long").alias("user"), F.col("user_session").alias("session"), F.lit(True).alias("visit"))
    members = visits.select("*", F.explode(samples).alias("sample")).select("sample", *steps, F.explode(F.array(user, session)).alias("member"))
    members = members.groupBy("sample", "member.user", "member.session", "member.visit").agg(*[F.sum(step).alias(step) for step in steps])
    found = members.groupBy("sample").agg(
        F.count("user").alias("users"),
        F.count("session").alias("sessions"),
        *[F.count_if(F.col("visit") & (F.col(step) > 0)).alias(f"{step}_sessions") for step in steps],
        *[F.sum(F.when(F.col("visit"), F.col(step))).alias(step) for step in steps],
    )
    return found.select(
        "sample",
        "users",
        "sessions",
        pct("cart_sessions", "view_sessions", 2).alias("view_to_cart_pct"),
        pct("purchase_sessions", "cart_sessions", 2).alias("cart_to_purchase_pct"),
        pct(CART, VIEW, 2).alias("carts_per_view_pct"),
        pct(PURCHASE, VIEW, 2).alias("purchases_per_view_pct"),
    ).orderBy("sample")
