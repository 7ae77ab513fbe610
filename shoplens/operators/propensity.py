"""Session purchase propensity: a model that scores how likely a session is
to end in a purchase, trained on earlier sessions.

Features are built only from a session's rows before its first purchase
(all rows when it never purchases), so the model learns from what is
known while the shopper is still browsing. Training uses sessions that
start before a cut-off; sessions from the cut-off on are scored. Feature
building is one join of events to per-session first-purchase times (the
small side is one row per session; adaptive execution splits skewed
sessions) and one aggregate; the model is Spark MLlib gradient-boosted
trees, trained and applied on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import count_step, is_step, utc_timestamp
from shoplens.runtime import checkpoint_root
from shoplens.schema import CART, PURCHASE, REMOVE_FROM_CART, VIEW

SESSION = "user_session"

FEATURES = [
    "events",
    "views",
    "carts",
    "removals",
    "other_events",
    "products",
    "categories",
    "uncategorised_share",
    "duration_s",
    "mean_price",
    "max_price",
    "cart_price",
    "start_hour",
    "start_dow",
    "user_prior_sessions",
    "user_prior_purchases",
]


def session_labels(ev: DataFrame) -> DataFrame:
    """Per non-NULL session: user, start, first purchase time and label."""
    return (
        ev.where(F.col(SESSION).isNotNull())
        .groupBy(SESSION)
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("event_time").alias("started_at"),
            F.min(F.when(is_step(PURCHASE), F.col("event_time"))).alias("first_purchase"),
        )
        .withColumn("label", F.col("first_purchase").isNotNull().cast("int"))
    )


#: What is known when a session starts.
START_FEATURES = ["user_prior_sessions", "user_prior_purchases", "start_hour", "start_dow"]


def session_features(ev: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One feature row per non-NULL session, from rows before its first
    purchase, plus the user's earlier sessions and purchases."""
    labels = labels if labels is not None else session_labels(ev)
    cut = labels.select(SESSION, "first_purchase")
    rows = (
        ev.where(F.col(SESSION).isNotNull())
        .join(cut, SESSION)
        .where(F.col("first_purchase").isNull() | (F.col("event_time") < F.col("first_purchase")))
    )
    et = F.col("event_type")
    price = F.col("price").cast("double")
    agg = rows.groupBy(SESSION).agg(
        F.count("*").alias("events"),
        count_step(VIEW).alias("views"),
        count_step(CART).alias("carts"),
        count_step(REMOVE_FROM_CART).alias("removals"),
        F.count_if(~et.isin(VIEW, CART, REMOVE_FROM_CART, PURCHASE) | et.isNull()).alias("other_events"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category_code").alias("categories"),
        F.avg(F.col("category_code").isNull().cast("double")).alias("uncategorised_share"),
        (F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))).alias("duration_us"),
        F.avg(price).alias("mean_price"),
        F.max(price).alias("max_price"),
        F.sum(F.when(is_step(CART), price)).alias("cart_price"),
    )
    # The user's history before this session starts: sessions begun and
    # purchasing sessions whose first purchase has happened by then. Starts and
    # purchases form one timeline per known user.
    known = labels.where(F.col("user_id").isNotNull())
    begun = known.select("user_id", SESSION, F.unix_micros("started_at").alias("at"), F.lit(0).alias("bought"))
    bought = known.where("label = 1").select(
        "user_id", F.lit(None).cast("string").alias(SESSION), F.unix_micros("first_purchase").alias("at"), F.lit(1).alias("bought")
    )
    w = Window.partitionBy("user_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    past = (
        begun.unionByName(bought)
        .select(SESSION, F.sum(1 - F.col("bought")).over(w).alias("user_prior_sessions"), F.sum("bought").over(w).alias("user_prior_purchases"))
        .where(F.col(SESSION).isNotNull())
    )
    history = labels.select(SESSION, "started_at", "label").join(past, SESSION, "left")
    us = F.unix_micros("started_at")
    feats = history.join(agg, SESSION, "left").select(
        SESSION,
        "started_at",
        "label",
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
            for c in FEATURES
            if c not in ("duration_s", "start_hour", "start_dow")
        ],
        F.coalesce(F.col("duration_us") / 1e6, F.lit(0.0)).alias("duration_s"),
        F.pmod(F.floor(us / 3_600_000_000), F.lit(24)).cast("double").alias("start_hour"),
        F.pmod(F.floor(us / 86_400_000_000) + 3, F.lit(7)).cast("double").alias("start_dow"),
    )
    return feats


def session_purchase_propensity(
    ev: DataFrame,
    cutoff: str = "2026-10-25 00:00:00 UTC",
    max_iter: int = 15,
    max_depth: int = 4,
    seed: int = 7,
) -> DataFrame:
    """Score each session starting at or after ``cutoff`` with its chance of
    ending in a purchase, from a model trained on sessions starting before.

    Output: ``user_session, label, score`` (probability in [0, 1]).
    """
    start = utc_timestamp(cutoff)
    # Training reads the features once per boosting round: materialise them
    # in the checkpoint directory so rounds do not recompute the event join.
    checkpoint_root(ev.sparkSession)
    feats = session_features(ev).checkpoint()
    # A session that opens with a purchase has no earlier rows, which alone would
    # give its label away. Such sessions teach nothing, and are scored from what
    # is known when a session starts.
    late, seen = F.col("started_at") >= start, F.col("events") > 0
    train = feats.where(~late & seen)
    scored = []
    for columns, rows in ((FEATURES, feats.where(late & seen)), (START_FEATURES, feats.where(late & ~seen))):
        classifier = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, seed=seed)
        model = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), classifier]).fit(train)
        scored.append(model.transform(rows).select(SESSION, "label", "probability"))
    return scored[0].unionByName(scored[1]).select(
        SESSION,
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].cast("double").alias("score"),
    )
