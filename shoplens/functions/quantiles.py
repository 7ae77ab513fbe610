"""Exact percentiles without gathering all values in one task.

Spark's exact ``percentile``/``median`` merges a counter per distinct value
in a single final task, which does not fit for high-cardinality columns
(ids, microsecond delays) on a large log. This computes the same linearly
interpolated percentiles (position ``q * (n - 1)``, zero-based) in a few
distributed steps:

1. count rows per distinct value (a partial aggregate);
2. cut the value range into ``buckets`` ranges of about equal row count,
   from an approximate quantile summary. Its ``buckets - 1`` boundaries
   (a bounded handful of numbers, like a range partitioner's sample) are
   fetched once, so every later step sees the same boundaries;
3. count rows per bucket and take prefix sums over the few bucket rows;
4. keep only the buckets holding the ranks next to each target position
   (at most two per percentile) and rank inside them with an ordered
   window, one bucket per task.

Only steps 1 and 4 touch per-value rows, and step 4 only for about
``2 * len(probs) / buckets`` of them. The result is exact whatever the
sketch's error: the sketch only decides where the bucket boundaries fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    column: str | Column,
    probs: Sequence[float],
    buckets: int = 256,
) -> DataFrame:
    """One row: ``n`` (non-NULL values) and ``p0 .. p<k>`` (double), the
    exact interpolated percentile for each of ``probs``; NULL when ``n`` is 0."""
    value = F.col(column) if isinstance(column, str) else column
    x = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull())
    cuts = [i / buckets for i in range(1, buckets)]
    found = x.agg(F.percentile_approx("v", cuts, 10_000).alias("b")).first()["b"] or []
    bounds = F.array(*[F.lit(float(b)) for b in sorted(set(found))]) if found else F.array().cast("array<double>")

    counts = x.groupBy("v").agg(F.count("*").alias("c"))
    bucketed = counts.withColumn("bucket", F.size(F.filter(bounds, lambda b: b < F.col("v"))))
    per_bucket = bucketed.groupBy("bucket").agg(F.sum("c").alias("bc"))
    ordered = Window.orderBy("bucket")
    spans = per_bucket.select(
        "bucket",
        "bc",
        F.coalesce(F.sum("bc").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("bc").over(Window.partitionBy()).alias("n"),
    )
    # Target ranks: the two order statistics around each position.
    targets = spans.select(
        "bucket",
        "bc",
        "off",
        "n",
        F.posexplode(F.array(*[F.lit(float(q)) for q in probs])).alias("qi", "q"),
    )
    targets = targets.withColumn("pos", F.col("q") * (F.col("n") - 1))
    targets = targets.select(
        "*", F.explode(F.array_distinct(F.array(F.floor("pos").cast("long"), F.ceil("pos").cast("long")))).alias("rank")
    ).where((F.col("rank") >= F.col("off")) & (F.col("rank") < F.col("off") + F.col("bc")))
    targets = targets.select("bucket", "off", "qi", "pos", "rank")

    # At most 2 * len(probs) target rows: a proven bound for a broadcast.
    inside = bucketed.join(F.broadcast(targets), "bucket")
    w = Window.partitionBy("qi", "rank").orderBy("v")
    upto = F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    hits = inside.select("qi", "pos", "rank", "v", (F.col("off") + upto).alias("_hi"), "c").where(
        (F.col("_hi") - F.col("c") <= F.col("rank")) & (F.col("rank") < F.col("_hi"))
    )
    lo, hi = F.floor("pos"), F.ceil("pos")
    out = []
    for i in range(len(probs)):
        mine = F.col("qi") == i
        v_lo = F.max(F.when(mine & (F.col("rank") == lo), F.col("v")))
        v_hi = F.max(F.when(mine & (F.col("rank") == hi), F.col("v")))
        p = F.max(F.when(mine, F.col("pos")))
        interp = F.when(F.floor(p) == F.ceil(p), v_lo).otherwise(
            (F.ceil(p) - p) * v_lo + (p - F.floor(p)) * v_hi
        )
        out.append(interp.alias(f"p{i}"))
    n_rows = per_bucket.agg(F.coalesce(F.sum("bc"), F.lit(0)).cast("long")).scalar()
    return hits.agg(*out).select(n_rows.alias("n"), *[f"p{i}" for i in range(len(probs))])
