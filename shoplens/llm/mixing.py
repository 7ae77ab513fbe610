"""Mix the sources of a corpus to target weights.

Each source has a weight; its target is its share of the words of the whole
corpus. No source may be repeated more than ``MAX_EPOCHS`` times, so targets
are filled like connected vessels: sources that would rise above their limit
are clamped to it, and what they can't take goes to the others by weight.

Documents then repeat as whole documents. Each one is taken as often as whole
epochs fit into the target, and the rest of the target is filled with the first
documents in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

MAX_EPOCHS = 3
#: Slices of the random order whose sizes are summed up before documents are.
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights in turn over the sources in code point
    order, documents without a source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, weights)), place).alias("weight"))


def source_targets(totals: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sorted by limit per weight, the clamped sources come first. The level, words
    per unit of weight, is what the clamped ones leave over the weights of the
    rest. Works on one row per source."""
    limit = F.col("source_size") * max_epochs
    full_at = F.when(F.col("weight") > 0, limit / F.col("weight"))
    order = Window.orderBy(F.col("full_at").asc_nulls_last(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(onward)
    return (
        totals.withColumn("limit", limit)
        .withColumn("full_at", full_at)
        .withColumn("level", F.when(weight_left > 0, left / weight_left))
        .withColumn("level", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(whole)["level"])
        .withColumn("target", F.when(F.col("weight") > 0, F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level"))).otherwise(0.0))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, *, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``size`` in words, ``source_size``, ``target`` (words that the mix
    takes of the source) and ``repeats`` to the documents.

    Reads ``doc_id``, ``text`` and ``source``; other columns stay, those named
    like a new one are replaced. Documents without a source are a source of their
    own; sources that ``weights`` doesn't list have weight 0. Null and blank
    texts have size 0. The result depends on the rows and the seed alone. Each
    source misses its target by half a document at most, where rows with equal
    doc_id and text count as one document, as they are taken alike.
    """
    new = ("size", "source_size", "target", "repeats", "drawn")
    kept = [c for c in docs.columns if c.lower() not in new]
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(*kept, words.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("drawn"))

    sizes = stored(sized.select("source", "size", "drawn"), "document-sizes").withColumn("slice", F.pmod("drawn", F.lit(SLICES)))
    slices = stored(sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")), "slice-sizes")
    totals = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weighed = totals.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")), "left")
    targets = source_targets(weighed.select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = targets.withColumnRenamed("source", "s")

    # The rest ends inside one slice of each source; only its documents are sorted.
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", F.col("slice").alias("last_slice"), "slice_size", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)).alias("start"))
    last = starts.join(targets, F.col("source").eqNullSafe(F.col("s"))).where("start <= rest AND rest < start + slice_size")
    last = stored(last.select("s", "source_size", "target", "epochs", "rest", "last_slice", "start"), "last-slices")
    inside = sizes.join(last.select("s", "last_slice", "rest", "start"), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last_slice")))
    alike = inside.groupBy("source", "drawn", "rest", "start").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("drawn").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2
    cuts = alike.withColumn("middle", middle).where("middle < rest").groupBy(F.col("source").alias("cut_source")).agg(F.max("drawn").alias("cut"))

    # One row per source; where the whole rest is taken or none, there is no last slice.
    plan = targets.join(last.select(F.col("s").alias("last_source"), "last_slice"), F.col("s").eqNullSafe(F.col("last_source")), "left")
    plan = plan.join(cuts, F.col("s").eqNullSafe(F.col("cut_source")), "left")
    plan = stored(plan.select("s", "source_size", "target", "epochs", "last_slice", "cut").coalesce(1), "source-plan")
    place = F.pmod("drawn", F.lit(SLICES))
    taken = (place < F.col("last_slice")) | ((place == F.col("last_slice")) & (F.col("drawn") <= F.coalesce("cut", F.lit(-(1 << 63)))))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        *kept, "size", "source_size", "target", (F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("long")).alias("repeats")
    )
