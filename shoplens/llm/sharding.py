"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass scatters documents over buckets that fit into memory, by seeded
hashes. The second pass loads one bucket at a time, puts its rows into a random
order (Fisher-Yates) and writes them. Both passes together give every document
a random place in its shard, and no task holds more than a bucket.

A document's shard depends on its ``doc_id`` and the number of shards alone: of
all shards, it goes to the one for which its hash is highest. If a shard is
added, rows move into the new one and nowhere else.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import stored

BUCKET_BYTES = 32 << 20


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, whose hash with the key is highest."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(F.lit(seed), i, F.col(key)).alias("h"), i.alias("i")))
    return F.array_max(drawn)["i"]


def _shuffled(seed: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        shard, bucket = (int(k.as_py()) for k in key)
        rows = rows.sort_by([("doc_id", "ascending"), ("row_hash", "ascending")])  # rows arrive in any order
        rows = rows.take(pa.array(np.random.default_rng([seed, shard, bucket]).permutation(len(rows))))
        return rows.append_column("place", pa.array(np.arange(len(rows), dtype=np.int64)))

    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The documents with ``shard`` and ``slot``, their place in it from 0 without
    gaps, read from the files that the second pass has written.

    All columns stay; input columns named like the new ones (``shard``, ``slot``,
    ``bucket``, ``place``, ``row_hash``) are replaced. Rows are told apart by
    doc_id and text: repeated rows go to one shard, each with its own slot, and
    so do all rows without doc_id. An empty table gives an empty result.
    """
    own = ("shard", "slot", "bucket", "place", "row_hash")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in own])
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // (shards * bucket_bytes)) + 1
    scattered = docs.withColumns({"row_hash": F.xxhash64(F.lit(seed), "doc_id", "text"), "shard": shard_of("doc_id", shards, seed)}).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "row_hash"), F.lit(buckets)).cast("int")
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in scattered.schema] + [T.StructField("place", T.LongType())])
    written = stored(scattered.groupBy("shard", "bucket").applyInArrow(_shuffled(seed), schema), "shards")

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # Once stored, this table has a known size, and Spark needn't move the documents to join it.
    starts = stored(starts.drop("n").coalesce(1), "bucket-starts")
    return written.join(starts, ["shard", "bucket"]).select(*docs.columns, "shard", (F.col("start") + F.col("place")).alias("slot"))
