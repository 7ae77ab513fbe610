"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct shingles: runs of five words, case-folded
over A-Z. Two documents are linked if their sets' Jaccard similarity is at
least ``PERCENT`` per cent; components of links are the duplicate groups.

Candidates come from locality-sensitive hash tables. The usual scheme computes
fresh minhashes for each table. Here two small collections of band hashes are
computed, ``BANDS`` on either side, and every pair of a left and a right band
forms the key of one table: BANDS squared tables from 2 * BANDS bands. Two
documents of similarity s share a key with probability
(1 - (1 - s**ROWS)**BANDS)**2, which is over 0.9996 at 0.75 and nearer to 1
above. Only links confirmed on the full sets count.

No step gathers a bucket or emits all its pairs. Documents with equal sets are
one node. Each bucket draws a pivot, and every node is first compared with a few
pivots alone, which joins most groups. Nodes whose buckets still hold different
components are then compared through an exact filter on their rarest shingles,
taking as many common ones as it needs to tell pages of one template apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.storage import stored
from shoplens.llm.wordhash import mix, portions, window_hashes, word_hashes

WIDTH = 5
PERCENT = 75
ROWS = 3
BANDS = 16
#: Rounds of comparing nodes with pivots: how many pivots each node meets at most.
PIVOT_TURNS = (1, 8, 16, 16)
#: Lists of at most this many nodes are compared without being split first.
SHORT_LIST = 8
#: How often lists are split. Nodes with many common runs would meet in ever more lists.
SPLITS = 3

SKETCH = "doc_id long, row_key long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A text of fewer words than a
    shingle has its whole sequence as one; a text without words has none."""
    for low, high in portions(texts):
        words, first = word_hashes(texts[low:high])
        shingles = window_hashes(words, WIDTH)
        for i, j in zip(first[:-1], first[1:], strict=True):
            if j - i >= WIDTH:
                yield np.unique(shingles[i : j - WIDTH + 1])
            else:
                yield window_hashes(words[i:j], j - i) if j > i else words[:0]


def _band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """2 * BANDS hashes for each non-empty set, of ROWS minhashes each. The
    lowest bit tells the left collection (0) from the right one (1)."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((len(sets), 2 * BANDS), np.uint64)
    seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(-1, ROWS)
    for band in range(2 * BANDS):
        total = np.full(len(sets), band, np.uint64)
        for seed in seeds[band]:
            rolled = (flat ^ seed) * (seed | np.uint64(1))
            total = mix(total + np.minimum.reduceat(rolled ^ (rolled >> np.uint64(32)), starts))
        out[:, band] = (total & ~np.uint64(1)) | np.uint64(band % 2)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in portions(batch["text"], 1 << 20):
            sets = list(shingle_sets(batch["text"][low:high]))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = np.zeros((len(sets), 2 * BANDS), np.uint64)
            if full:
                bands[full] = _band_hashes([sets[i] for i in full])
            sums = [np.array([f(s) if len(s) else 0 for s in sets], np.uint64) for f in (np.sum, lambda s: np.sum(mix(s)))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][low:high].cast(pa.int64()),
                    batch["row_key"][low:high],
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(s.view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                ],
                ["doc_id", "row_key", "n_shingles", "set_a", "set_b", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in portions(batch["text"], 1 << 20):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"][low:high])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][low:high].cast(pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    common = F.size(F.array_intersect("set_of_a", "set_of_b"))
    total = F.size("set_of_a") + F.size("set_of_b") - common
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
        .where(100 * common >= PERCENT * total)
        .select("a", "b")
    )


def _table_keys(nodes: DataFrame) -> DataFrame:
    """A row (node, n_shingles, key) for each table in which the node may meet
    another. A pair of bands can only meet if both bands do, so bands held by a
    single node are left out before pairs are formed."""
    bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    side = F.col("band").bitwiseAND(F.lit(1))
    return (
        bands.join(met, "band", "left_semi")
        .groupBy("node", "n_shingles")
        .agg(F.collect_set(F.when(side == 0, F.col("band"))).alias("left"), F.collect_set(F.when(side == 1, F.col("band"))).alias("right"))
        .select("node", "n_shingles", "right", F.explode("left").alias("l"))
        .select("node", "n_shingles", "l", F.explode("right").alias("r"))
        .select("node", "n_shingles", F.xxhash64("l", "r").alias("key"))
    )


def _placed(keys: DataFrame, groups: DataFrame) -> DataFrame:
    return keys.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _still_mixed(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of those buckets that hold more than one component."""
    placed = _placed(keys, groups)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed, "key", "left_semi")


def _pivot_pairs(keys: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """A few pairs for each node. Buckets fall into classes, and those of a class
    prefer the same pivots. Of the pivots in other components that a node's
    buckets draw, it is paired with the one of each class that it meets most."""
    placed = _placed(keys, groups).withColumn("class", F.pmod("key", F.lit(PIVOT_TURNS[turn])))
    drawn = F.min_by(F.struct("node", "component"), F.struct(F.xxhash64(F.lit(turn), "class", "node"), "node"))
    pivots = placed.groupBy("key", "class").agg(drawn.alias("pivot"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    met = placed.join(pivots.select("key", "pivot"), "key").where("component != pivot.component").groupBy("node", "class", F.col("pivot.node").alias("pivot"))
    best = met.agg(F.count("*").alias("n")).groupBy("node", "class").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot"))
    return best.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _runs(sets: DataFrame) -> DataFrame:
    """(node, component, n, runs) from rows (node, component, shingles). Shingles
    that the very same nodes hold form a run. A node's runs stand rarest first, as
    (before, weight, run): ``before`` counts its shingles ahead of the run, those
    that no other node holds included. The last entry marks the set's end."""
    rows = sets.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("node")).alias("run")).where("held > 1")
    weights = rows.join(held, "shingle").groupBy("node", "component", "n", "held", "run").agg(F.count("*").alias("weight"))
    by_node = Window.partitionBy("node")
    later = F.sum("weight").over(by_node.orderBy(F.desc("held"), F.desc("run")).rowsBetween(Window.unboundedPreceding, 0))
    run = F.struct((F.col("n") - later).alias("before"), "weight", "run")
    end = F.struct(F.col("n").cast("long").alias("before"), F.lit(0).cast("long").alias("weight"), F.lit(0).cast("long").alias("run"))
    runs = weights.withColumn("run", run).groupBy("node", "component", "n").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    return runs.withColumn("runs", F.concat("runs", F.array(end)))


def _enough(room: Column, n: Column, other: Column) -> Column:
    """Whether sets of n and ``other`` shingles can be linked with ``room`` in common."""
    return (100 + PERCENT) * room >= PERCENT * (n + other)


def _reaching(rows: DataFrame) -> DataFrame:
    """Add ``reach``: how many of a node's shingles may stand ahead of its next common
    run. Those skipped aren't common, and must leave room for a link with the
    ``smallest`` set that is left. Rounding never makes it too small."""
    other = F.greatest(F.col("smallest"), F.col("n") * PERCENT / 100)
    return rows.withColumn("reach", F.floor(F.col("n") + F.col("taken") - PERCENT * (F.col("n") + other) / (100 + PERCENT) + 1e-6))


def _next_common(rows: DataFrame, most: Column) -> DataFrame:
    """Follow each row (node, its runs, the runs ``taken`` as common so far, its
    ``reach``) by every run that may be the next common one. Such runs stand next to
    each other; only the first ``most`` are looked for."""
    following = F.slice("runs", F.col("at") + 1, most)
    return rows.withColumn("possible", F.filter(following, lambda run: run["before"] <= F.col("reach")))


def _followed(rows: DataFrame) -> DataFrame:
    return rows.select("node", "component", "n", "key", "at", "taken", "size", F.posexplode("possible").alias("ahead", "run")).select(
        "node",
        "component",
        "n",
        F.col("size").alias("split_from"),
        F.xxhash64("key", "run.run").alias("key"),
        (F.col("at") + F.col("ahead") + 1).alias("at"),
        (F.col("taken") + F.col("run.weight")).alias("taken"),
        (F.col("n") - F.col("run.before") + F.col("taken")).alias("room"),
    )


def _promising(rows: DataFrame) -> DataFrame:
    """Leave out rows that can't be linked with any other row of their list."""
    lists = rows.groupBy("key").agg(
        F.min("n").alias("smallest"), F.max("room").alias("most"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    fits = _enough(F.least("room", "most"), F.col("n"), F.col("smallest"))
    return rows.join(lists.where("low < high").drop("low", "high"), "key").where(fits).drop("most")


def _lists(rows: DataFrame) -> DataFrame:
    """The ``size`` of each list, its ``largest`` component and the number of ``pairs``
    of nodes in different components."""
    parts = rows.groupBy("key", "component").agg(F.count("*").alias("part"), F.max("split_from").alias("split_from"))
    lists = parts.groupBy("key").agg(
        F.sum("part").alias("size"),
        F.sum(F.col("part") * F.col("part")).alias("joined"),
        F.max_by("component", F.struct("part", "component")).alias("largest"),
        F.max("split_from").alias("split_from"),
    )
    return lists.select("key", "size", "largest", "split_from", F.expr("(size * size - joined) div 2").alias("pairs"))


def _apart(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of each list that are in different components and may be linked. The
    nodes of a list's largest component are only met by the others, so that a large
    group with a few strangers costs no more than these strangers' pairs."""
    columns = ("node", "component", "n", "room")
    strangers = rows.join(lists.select("key", "largest"), "key").where("component != largest")
    a = strangers.select("key", "largest", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = rows.select("key", *(F.col(c).alias(f"{c}_b") for c in columns))
    enough = _enough(F.least("room_a", "room_b"), F.col("n_a"), F.col("n_b"))
    once = (F.col("component_b") == F.col("largest")) | (F.col("node_a") < F.col("node_b"))
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("component_a") != F.col("component_b")) & once & enough)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))


def close_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may still be links, from
    rows (node, component, shingles). No link is lost.

    Two linked sets have a first common run so early that the rest can hold the
    overlap they need. Nodes that may have the same first common run form a list. Pages of
    one template share single fields with very many others, so a long list is
    split by the run that is common next, and so on, as long as the lists get shorter
    and that makes fewer rows than comparing their nodes with those of other components.
    """
    nodes = stored(_runs(sets), "runs")
    start = {"key": F.lit(0).cast("long"), "at": F.lit(0), "taken": F.lit(0).cast("long"), "smallest": F.lit(0), "size": F.lit(None).cast("long")}
    rows = _followed(_next_common(_reaching(nodes.withColumns(start)), F.size("runs")))
    found = []
    for left in range(SPLITS, -1, -1):
        # Stored first, since leaving out rows reads them twice.
        rows = stored(_promising(stored(rows, "next-runs")), "common-runs")
        lists = _lists(rows)
        long = lists.where(F.col("size") > SHORT_LIST).where("size < pairs AND (split_from IS NULL OR 4 * size < 3 * split_from)").select("key", "size", "pairs")
        most = F.col("size").cast("int")
        ahead = _next_common(_reaching(rows.join(long, "key")).join(nodes.select("node", "runs"), "node"), most)
        # Splitting pays if it makes fewer rows than the pairs of the list.
        made = F.size("possible").cast("long")
        costs = ahead.groupBy("key", "size", "pairs").agg(F.sum(made).alias("rows"), F.max(made).alias("longest"))
        split = stored(costs.where("rows < pairs AND longest < size").where(F.lit(left > 0)).select("key", "size"), "long-lists")
        found.append(_apart(rows.join(split, "key", "left_anti"), lists))
        if split.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        rows = _followed(_next_common(_reaching(rows.join(split, "key")).join(nodes.select("node", "runs"), "node"), most))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (node, component) after further links (a, b)."""
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (least doc_id of its group), ``kept`` (whether it is that
    document) and ``row_key``, the ``xxhash64`` of doc_id and text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null and blank
    texts have an empty set and are linked with nothing. Rows with equal texts
    are linked, repeated rows included; a row without doc_id joins the group of
    a row with its very set, and else is a group of its own with a null
    component_id and kept. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    rows = stored(texts.mapInArrow(_sketch, SKETCH), "sketches")
    nodes = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    keys = stored(_table_keys(nodes), "table-keys")

    # Once stored, the list has a known size: if it is small, no text moves for it.
    needed = stored(keys.select(F.col("node").alias("doc_id")).distinct(), "nodes-with-company")
    sets = stored(
        texts.join(needed, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    groups = needed.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    for turn in range(len(PIVOT_TURNS)):
        groups = _merged(groups, stored(_confirmed(_pivot_pairs(keys, groups, turn), sets), "links"))
    apart = _still_mixed(keys, groups).select("node", "component").distinct()
    rest = close_pairs(apart.join(sets, apart["node"] == sets["doc_id"]).select("node", "component", "shingles"))
    groups = _merged(groups, stored(_confirmed(rest, sets), "links"))

    least = nodes.join(groups, "node", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component"))
    return rows.join(least, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
        "row_key",
    )
