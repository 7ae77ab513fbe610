"""Rank documents for short texts by the terms they share.

The search is NRA ("no random access"). For each term of a query, the documents
that hold it stand in a list by falling impact, the term's share in the score.
All lists are read from the top, and each document has an interval for its
score: at least what was read of it, at most that plus the next impact of every
list in which it wasn't seen. Reading goes on until no interval reaches into the
best ones and those are single points, so that ranks, ties and scores are final.

Lists are kept for a block of documents at a time, in the task that reads it. The
worst of the best scores so far is carried to the task's next block, where most
lists are then read only at the top. Tasks hand on their best documents alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.wordhash import NON_ALPHANUMERIC, portions, word_hashes

BEST = 10
QUERY_BYTES = 8 << 20
BLOCK_BYTES = 1 << 23
FIRST_READ = 32
NO_ID = np.iinfo(np.int64).max

Postings = tuple[np.ndarray, np.ndarray]


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text; and for each text and each of the sorted
    ``terms`` in it, their indexes and the number of occurrences."""
    words, first = word_hashes(texts, NON_ALPHANUMERIC)
    term = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = np.flatnonzero(terms[term] == words)
    text = np.searchsorted(first, known, "right") - 1
    pairs, times = np.unique(text * len(terms) + term[known], return_counts=True)
    return np.diff(first), pairs // len(terms), pairs % len(terms), times


def _count(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents holding each term; as terms -1 and -2, documents with any word
    and all their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, words = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for low, high in portions(batch["text"]):
                sizes, _, term, _ = _occurrences(batch["text"][low:high], terms)
                held += np.bincount(term, minlength=len(terms))
                documents, words = documents + np.count_nonzero(sizes), words + sizes.sum()
        yield pa.RecordBatch.from_pydict({"term": np.arange(-2, len(terms)), "n": np.concatenate([[words, documents], held])})

    return count


def best_by_intervals(lists: list[Postings], size: int, best: int, floor: int = 0) -> Postings:
    """The documents, of 0 to ``size``, that may be among the ``best``, with their
    exact scores: all with a score above 0, of at least ``floor`` and at least
    that of the last of the best. ``lists`` hold documents by falling impact."""
    lower = np.zeros(size, np.int64)
    unseen = np.ones((len(lists), size), bool)
    bounds = np.array([impacts[0] for _, impacts in lists], np.int64)
    read, more = 0, FIRST_READ
    while True:
        upper = lower + bounds @ unseen
        least = max(floor, 1, np.partition(lower, -best)[-best] if size >= best else 0)
        open_ = np.flatnonzero(upper >= least)
        if (upper[open_] == lower[open_]).all():
            return open_, lower[open_]
        for i, (documents, impacts) in enumerate(lists):
            seen = documents[read : read + more]
            lower[seen] += impacts[read : read + more]
            unseen[i, seen] = False
            bounds[i] = impacts[read + more] if len(impacts) > read + more else 0
        read, more = read + more, 2 * more


def _search(queries, documents: int, words: int, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def index(texts: pa.Array) -> list[Postings]:
        """Each term's list."""
        terms, weights, _ = queries.value
        sizes, text, term, times = _occurrences(texts, terms)
        damping = 10 + 90 * sizes * documents // max(words, 1)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[text]))
        order = np.lexsort((-impact, term))
        ends = np.searchsorted(term[order], np.arange(1, len(terms)))
        return list(zip(np.split(text[order], ends), np.split(impact[order], ends), strict=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, weights, items = queries.value
        found = [np.zeros((2, 0), np.int64)] * len(items)  # minus score and doc_id of the best so far
        for batch in batches:
            ids = batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for low, high in portions(batch["text"], BLOCK_BYTES):
                postings = index(batch["text"][low:high])
                for i, (_, terms) in enumerate(items):
                    lists = [postings[t] for t in terms if weights[t] and len(postings[t][0])]
                    if lists:
                        floor = -found[i][0, -1] if found[i].shape[1] == best else 0
                        hits, scores = best_by_intervals(lists, high - low, best, floor)
                        rows = np.concatenate([found[i], [-scores, ids[low + hits]]], axis=1)
                        found[i] = rows[:, np.lexsort(rows[::-1])[:best]]
        item = np.repeat(np.arange(len(items)), [rows.shape[1] for rows in found])
        scores, ids = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_pydict({"item": item, "doc_id": pa.array(ids, mask=ids == NO_ID), "score": -scores})

    return search


def _ranked(docs: DataFrame, items: list[tuple], best: int) -> DataFrame:
    """(item, doc_id, score) of the best documents of every task; item is the index
    in ``items``, a list of (item_id, term hashes)."""
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([np.zeros(1, np.uint64), *(hashes for _, hashes in items)]))
    counts = dict(docs.mapInArrow(_count(terms), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, words = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))])
    queries = spark.sparkContext.broadcast((terms, weights, [(item, np.searchsorted(terms, hashes)) for item, hashes in items]))
    return docs.mapInArrow(_search(queries, documents, words, best), "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, *, best: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``best`` documents of each item by score: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, above 0. Equal scores rank by doc_id, null last.

    Reads ``doc_id`` and ``text`` of the documents and ``item_id`` and ``text`` of
    the items; other columns are ignored. Terms are runs of characters other than
    ASCII signs, with A-Z folded; null and blank texts have none. Rows with one
    item_id (null included) are one item with the terms of all their texts.
    Repeated documents each take a rank. Without documents or items the result
    is empty. Documents may have any length.

    A term weighs more the fewer documents hold it, counts less with each further
    occurrence, and less in longer documents. All statistics cover all documents.

    Items are sent to the tasks. Those with more than ``query_bytes`` of text are
    searched for in portions of about that size, each in a pass of its own.
    """
    docs = docs.select("doc_id", "text")
    parts = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / query_bytes)
    results = []
    for part in range(parts):
        rows = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part))
        hashes: dict[object, list] = defaultdict(list)
        for item, text in rows.select("item_id", "text").distinct().toLocalIterator():
            hashes[item].append(word_hashes(pa.array([text], pa.string()), NON_ALPHANUMERIC)[0])
        queries = [(item, np.unique(np.concatenate(found))) for item, found in hashes.items()]
        names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"item long, item_id {dict(items.dtypes)['item_id']}")
        results.append(_ranked(docs, queries, best).join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Every task has its own best documents: rank them in groups first.
    group = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")
