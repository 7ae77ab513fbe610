"""Ranked search against scoring every document. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest

from shoplens.llm.lexical_search import best_by_intervals, rank_documents

WORDS = [a + b for a in ("ka", "lo", "mi", "é") for b in ("ra", "ne", "so", "vi", "xß")]


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def expected(docs, items, best=10):
    bags = [(doc, collections.Counter(terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = collections.Counter(term for _, bag in bags for term in bag)
    out = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in asked if t in bag)
            if score:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return collections.Counter(out)


def corpus():
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choices(WORDS, range(1, 21), k=draw.randrange(1, 60)))) for i in range(400)]
    docs += [(i, docs[7][1]) for i in range(400, 440)]  # copies: more equal scores than ranks
    docs += [(7, docs[7][1]), (None, docs[9][1]), (None, None), (440, None), (441, ""), (442, "?! .."), (443, "KARA, kara! " * 20_000)]
    items = [(i, " ".join(draw.choices(WORDS, k=12))) for i in range(20)]
    return docs, [*items, items[0], (1, "Kara"), (20, docs[7][1]), (21, "unheard of"), (22, None), (23, "--"), (None, "lone")]


@pytest.mark.parametrize("query_bytes", [1 << 20, 300])
def test_agrees_with_scoring_every_document(spark, query_bytes):
    docs, items = corpus()
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, doc_id int")
    found = rank_documents(table, asked, query_bytes=query_bytes)
    assert collections.Counter(map(tuple, found.collect())) == expected(docs, items)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "kara")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "kara")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_intervals_end_in_exact_scores():
    draw = np.random.default_rng(1)
    for size, best, floor in [(500, 10, 0), (500, 10, 900), (5, 10, 0), (300, 1, 0)]:
        impacts = draw.integers(1, 300, (8, size)) * (draw.random((8, size)) < 0.4)
        lists = [(order[row[order] > 0], row[order][row[order] > 0]) for row in impacts if row.any() for order in [np.argsort(-row)]]
        documents, scores = best_by_intervals(lists, size, best, floor)
        totals = impacts.sum(axis=0)
        least = max(floor, 1, np.sort(totals)[-best] if size >= best else 0)
        assert documents.tolist() == np.flatnonzero(totals >= least).tolist()
        assert scores.tolist() == totals[documents].tolist()
