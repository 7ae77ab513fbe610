"""Context-tree weighting against a direct computation on small, made-up texts."""

import collections
import functools
import math
import re

import pytest

from shoplens.llm.context_trees import DEPTH, score_texts


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def padded(text):
    return b"\xff" * DEPTH + fold(text).encode() + b"\xff"


class Trees:
    """Every context's counts of zeros and ones, by the bits of the byte known so far."""

    def __init__(self, texts):
        self.counts = collections.defaultdict(lambda: [0, 0])
        self.longer = collections.defaultdict(set)
        for text in map(padded, texts):
            for i in range(DEPTH, len(text)):
                bits = f"{text[i]:08b}"
                for k in range(8):
                    for depth in range(DEPTH + 1):
                        context = text[i - depth : i]
                        self.counts[context, bits[:k]][int(bits[k])] += 1
                        if depth:
                            self.longer[context[1:], bits[:k]].add(context)

    @functools.cache
    def coded(self, context, known):
        zeros, ones = self.counts[context, known]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == DEPTH:
            return own, 1.0
        below = sum(self.coded(longer, known)[0] for longer in self.longer[context, known])
        both = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    def one(self, before, known, depth=0, inherited=0.5):
        context = before[len(before) - depth :]
        if (context, known) not in self.counts:
            return inherited
        zeros, ones = self.counts[context, known]
        own, stop = (ones + 0.5) / (zeros + ones + 1), self.coded(context, known)[1]
        return own if depth == DEPTH else stop * own + (1 - stop) * self.one(before, known, depth + 1, own)

    def score(self, text):
        text, total = padded(text), 0.0
        for i in range(DEPTH, len(text)):
            bits = f"{text[i]:08b}"
            for k in range(8):
                one = self.one(text[:i], bits[:k])
                total += math.log10(one if bits[k] == "1" else 1 - one)
        return total


def base(learned, text):
    counts = collections.Counter(token for t in learned for token in [*re.findall(r"[^\x20\x09-\x0D]+", fold(t)), None])
    tokens, total = [*re.findall(r"[^\x20\x09-\x0D]+", fold(text)), None], sum(counts.values())
    score = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
    return len(tokens), sum(counts[t] > 0 for t in tokens), total, score


LEARNED = ["The cat sat on the mat. The cat ran.", "a cat, a CAT, a hat", "été à la côte", "", None, "The cat sat on the mat. The cat ran.", "x" * 3000]
HELD_OUT = ["The cat sat", "zebra Ω", "", None, " \n ", "the cat sat on the mat. the cat ran.", "x" * 50]


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_agrees_with_direct_computation(spark, frequent):
    rows = [(i, t, True, 1) for i, t in enumerate(LEARNED)] + [(100 + i, t, False, 1) for i, t in enumerate(HELD_OUT)] + [(None, "The cat", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, n int")
    found = {r["doc_id"]: r for r in score_texts(docs, frequent=frequent).collect()}
    assert len(found) == len(rows)
    trees = Trees(LEARNED)
    for doc, text, learned, _ in rows:
        n_tokens, n_known, total, score = base(LEARNED, text)
        row = found[doc]
        assert (row["learned"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (bool(learned), n_tokens, n_known, total)
        assert row["base_score"] == pytest.approx(score, rel=1e-9)
        assert row["score"] == pytest.approx(trees.score(text), rel=1e-7)
    assert found[105]["score"] > found[101]["score"]


def test_repeated_rows_each_have_a_score(spark):
    docs = spark.createDataFrame([(1, "a cat", True)] * 3, "doc_id long, text string, learned boolean")
    found = score_texts(docs).collect()
    assert len(found) == 3 and len(set(found)) == 1 and found[0]["train_tokens"] == 9


def test_nothing_learned_and_nothing_given(spark):
    docs = spark.createDataFrame([(1, "ab", False)], "doc_id long, text string, learned boolean")
    assert score_texts(docs).first()["score"] == pytest.approx(-24 * math.log10(2))
    assert score_texts(docs.limit(0)).collect() == []
