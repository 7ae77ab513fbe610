"""Score texts by how likely a language model finds them: context-tree weighting.

The model predicts a text byte by byte, and each byte bit by bit. For every
beginning of a byte there is a tree of contexts, the up to ``DEPTH`` bytes before
it. Each context has counted how often a 0 and a 1 followed and estimates the
next bit by Krichevsky and Trofimov's rule. Nobody has to choose how long a
context to trust: every context mixes its own estimate with those of the longer
ones, by how well either would have coded the bits counted so far.

The trees grow with the texts, so no task holds them. They are computed by joins
and aggregates over the distinct runs of a context and a byte, which gives the
probability of every run. The most frequent runs, up to a fixed number, are sent
to all tasks and cover most of the texts. The other runs of each text are looked
up by a join.

Beside this score stands a plain one that only knows how frequent each word is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.wordhash import BASE, MASK, column_bytes, portions, word_hashes

DEPTH = 5
#: How many words and runs are sent to all tasks, and how many a task counts at once.
FREQUENT = 1 << 21
COUNTED = 1 << 22
#: Stands before and after every text; no UTF-8 text holds it.
EDGE = 0xFF
#: Keys of words have the highest bit set, those of runs of bytes don't.
WORD = np.uint64(1 << 63)
END_OF_WORDS = np.uint64(MASK)


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and its end, that byte and the ``DEPTH`` before
    it as one number; and the index of each text's first run. A-Z are folded."""
    data, bounds = column_bytes(texts)
    starts = bounds[:-1] + (DEPTH + 1) * np.arange(len(texts))
    within = np.ones(len(data) + (DEPTH + 1) * len(texts), bool)
    within[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    padded = np.full(len(within), EDGE, np.uint8)
    ends = bounds[1:] + (DEPTH + 1) * np.arange(len(texts)) + DEPTH
    body = within.copy()
    body[ends] = False
    padded[body] = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    runs = np.zeros(len(padded) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        runs = (runs << np.uint64(8)) | padded[i : len(runs) + i]
    return runs[within[DEPTH:]], bounds[:-1] + np.arange(len(texts))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of every text's words and its end, and the index of its first."""
    words, first = word_hashes(texts)
    return np.insert(words | WORD, first[1:], END_OF_WORDS), first[:-1] + np.arange(len(texts))


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, first = np.unique(key[order], return_index=True)
    return key, np.add.reduceat(count[order], first)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and runs with their numbers in learned texts."""

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": key.view(np.int64), "n": count})

    key, count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        learned = batch["learned"].to_numpy(zero_copy_only=False)
        for low, high in portions(batch["text"]):
            keys, counts = [key], [count]
            for found, first in (_runs(batch["text"][low:high]), _words(batch["text"][low:high])):
                known = np.repeat(learned[low:high], np.diff(np.append(first, len(found))))
                new, n = np.unique(found[known], return_counts=True)
                other = np.unique(found[~known])
                keys += [new, other]
                counts += [n, np.zeros(len(other), np.int64)]
            key, count = _summed(keys, counts)
            if len(key) > COUNTED:
                yield counted()
                key, count = key[:0], count[:0]
    yield counted()


class Table:
    """Values by key. Keys are kept in the order of a hash, so that its first bits
    tell nearly where a key stands."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys * np.uint64(BASE)  # odd: no two keys share a hash
        order = np.argsort(hashes)
        # No key has the last hash, so that every search ends within the table.
        self.hashes = np.append(hashes[order], np.uint64(MASK))
        self.values = np.append(values[order], 0.0)
        self.shift = np.uint64(64 - max(4, len(keys).bit_length()))
        self.starts = np.searchsorted(self.hashes, np.arange(1 << 64 - int(self.shift), dtype=np.uint64) << self.shift)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, 0 if it has none, and whether it has one."""
        hashes = keys * np.uint64(BASE)
        at = self.starts[hashes >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        known = self.hashes[at] == hashes
        return np.where(known, self.values[at], 0.0), known


def _score(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the frequent words and runs of every text, and a list of the others."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Table(*frequent.value)

        def answered(found: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            values, known = table.find(found)
            return np.add.reduceat(values, first), np.add.reduceat(known.astype(np.int64), first), np.flatnonzero(~known)

        for batch in batches:
            for low, high in portions(batch["text"]):
                texts = batch["text"][low:high]
                (runs, first_run), (words, first_word) = _runs(texts), _words(texts)
                total, _, other_runs = answered(runs, first_run)
                frequency, n_known, other_words = answered(words, first_word)
                text = np.concatenate([np.searchsorted(first_run, other_runs, "right"), np.searchsorted(first_word, other_words, "right")])
                others, order = np.concatenate([runs[other_runs], words[other_words]]), np.argsort(text, kind="stable")
                lists = pa.ListArray.from_arrays(np.searchsorted(text[order], np.arange(1, high - low + 2)).astype(np.int32), others[order].view(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][low:high],
                        "learned": batch["learned"][low:high],
                        "n_tokens": np.diff(np.append(first_word, len(words))),
                        "n_known": n_known,
                        "frequency": frequency,
                        "score": total,
                        "others": lists,
                    }
                )

    return score


def _log_gamma(x: Column) -> Column:
    """Stirling's series, after a shift to arguments where it is exact enough."""
    product = x
    for i in range(1, 8):
        product = product * (x + i)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + math.log(2 * math.pi) / 2 + series - F.log(product)


def _own() -> Column:
    """log-probability of a context's bits by its own estimate."""
    zeros, ones = F.col("zeros"), F.col("ones")
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _weighted(longer: DataFrame) -> DataFrame:
    """Nodes (node, zeros, ones) from the next longer ones, with ``coded``, the
    log-probability of their bits in the mixture, and ``stop``, the weight of their
    own estimate in it."""
    nodes = longer.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("below")).withColumn("own", _own())
    mixed = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
    return nodes.withColumn("coded", mixed).select("node", "zeros", "ones", "coded", F.exp(F.col("own") - math.log(2) - F.col("coded")).alias("stop"))


def _shorter(depth: int) -> Column:
    """A node without the bytes that lie more than ``depth`` back."""
    return F.col("node").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))


def _handed_down() -> list[Column]:
    """What a node's longer contexts get: its estimate, the weighted sum of the
    estimates up to it, and the weight that is left."""
    passed = F.col("sum") + F.col("rest") * F.col("stop") * F.col("estimate")
    return [F.col("estimate").alias("inherited"), passed.alias("sum"), (F.col("rest") * (1 - F.col("stop"))).alias("rest")]


def run_probabilities(runs: DataFrame) -> DataFrame:
    """(run, n, value): log10 of the probability of each run's last byte after the
    others. ``runs`` has distinct runs of ``DEPTH`` + 1 bytes with the number ``n``
    of times they were learned; a context that never was has the estimate of the
    next shorter one.

    A node is a context with the bits known so far, after a leading 1, as last
    byte. The longest contexts make up most nodes. They are never moved or stored:
    runs are dealt by the bytes that all their nodes and the next shorter ones
    share, and become bits where they are needed.
    """
    zeros, ones = F.col("n") * (1 - F.col("bit")), F.col("n") * F.col("bit")
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    runs = runs.select("run", "n", F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * (DEPTH - 1)) - 1)).alias("shared"))

    def bits(table: DataFrame) -> DataFrame:
        places = table.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(7))))
        begun = F.expr("shiftright((run & 255) | 256, 8 - place)").alias("begun")
        return places.select("*", F.shiftright("run", 8).alias("context"), begun, F.expr("shiftright(run & 255, 7 - place) & 1").alias("bit"))

    longest = bits(runs.repartition("shared")).groupBy("shared", "context", "begun").agg(F.sum(zeros).alias("zeros"), F.sum(ones).alias("ones"))
    levels = [stored(_weighted(longest.withColumn("coded", _own()).groupBy("shared", "begun", (F.shiftleft("shared", 8) + F.col("begun")).alias("node"))), "contexts")]
    for depth in reversed(range(DEPTH - 1)):
        levels.insert(0, stored(_weighted(levels[0].groupBy(_shorter(depth).alias("node"))), "contexts"))

    mixed = levels[0].select("node", "stop", estimate.alias("estimate"), F.lit(0.0).alias("sum"), F.lit(1.0).alias("rest"))
    known = F.when(F.col("zeros") + F.col("ones") > 0, estimate).otherwise(F.col("inherited"))
    for depth in range(1, DEPTH):
        above = mixed.select(F.col("node").alias("shorter"), *_handed_down())
        mixed = levels[depth].withColumn("shorter", _shorter(depth - 1)).join(above, "shorter").select("node", "stop", known.alias("estimate"), "sum", "rest")

    entry = F.struct(F.col("node").bitwiseAND(F.lit(255)), F.struct(*_handed_down()))
    above = mixed.groupBy(F.shiftright("node", 8).alias("shared")).agg(F.map_from_entries(F.collect_list(entry)).alias("above"))
    alike = Window.partitionBy("shared", "context", "begun")
    counted = bits(runs.join(above, "shared")).select("*", F.sum(zeros).over(alike).alias("zeros"), F.sum(ones).over(alike).alias("ones"), F.col("above")[F.col("begun")].alias("from"))
    one = F.col("from.sum") + F.col("from.rest") * F.when(F.col("zeros") + F.col("ones") > 0, estimate).otherwise(F.col("from.inherited"))
    log = F.log10(F.when(F.col("bit") == 1, one).otherwise(1 - one))
    return counted.groupBy("shared", "run", "n").agg(F.sum(log).alias("value")).drop("shared")


def _most_frequent(values: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of at most ``limit`` learned keys, the most frequent ones: as
    many steps of a logarithmic scale as fit."""
    step = F.floor(4 * F.log2(F.when(F.col("n") > 0, F.col("n"))))
    least, total = 1 << 10, 0
    for level, n in sorted(values.groupBy(step.alias("step")).count().where("step IS NOT NULL").collect(), reverse=True):
        total += n
        if total > limit:
            break
        least = level
    rows = values.where(step >= least).select("key", "value").toArrow()
    return rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()


def score_texts(docs: DataFrame, *, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id``, ``learned``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    Reads ``doc_id``, ``text`` and ``learned``, whether the models learn from the
    text (null: no); other columns are ignored. All texts are scored in full, of
    any length. Null counts as an empty text, of which only the end is scored.

    ``score`` is log10 of the probability that context-tree weighting gives the
    UTF-8 text, A-Z folded, with its end. Tokens are the words between white space,
    A-Z folded, and an end. ``base_score`` is the sum of log10 of their smoothed
    frequencies in the ``train_tokens`` learned; ``n_known`` of them were learned.
    Repeated rows each count. An empty table gives an empty result; if no text is
    learned, all bits are equally likely. ``frequent`` has no influence on results,
    only on how much is sent to all tasks and how much is looked up by a join.
    """
    docs = docs.select("doc_id", "text", F.coalesce("learned", F.lit(False)).alias("learned"))
    counts = stored(docs.select("text", "learned").mapInArrow(_tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "key-counts")
    words, runs = counts.where("key < 0"), counts.where("key >= 0")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    known = run_probabilities(runs.withColumnRenamed("key", "run")).select(F.col("run").alias("key"), "n", "value")
    values = stored(words.select("key", "n", F.log10(F.col("n") + 0.5).alias("value")).unionByName(known), "key-values")

    table = docs.sparkSession.sparkContext.broadcast(_most_frequent(values, frequent))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, learned boolean, n_tokens long, n_known long, frequency double, score double, others array<long>"
    parts = stored(docs.mapInArrow(_score(table), schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    is_word = F.col("key") < 0
    others = parts.select(F.col("row").alias("owner"), F.explode("others").alias("key")).join(values, "key").groupBy("owner")
    others = others.agg(
        F.count_if(is_word & (F.col("n") > 0)).alias("more_known"),
        F.coalesce(F.sum(F.when(is_word, F.col("value"))), F.lit(0.0)).alias("more_frequency"),
        F.coalesce(F.sum(F.when(~is_word, F.col("value"))), F.lit(0.0)).alias("more_score"),
    )
    whole = parts.drop("others").join(others, F.col("row") == F.col("owner"), "left").fillna(0, ["more_known", "more_frequency", "more_score"])
    base = F.col("frequency") + F.col("more_frequency") - F.col("n_tokens") * math.log10(tokens + 0.5 * (distinct + 1))
    return whole.select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"),
    )
