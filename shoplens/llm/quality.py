"""Document quality from rules that vote, weighed by how right they tend to be.

Every rule looks at one property of a text and votes that the text is good (1),
that it is poor (-1), or abstains (0). No labels are needed: expectation
maximisation over the votes of the whole corpus estimates how often each rule
votes for good and for poor texts, and so how much its vote says. The posterior
probability of a good text follows from its votes.

The corpus is reduced to the number of documents with each combination of
votes; the estimation runs on that table. Everything is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
LEAST_WORDS = 10
REPEATED_PERCENT = 20
KEPT_FROM = 0.5
ROUNDS = 15
#: The first estimate of every rule, and the number of texts that it counts as.
START = {"for_good": 0.9, "against_good": 0.02, "for_poor": 0.5, "against_poor": 0.4}
SMOOTHING = 10
#: Limit of a vote's log-odds, so that no rule decides alone.
MOST_SAID = 3.0
GOOD_SHARE = (0.5, 0.98)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_lettered")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts (``COUNTS``); null counts as empty.

    ``n_dup_lines``: lines with a word that equal an earlier line.
    ``n_repeat_words``: words in windows of ``WINDOW`` words that occur twice or
    more in the text, the first occurrence included. ``n_lettered``: words with
    a letter.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", *COUNTS)]
    text = F.coalesce("text", F.lit(""))
    spaces = " \t\n\x0b\x0c\r"
    ascii_marks = "".join(map(chr, (*range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = docs.select(
        *kept,
        F.array_remove(F.split(text, WHITE_SPACE, -1), "").alias("words"),
        lines.alias("lines"),
        _without(text, spaces).alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        _without(text, spaces + ascii_marks).alias("n_letters"),
        F.regexp_count(text, F.lit(r"[A-Z]")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*")).alias("n_lettered"),
    )
    hashed = words.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).drop("words")
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    window = F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)]))
    windows = hashed.select("*", window.alias("windows"))
    # Only texts with a repeated window sort theirs, so that equal ones meet.
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    placed = windows.select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"))
    again = F.zip_with("placed", F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    repeats = F.array_distinct(F.flatten(F.filter(again, lambda x: x.isNotNull())))
    covered = F.array_distinct(F.flatten(F.transform(repeats, lambda i: F.sequence(i, i + (WINDOW - 1)))))
    counts = {
        "n_words": F.size("hashes"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("placed").isNotNull(), F.size(covered)).otherwise(0),
        "n_lines": F.size("lines"),
    }
    return placed.select(*kept, *[counts.get(c, F.col(c)).cast("long").alias(c) for c in COUNTS])


def _vote(good: Column, poor: Column) -> Column:
    return F.when(good, 1).when(poor, -1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_counts``."""
    c = {name: F.col(name) for name in COUNTS}

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole)

    def low(value: Column, good: float, poor: float) -> Column:
        return _vote(value <= good, value > poor)

    def high(value: Column, good: float, poor: float) -> Column:
        return _vote(value >= good, value < poor)

    length = share(c["word_chars"], c["n_words"])
    return {
        "long_enough": high(c["n_words"], 30, LEAST_WORDS),
        "word_length": _vote(length.between(3, 10), ~length.between(2, 15)),
        "few_symbols": low(share(c["n_symbols"], c["n_words"]), 0.02, 0.1),
        "mostly_letters": high(share(c["n_letters"], c["word_chars"]), 0.85, 0.7),
        "mostly_lettered": high(F.when(c["n_words"] >= 30, c["n_lettered"] / c["n_words"]), 0.9, 0.8),
        "few_capitals": low(share(c["n_capitals"], c["n_letters"]), 0.15, 0.4),
        "new_lines": low(share(c["n_dup_lines"], c["n_lines"]), 0.05, 0.3),
        "new_words": low(share(c["n_repeat_words"], c["n_words"]), 0.05, REPEATED_PERCENT / 100),
    }


def _posterior(chances: dict[str, dict[str, float]], good: float) -> Column:
    """The probability that a text is good, from its votes. A vote for a text
    never counts against it, nor the other way round."""
    odds = F.lit(math.log(good / (1 - good)))
    for rule, chance in chances.items():
        for_it = min(max(math.log(chance["for_good"] / chance["for_poor"]), 0.0), MOST_SAID)
        against_it = max(min(math.log(chance["against_good"] / chance["against_poor"]), 0.0), -MOST_SAID)
        odds += F.when(F.col(rule) > 0, for_it).when(F.col(rule) < 0, against_it).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def rule_accuracies(voted: DataFrame) -> tuple[dict[str, dict[str, float]], float]:
    """For each rule, how often it votes for and against good and poor texts;
    and the share of good texts. Reads rows with a column of votes per rule."""
    rules = list(votes())
    combinations = stored(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-counts")
    chances, good = {rule: dict(START) for rule in rules}, 0.8
    classes, sides = {"good": F.col("p") * F.col("n"), "poor": (1 - F.col("p")) * F.col("n")}, {"for": 1, "against": -1}
    sums = [
        F.sum(F.when(F.col(rule) == vote, weight).otherwise(0.0)).alias(f"{rule} {side}_{kind}")
        for rule in rules
        for side, vote in sides.items()
        for kind, weight in classes.items()
    ]
    for _ in range(ROUNDS):
        found = combinations.withColumn("p", _posterior(chances, good)).agg(*sums, *[F.sum(weight).alias(kind) for kind, weight in classes.items()]).first()
        if found["good"] is None:
            break
        for rule in rules:
            chances[rule] = {c: (found[f"{rule} {c}"] + SMOOTHING * START[c]) / (found[c.split("_")[1]] + SMOOTHING) for c in START}
        good = min(max(found["good"] / (found["good"] + found["poor"]), GOOD_SHARE[0]), GOOD_SHARE[1])
    return chances, good


def judge_quality(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``COUNTS``, the rules' votes, ``base_failed`` (too few
    words, or too many repeated ones), ``quality`` (posterior probability of a
    good text) and ``kept``.

    Null, empty and blank texts have no words and fail. Other columns stay;
    those named like a new one are replaced. An empty table gives an empty
    result.
    """
    rules = votes()
    new = (*rules, "base_failed", "quality", "kept")
    counted = stored(text_counts(docs.select(*[c for c in docs.columns if c.lower() not in new])), "text-counts").withColumns(rules)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), _posterior(*rule_accuracies(counted)).alias("quality")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= KEPT_FROM)
    )
