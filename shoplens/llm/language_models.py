"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters inside
words: runs of ASCII letters and characters beyond ASCII, in lower case. A text
gets the language whose model needs the fewest bits per character for it. Texts
that no model describes well are rejected; how many bits are too many is
calibrated for each language on texts that its model has not seen.

All models share one table for each n-gram length: sorted hashes, and beside
them the discounted probability and the back-off weight in each language. A
word is scored once per task, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.wordhash import BASE, byte_set, column_bytes, mix, portions, span_hashes, word_spans

ORDER = 5
#: Text that the models of a language are fitted to, in bytes. A larger corpus is
#: sampled down to it.
TRAINING_BYTES = 3 << 20
#: A sample has about so many texts at least, or all that the language has.
LEAST_TEXTS = 64
#: This share of the sampled texts calibrates the rejection instead.
CALIBRATION_SHARE = 0.25
#: Share of calibration texts beyond the limit, and bits per character added to it.
REJECTED_SHARE, MARGIN = 0.001, 0.75
#: Short texts deviate by chance: so many characters count as average.
PRIOR_CHARS = 50
#: Weight of a bit in the confidence; bits of one text aren't independent.
TEMPERATURE = 0.1
#: Distinct words that a task remembers, and that it scores at a time.
MEMORY, PIECE = 1 << 18, 1 << 15

UNKNOWN = "und"
NON_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
NON_LETTERS_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
START, END = "\x02", "\x03"

RESULT = "lang_pred string, score double, bits double, n_chars long, rejected boolean"


def _ngrams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The hash of the n-gram that ends at each character, for each n, and the
    character's place in its word, where the start mark has place 0."""
    codes = np.frombuffer("".join(f"{START}{w}{END}" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.arange(len(codes))
    place = at - np.maximum.accumulate(np.where(codes == ord(START), at, 0))
    values = mix(codes.astype(np.uint64) + np.uint64(1))
    hashes = [values]
    for n in range(1, ORDER):
        hashes.append(hashes[-1] + np.roll(values, n) * np.uint64(pow(BASE, n, 1 << 64)))
    return hashes, place


def _sums(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the index of one occurrence of each, and their sums."""
    keys, index, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return keys, index, np.bincount(inverse, amounts, len(keys))


def _fitted(words: list[str], counts: np.ndarray) -> tuple[float, list[tuple[np.ndarray, ...]]]:
    """The weight of unseen characters, and for each n: the n-grams, their
    discounted probabilities, their contexts and the contexts' back-off weights."""
    hashes, place = _ngrams(words)
    weight = np.repeat(counts, [len(w) + 2 for w in words]).astype(float)
    orders = []
    for n in range(1, ORDER + 1):
        full = np.flatnonzero(place >= max(1, n - 1))
        if n < ORDER:  # in how many different characters' company, unless it starts the word
            longer = np.flatnonzero(place >= n)
            longer = longer[np.unique(hashes[n][longer], return_index=True)[1]]
            opening = full[place[full] == n - 1] if n > 1 else full[:0]
            at = np.concatenate([longer, opening])
            amounts = np.concatenate([np.ones(len(longer)), weight[opening]])
        else:
            at, amounts = full, weight[full]
        keys, index, total = _sums(hashes[n - 1][at], amounts)
        once, twice = np.sum(total == 1), np.sum(total == 2)
        discount = once / (once + 2 * twice) if once and twice else 0.5
        before = hashes[n - 2][at[index] - 1] if n > 1 else np.zeros(len(keys), np.uint64)
        contexts, inverse = np.unique(before, return_inverse=True)
        mass, kinds = np.bincount(inverse, total), np.bincount(inverse)
        orders.append((keys, (total - discount) / mass[inverse], contexts, discount * kinds / mass))
    return float(orders[0][3][0]), orders


class LanguageModels:
    """Models of several languages, from (language, word, count) columns."""

    def __init__(self, languages: list[str], words: dict[str, tuple[list[str], np.ndarray]]) -> None:
        self.languages = languages
        self.limits = np.full(len(languages), np.inf)
        self.means = np.zeros(len(languages))
        fits = [_fitted(*words[lang]) for lang in languages]
        self.unseen = np.array([f[0] for f in fits])
        self.tables = []
        for n in range(ORDER if languages else 0):
            grams = [f[1][n] for f in fits]
            contexts = [f[1][n + 1] for f in fits] if n + 1 < ORDER else []
            keys = np.unique(np.concatenate([g[0] for g in grams] + [c[2] for c in contexts]))
            found = np.zeros((len(keys) + 1, len(languages)), np.float32)  # the last row is for all other n-grams
            back = np.ones((len(keys) + 1, len(languages)), np.float32)
            for i, gram in enumerate(grams):
                found[np.searchsorted(keys, gram[0]), i] = gram[1]
            for i, context in enumerate(contexts):
                back[np.searchsorted(keys, context[2]), i] = context[3]
            self.tables.append((keys, found, back))

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each word takes in each language, its end included."""
        hashes, place = _ngrams(words)
        chance = np.full((len(place), len(self.languages)), 1 / 0x110000)
        back = self.unseen[None, :]
        for n, (keys, found, weights) in enumerate(self.tables):
            at = np.minimum(np.searchsorted(keys, hashes[n]), len(keys) - 1)
            at[(keys[at] != hashes[n]) | (place < n)] = len(keys)
            chance = found[at] + back * chance
            back = np.roll(weights[at], 1, axis=0)
        bits = -np.log2(chance)
        bits[place == 0] = 0
        return np.add.reduceat(bits, np.flatnonzero(place == 0), axis=0)

    def shrunk(self, bits: np.ndarray, chars: np.ndarray, best: np.ndarray) -> np.ndarray:
        return self.means[best] + (bits - self.means[best]) * chars / (chars + PRIOR_CHARS)


class _Scorer:
    """Scores texts and remembers the words it has met."""

    def __init__(self, models: LanguageModels) -> None:
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.bits = np.zeros((0, len(self.models.languages)))

    def text_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits in each language, and characters (word ends included), per text."""
        data, bounds = column_bytes(texts)
        begin, end = word_spans(data, bounds, NON_LETTERS)
        first = np.searchsorted(begin, bounds)
        keys, index, inverse = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.known) > MEMORY:
            self._forget()
        fresh = np.flatnonzero(~np.isin(keys, self.known, assume_unique=True))
        if len(fresh):
            words = [data[begin[i] : end[i]].tobytes().decode().lower() for i in index[fresh]]
            bits = [self.models.word_bits(words[i : i + PIECE]) for i in range(0, len(words), PIECE)]
            known = np.concatenate([self.known, keys[fresh]])
            order = np.argsort(known)
            self.known, self.bits = known[order], np.concatenate([self.bits, *bits])[order]
        follow = np.cumsum((data & 0xC0) != 0x80)  # code points up to each byte
        chars = np.concatenate([[0], np.cumsum(follow[end - 1] - follow[begin] + 2)])
        bits = self.bits[np.searchsorted(self.known, keys)][inverse]
        total = np.zeros((len(texts), bits.shape[1]))
        np.add.at(total, np.flatnonzero(np.diff(first)), np.add.reduceat(bits, first[:-1][np.diff(first) > 0]) if len(bits) else total[:0])
        return total, np.diff(chars[first])

    def results(self, texts: pa.Array) -> pa.StructArray:
        models = self.models
        total, chars = self.text_bits(texts)
        rate = total / np.maximum(chars, 1)[:, None]
        best = rate.argmin(axis=1)
        bits = rate[np.arange(len(rate)), best]
        share = 1 / np.exp2(-TEMPERATURE * (total - total.min(axis=1, keepdims=True))).sum(axis=1)
        rejected = (chars == 0) | (models.shrunk(bits, chars, best) > models.limits[best])
        columns = [pa.array(models.languages, pa.string()).take(pa.array(best)), share, bits, chars, rejected]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RESULT.split(", ")])


def _scored(models) -> Callable[[Column], Column]:
    scorer: list[_Scorer] = []

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(_Scorer(models.value))
        parts = [scorer[0].results(texts[low:high]) for low, high in portions(texts, 1 << 20)]
        return pa.concat_arrays(parts) if parts else scorer[0].results(texts)

    return scored


def fit_language_models(labelled: DataFrame, *, training_bytes: int = TRAINING_BYTES, seed: int = 0) -> LanguageModels:
    """Fit a model for each ``lang`` of the rows (``text``, ``lang``).

    Rows without text, letters or language teach nothing, and copies of a text no
    more than one. About ``training_bytes`` are used of each language, so the
    models have a bounded size. Texts are drawn by their hash; if a language has
    too much text, only the start of its very long ones counts, so that they
    leave room for others. A language with any text always gets a model; if there
    is no such text at all, the models have no languages.
    """
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    labelled = labelled.withColumn("hash", F.xxhash64(F.lit(seed), "text"))
    place = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    start = max(1, training_bytes // LEAST_TEXTS)
    distinct = labelled.groupBy("lang", "hash").agg(F.max(F.octet_length("text")).cast("long").alias("size"))
    sizes = distinct.groupBy("lang").agg(
        F.count("*").alias("texts"),
        F.sum("size").alias("whole"),
        F.sum(F.least("size", F.lit(start))).alias("starts"),
        F.percentile_approx(place, CALIBRATION_SHARE).alias("low"),
    )
    draws = {}
    for lang, texts, whole, starts, low in sizes.collect():
        share = training_bytes / starts
        if share < 1:
            draws[lang] = [share, share * CALIBRATION_SHARE, float(start)]
        else:  # all texts; a single one is for fitting
            draws[lang] = [1.0, low if texts > 1 else -1.0, float(whole if whole <= training_bytes else max(start, training_bytes // texts))]
    if not draws:
        return LanguageModels([], {})
    draw = F.create_map(*[F.lit(x) for item in draws.items() for x in item])[F.col("lang")]
    words_only = F.regexp_replace("text", NON_LETTERS_PATTERN, " ")
    sample = labelled.where(place < draw[0]).select("lang", F.left(words_only, draw[2].cast("int")).alias("text"), (place <= draw[1]).alias("held_back")).distinct()

    word = F.explode(F.split(F.lower("text"), NON_LETTERS_PATTERN)).alias("word")
    counted = sample.where("NOT held_back").select("lang", word).where("word != ''").groupBy("lang", "word").count().toArrow()
    words = {}
    for lang in sorted(draws):
        rows = counted.filter(pa.compute.equal(counted["lang"], lang)).sort_by("word")
        words[lang] = rows["word"].to_pylist(), rows["count"].to_numpy()
    models = LanguageModels(list(words), words)

    scored = _scored(labelled.sparkSession.sparkContext.broadcast(models))
    trial = sample.where("held_back").select("lang", scored("text").alias("s")).where("lang = s.lang_pred").select("s.*").toArrow()
    for i, lang in enumerate(models.languages):
        rows = trial.filter(pa.compute.equal(trial["lang_pred"], lang))
        if len(rows):
            bits, chars = rows["bits"].to_numpy(), rows["n_chars"].to_numpy()
            models.means[i] = np.average(bits, weights=chars)
            models.limits[i] = np.quantile(models.shrunk(bits, chars, np.full(len(bits), i)), 1 - REJECTED_SHARE) + MARGIN
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` (confidence from 0 to 1), ``bits`` (per
    character) and ``rejected`` to the documents, from ``text`` alone.

    Texts without letters, nulls included, get the language ``und`` and score 0,
    and are rejected. Models without languages give every text ``und`` and score
    0, but have no limit to reject a text with letters by. Columns of these names
    are replaced; the others stay.
    """
    added = ("lang_pred", "score", "bits", "rejected")
    kept = [c for c in docs.columns if c.lower() not in (*added, "scored")]
    blank = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not models.languages:
        nothing = [F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits")]
        return docs.select(*kept, *nothing, blank.alias("rejected"))
    scored = _scored(docs.sparkSession.sparkContext.broadcast(models))
    return docs.select(*kept, scored("text").alias("scored"), blank.alias("bits")).select(
        *kept,
        F.when(F.col("bits"), UNKNOWN).otherwise(F.col("scored.lang_pred")).alias("lang_pred"),
        F.when(F.col("bits"), 0.0).otherwise(F.col("scored.score")).alias("score"),
        F.when(~F.col("bits"), F.col("scored.bits")).alias("bits"),
        (F.col("bits") | F.col("scored.rejected")).alias("rejected"),
    )
