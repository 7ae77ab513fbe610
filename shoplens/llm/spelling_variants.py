"""Group the spelling variants of words: each word finds the far more frequent
word that it is probably a misspelling of.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A block of words has a bit-sliced position index: for each position
and letter, a bitset of the words that have this letter there. A query word is
matched with 64 words at a time: going through its letters, one bitset keeps the
words without an error so far, and three more those with exactly one, by how far
the error has shifted their positions.

Words needn't meet in every block. With one error, either the first or the last
half of a word stays as it is, so words are dealt into blocks by their halves. A
half that very many words share fills several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
TIMES = 10
BLOCK_WORDS = 4096
QUERIES = 512


def document_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word): a row for each run of at least ``LEAST_LETTERS`` Latin
    letters in ``text``, with A-Z in lower case. Null texts have none."""
    run = F.explode(F.expr(rf"regexp_extract_all(text, '[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}', 0)")).alias("word")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", capitals, capitals.lower()))
    return docs.select("doc_id", run).select("doc_id", folded.alias("word"))


def _one_error(index: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """For each query, a bitset of the indexed words with exactly one error.
    ``index`` has the axes position, letter and 64 words; words and queries end
    in at least one blank, which counts as a letter."""
    exact = np.full((len(queries), index.shape[2]), ~np.uint64(0))
    replaced, longer, shorter = (np.zeros_like(exact) for _ in range(3))
    for i, letter in enumerate(queries.T):
        here = index[i, letter]
        replaced = (replaced & here) | (exact & ~here)
        shorter = exact | (shorter & index[i - 1, letter] if i else shorter)
        if i + 1 < len(index):
            longer = (longer | exact) & index[i + 1, letter]
        exact = exact & here
    return (replaced | longer | shorter) & ~exact


def _near_words(block: pa.Table) -> pa.Table:
    """The number of near words in the block, and the most frequent of them, for
    each of its words that has any."""
    size = block["size"][0].as_py()
    half = (size - 1) // 2
    spelled = np.array([word.encode("latin-1") for word in block["word"].to_pylist()], f"S{size + 1}")
    alphabet, letters = np.unique(spelled.view(np.uint8), return_inverse=True)
    letters = letters.reshape(len(spelled), size + 1)
    length, part, n = (block[c].to_numpy() for c in ("length", "part", "n"))
    at_start = block["at_start"].to_numpy()

    members = np.flatnonzero(block["indexed"].to_numpy())
    slots = np.zeros((size + 1, len(alphabet), -(-len(members) // 64) * 64), bool)
    slots[np.arange(size + 1)[:, None], letters[members].T, np.arange(len(members))] = True
    index = np.packbits(slots, axis=2, bitorder="little").view("<u8")

    queries, words = [], []
    for low in range(0, len(letters), QUERIES):
        found = _one_error(index, letters[low : low + QUERIES])
        query, group = np.nonzero(found)
        row, bit = np.nonzero(np.unpackbits(found[query, group].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        queries.append(low + query[row])
        words.append(members[group[row] * 64 + bit])
    query, word = np.concatenate(queries), np.concatenate(words)
    # A pair may meet in several blocks. It counts where both have this half and
    # the longer word this size; at their ends only if they start differently.
    counts = (part[query] == part[word]) & (np.maximum(length[query], length[word]) == size)
    counts &= at_start[query] | (letters[query, :half] != letters[word, :half]).any(axis=1)
    query, word = query[counts], word[counts]

    order = np.lexsort((spelled[word], -n[word], query))
    query, word = query[order], word[order]
    query, first, near = np.unique(query, return_index=True, return_counts=True)
    return pa.table({"word": block["word"].take(pa.array(query)), "n_near": near, "form": block["word"].take(pa.array(word[first])), "form_n": n[word[first]]})


def _near(words: DataFrame, block_words: int) -> DataFrame:
    """(word, n_near, best) of the words (word, n) that have near words; best is
    the struct (-n, word) of the most frequent, or the first of those."""
    size = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    sized = words.select("word", "n", F.length("word").alias("length"), size).withColumn("half", F.expr("int((size - 1) / 2)"))
    halves = sized.withColumn("at_start", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "part", F.xxhash64("size", "at_start", F.when(F.col("at_start"), F.left("word", "half")).otherwise(F.right("word", "half")))
    )
    # Only lengths of many words need more than one block. Those are few: they can't
    # be more than the square root of all letters, and are sent to every task.
    blocks = sized.groupBy("size").agg((F.count("*") * 2 / block_words).cast("long").alias("blocks")).where("blocks > 0")
    dealt = halves.join(F.broadcast(blocks), "size", "left").withColumn("block", F.pmod("part", F.coalesce("blocks", F.lit(0)) + 1))
    # Blocks with a very common half are split: a word is indexed in one piece and looks into all.
    pieces = dealt.groupBy("size", "block").agg((F.count("*") / (2 * block_words)).cast("long").alias("last"))
    split = dealt.join(pieces, ["size", "block"]).withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    split = split.withColumn("indexed", F.pmod(F.xxhash64("word"), F.col("last") + 1) == F.col("piece")).drop("half", "blocks", "last")
    found = split.groupBy("size", "block", "piece").applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), F.col("form").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """(word, root) for links (word, form, form_n) to other words: the last word
    that can be reached. Each round doubles the steps taken, and each step leads
    to a word at least ``TIMES`` as frequent, so that few rounds are enough."""
    most = links.agg(F.max("form_n")).first()[0] or 1
    steps, reach = 1, links.select("word", F.col("form").alias("root"))
    while LEAST_COUNT * TIMES**steps <= most:
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reach = reach.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps *= 2
    return reach


def spelling_variants(words: DataFrame, *, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per distinct word with its frequent form.

    ``words`` has a row for each occurrence of a ``word``; other columns are
    ignored. Words of fewer than ``LEAST_LETTERS`` letters or ``LEAST_COUNT``
    occurrences, and nulls, are left out. Letters must lie in U+0001 to U+00FF.
    Words may have any length.

    Returns ``word``, ``form`` (its most frequent near word, the first in code-point
    order among equals, if it is at least ``TIMES`` as frequent, else null),
    ``root`` (the end of the chain of forms, the word itself if it has none),
    ``n``, ``n_near`` (number of near words) and ``form_n``. An empty table gives
    an empty result.
    """
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    counted = stored(counted, "words")
    form_n = -F.col("best.minus_n")
    formed = F.when(form_n >= TIMES * F.col("n"), F.struct(F.col("best.word").alias("form"), form_n.alias("form_n")))
    joined = counted.join(_near(counted, block_words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("to"))
    forms = stored(joined.select("word", "to.form", "n", "n_near", "to.form_n"), "forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
