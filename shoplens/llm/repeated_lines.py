"""Remove passages of lines that an earlier document, or an earlier place, holds.

Texts are cut into chunks of lines by content: a rolling hash over the hashes of
neighbouring lines decides where a chunk ends. So a passage is cut alike wherever
it stands, however many lines precede it, and chunks of several lines that repeat
have equal hashes. Passages also reach beyond such chunks, and short ones hold no
whole chunk. So what no repeated chunk covers is looked up again by the smallest
chunks there are, every two neighbouring lines, and by single long lines.

All of this works on line hashes, which are small. Only then are texts read again,
and a passage is removed where its bytes equal those of its first place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.wordhash import BASE, LINE_FEED, WHITE_SPACE, column_bytes, mix, portions, span_hashes, word_spans

LONG_LINE = 50
LEAST_WORDS = 10
#: One in so many places between lines ends a chunk.
CHUNK_LINES = 4
PLACE = ("doc_id", "row_key", "line", "lines")


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each text's non-empty lines, and which of them are long."""
    for batch in batches:
        for low, high in portions(batch["text"]):
            data, bounds = column_bytes(batch["text"][low:high])
            begin, end = word_spans(data, bounds, LINE_FEED)
            words, _ = word_spans(data, bounds, WHITE_SPACE)
            long = np.searchsorted(words, end) - np.searchsorted(words, begin) > LONG_LINE
            first = pa.array(np.searchsorted(begin, bounds).astype(np.int32))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"][low:high],
                    "row_key": batch["row_key"][low:high],
                    "hashes": pa.ListArray.from_arrays(first, pa.array(span_hashes(data, begin, end, fold_case=False).view(np.int64))),
                    "long": pa.ListArray.from_arrays(first, pa.array(long)),
                }
            )


def _located(batch: pa.RecordBatch, hashes: np.ndarray, first: np.ndarray, start: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
    """Places of passages, which have ``lines`` lines from ``start`` in the batch."""
    within = np.arange(lines.sum()) - np.repeat(np.cumsum(lines) - lines, lines)
    ordered = mix(hashes[np.repeat(start, lines) + within] ^ mix(within.astype(np.uint64) + np.uint64(1)))
    total = np.add.reduceat(ordered, np.cumsum(lines) - lines) if len(lines) else hashes[:0]
    owner = np.searchsorted(first, start, "right") - 1
    rows = pa.array(owner)
    columns = {"doc_id": batch["doc_id"].take(rows), "row_key": batch["row_key"].take(rows), "line": start - first[owner], "lines": lines, "passage": mix(total).view(np.int64)}
    return pa.RecordBatch.from_pydict(columns)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column, and the index of each row's first entry."""
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content-defined chunks of several lines."""
    for batch in batches:
        hashes, first = _flat(batch["hashes"])
        hashes = hashes.view(np.uint64)
        rolling = mix(hashes[:-1] * np.uint64(BASE) + hashes[1:])  # of each line and the next
        ends = np.zeros(len(hashes) + 1, bool)
        ends[2:][: len(rolling)] = rolling % np.uint64(CHUNK_LINES) == 0
        ends[first] = True
        edges = np.flatnonzero(ends)
        start, lines = edges[:-1], np.diff(edges)
        yield _located(batch, hashes, first, start[lines > 1], lines[lines > 1])


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring lines, and long lines, outside the ``covered`` ones."""
    for batch in batches:
        (hashes, first), (long, _), (covered, of) = (_flat(batch[c]) for c in ("hashes", "long", "covered"))
        free = np.ones(len(hashes), bool)
        free[covered + np.repeat(first[:-1], np.diff(of))] = False
        same_text = np.ones(max(len(hashes) - 1, 0), bool)
        same_text[first[(first > 0) & (first < len(hashes))] - 1] = False
        pairs, single = np.flatnonzero(same_text & (free[:-1] | free[1:])), np.flatnonzero(long.astype(bool) & free)
        start, lines = np.concatenate([pairs, single]), np.repeat([2, 1], [len(pairs), len(single)])
        yield _located(batch, hashes.view(np.uint64), first, start, lines)


def _copies(passages: DataFrame) -> DataFrame:
    """The places of each passage after its ``first``."""
    place = F.struct(*PLACE)
    firsts = passages.groupBy("passage").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    return passages.join(firsts.drop("last"), "passage").where(place != F.col("first"))


def _texts_of_lines(text: str) -> list[bytes]:
    return [line for line in text.encode().split(b"\n") if line]


def _first_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted passages."""
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            lines = _texts_of_lines(text.as_py())
            rows = wanted.as_py()
            found = [b"\n".join(lines[row["line"] : row["line"] + row["lines"]]) for row in rows]
            yield pa.RecordBatch.from_pydict({"passage": [row["passage"] for row in rows], "bytes": pa.array(found, pa.binary())})


def _cut(least_words: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def repeated(text: str, copies: list[dict]) -> np.ndarray:
        """Which lines stand in a passage that equals its first place."""
        lines = _texts_of_lines(text)
        found = np.zeros(len(lines), bool)
        for copy in copies:
            at = slice(copy["line"], copy["line"] + copy["lines"])
            if b"\n".join(lines[at]) == copy["bytes"]:
                found[at] = True
        return found

    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        """The texts without those lines and the line feeds after them."""
        left, removed = [], []
        for text, passages in zip(texts.to_pylist(), copies, strict=True):
            if text is None or not passages.is_valid:
                left.append(text)
                removed.append(0)
                continue
            gone = repeated(text, passages.as_py())
            data, bounds = column_bytes(pa.array([text]))
            begin, end = word_spans(data, bounds, LINE_FEED)
            words, _ = word_spans(data, bounds, WHITE_SPACE)
            changes = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            runs = [(i, j) for i, j in changes.reshape(-1, 2) if np.searchsorted(words, end[j - 1]) - np.searchsorted(words, begin[i]) >= least_words]
            stays = np.ones(len(begin) + 1, bool)  # the first part is what precedes all lines
            for i, j in runs:
                stays[i + 1 : j + 1] = False
            left.append(data[np.repeat(stays, np.diff(np.concatenate([[0], begin, [len(data)]])))].tobytes().decode())
            removed.append(len(runs))
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(removed, pa.int64())], ["text", "removed"])

    return cut


def remove_repeated_lines(docs: DataFrame, *, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with shorter ``text``, and ``chunks_removed``, the number of
    runs of lines that are gone.

    A line is repeated if it stands in a passage of two or more lines, or is a line
    of over ``LONG_LINE`` words, that has an earlier place. A run of repeated lines
    goes if it has at least ``least_words`` words, so that closing brackets and other
    small change stay. Its lines needn't all come from the same place. Empty lines
    don't count as lines.

    Reads ``doc_id`` and ``text``, of any length; other columns stay, those named
    like a new one are replaced. The first place is in the document of the least
    doc_id (null before all), so a document can lose all its lines to an earlier
    one. Rows with equal doc_id and text are one document and are cut alike. Null
    texts stay null. An empty table gives an empty result.
    """
    own = ("row_key", "copies", "chunks_removed")
    kept = [c for c in docs.columns if c.lower() not in own]
    docs = docs.select(*kept, F.xxhash64("doc_id", "text").alias("row_key"))
    texts = docs.select("doc_id", "row_key", "text")
    id_type = dict(docs.dtypes)["doc_id"]
    located = f"doc_id {id_type}, row_key long, line long, lines long, passage long"

    lines = stored(texts.mapInArrow(_line_hashes, f"doc_id {id_type}, row_key long, hashes array<long>, long array<boolean>"), "line-hashes")
    chunks = stored(_copies(lines.select("doc_id", "row_key", "hashes").mapInArrow(_chunks, located)), "repeated-chunks")
    every_line = F.flatten(F.collect_list(F.sequence("line", F.col("line") + F.col("lines") - 1)))
    covered = chunks.groupBy("row_key").agg(every_line.alias("covered"))
    rest = stored(_copies(lines.join(covered, "row_key", "left").select("doc_id", "row_key", "hashes", "long", "covered").mapInArrow(_rest, located)), "repeated-pairs")

    copies = chunks.unionByName(rest)
    wanted = copies.select("first.row_key", F.struct("passage", "first.line", "first.lines").alias("place")).distinct()
    wanted = stored(wanted.groupBy("row_key").agg(F.collect_list("place").alias("wanted")), "first-places")
    # All columns, like in the last join: so Spark deals the documents once for both.
    firsts = docs.join(wanted, "row_key").select(*kept, "wanted").mapInArrow(_first_texts, "passage long, bytes binary").groupBy("passage").agg(F.min("bytes").alias("bytes"))
    confirmed = copies.join(firsts, "passage").groupBy("row_key").agg(F.collect_list(F.struct("line", "lines", "bytes")).alias("copies"))
    joined = docs.join(confirmed, "row_key", "left").withColumn("cut", F.arrow_udf(_cut(least_words), "struct<text:string,removed:long>")("text", "copies"))
    return joined.select(*[F.col("cut.text").alias("text") if c.lower() == "text" else c for c in kept], F.col("cut.removed").alias("chunks_removed"))
