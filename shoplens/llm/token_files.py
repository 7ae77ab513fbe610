"""Token counts of the documents in flat token files.

Such a file is an array of token ids without an index; a separator id ends each
document. Files are cut into blocks that tasks search in parallel for the
separator. A document may span blocks: a prefix scan over one row per block
tells each block where the document that it begins with has started.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

BLOCK_TOKENS = 4 << 20
#: Tasks that search at most; each takes its share of the blocks.
TASKS = 10_000


def _search(separator: int, kind: np.dtype, block_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, tokens in zip(*(batch[c].to_pylist() for c in ("path", "block", "tokens")), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                start = block * block_tokens
                stop = min(start + block_tokens, tokens)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at((stop - start) * kind.itemsize, start * kind.itemsize), kind)
                ends = np.flatnonzero(ids == separator) + start
                if stop == tokens and ids[-1] != separator:
                    ends = np.append(ends, tokens)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"]
                )

    return search


def count_tokens(spark: SparkSession, folder: str, separator: int, *, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files in ``folder``: ``path``, ``document``
    (its number in the file, from 0), ``first_token`` and ``n_tokens``, without
    the separator.

    ``kind`` is the NumPy type of an id. Separators in a row enclose documents of
    no tokens. Tokens after the last separator are a document too. Empty files
    have no documents. Files whose size isn't a multiple of an id's are refused.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    odd = F.raise_error(F.concat(F.lit("incomplete token id at the end of "), F.col("path"))).cast("long")
    files = files.select("path", F.when(F.col("length") % width == 0, F.floor(F.col("length") / width)).otherwise(odd).alias("tokens"))
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    tasks = max(1, min(blocks.count(), TASKS))
    found = stored(
        blocks.repartition(tasks, "path", "block").mapInArrow(_search(separator, np.dtype(kind), block_tokens), "path string, block long, ends array<long>"),
        "document-ends",
    )

    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    heads = found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.last("last", True).over(before), F.lit(-1)).alias("end_before")
    )
    ends = found.join(heads, ["path", "block"]).select("path", "documents", F.col("end_before"), "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(F.col("end_before")) + 1
    return ends.select("path", (F.col("documents") + F.col("i")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"))
