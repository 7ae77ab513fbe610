"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, with
the operator's full output condensed to counts and digests that are easy to
compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import chat, context_trees, decontamination, language_models, lexical_search, mixing, near_duplicates, quality, repeated_lines, secrets, sharding
from shoplens.sources.tables import read_table

SHARDS = 8


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document; the digest covers those that stand alone."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    alone = [kind.name for kind in secrets.KINDS if not kind.weak]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, alone),
        _digest(listed(F.filter("secrets", lambda s: s["kind"].isin(alone)))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. A third of the documents, picked by their
    id, is held out: the models learn from the others' ``lang``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False)))
    models = language_models.fit_language_models(docs.where("NOT held_out"))
    return language_models.identify_languages(docs.drop("lang"), models).drop("text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "chunks_removed", F.length("text").cast("long").alias("n_chars"), _digest(F.coalesce("text", F.lit(""))).alias("text_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, votes and verdict of every document."""
    return quality.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say when they are read back: all turns,
    and the text that a model learns to write."""
    whole = F.array_join("segments.text", "").alias("formatted")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescaped(s["text"])), "").alias("loss")
    read = chat.format_conversations(turns).select("conv_id", "valid", whole, loss).select("*", chat.read_back(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(said).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents")).drop("row_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a corpus shuffled into eight shards."""
    shuffled = sharding.shuffle_into_shards(read_table(spark, data_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shuffled.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how much of it they are."""
    found = decontamination.benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.concat_ws(",", "items")).alias("items_sha256"),
        "contaminated",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are lexically nearest to every benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely language models find every document. A fifth of the documents,
    picked by their id, is held out: the models learn from the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    learned = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 1, F.lit(True))
    scored = context_trees.score_texts(docs.withColumn("learned", learned))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
