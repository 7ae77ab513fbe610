"""From raw documents to shuffled shards of training text.

Five stages, each a function of (spark, docs, data_dir) on all documents that the
stage before has kept:

1. ``identify_language`` drops texts that no language model describes,
2. ``drop_near_duplicates`` keeps one document of each group,
3. ``drop_benchmark_passages`` drops documents that repeat benchmark items,
4. ``mix_sources`` repeats and leaves out documents until each source has its
   weight,
5. ``shuffle_shards`` puts every document into a random place of a shard.

``run`` applies them to the ``documents`` table of a folder. Each stage's result
is written to the shared checkpoint folder, so a lost executor costs a stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, language_models, mixing, near_duplicates, sharding
from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table

SHARDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    models = language_models.fit_language_models(docs)
    return language_models.identify_languages(docs, models).where("NOT rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    kept = near_duplicates.near_duplicates(docs).where("kept").select("row_key").distinct()
    # Repeated rows have equal keys, and one of them stays.
    keyed = docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "text_key": F.xxhash64("text")})
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key", "text_key"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark")).where("contaminated")
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(found.select("row_key"), "row_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).where("repeats > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).select(*docs.columns)


def shuffle_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sharding.shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shuffle_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
