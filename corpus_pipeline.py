"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents it keeps, with the columns of documents; the last one adds each
document's shard and slot. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import decontaminate, language, mixing, sharding, simhash
from stratolake.llm.documents import add_places, drop_found, keep_once, packed, repeat_found, text_key
from stratolake.session import fresh_dir
from stratolake.sources.tables import read_table

# Below this share of known n-grams a text is in none of the learned languages.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that look like none of the labelled languages."""
    found = packed(docs, language.predict(language.learn_filters(docs)).alias("_found"))
    return found.where((F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).select("_doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_once(docs, simhash.first_of_each(simhash.near_duplicates(docs)))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_found(docs, decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce sources, twice at most; every document stays."""
    return repeat_found(docs, mixing.mix_sources(docs))


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot: equally large shards that hold equal texts together."""
    rows = docs.select("doc_id", text_key().alias("text_key"))
    return add_places(docs, sharding.assign_shards(rows, F.col("text_key")))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixture", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
