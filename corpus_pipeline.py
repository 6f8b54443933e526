"""From raw documents to tokens: known languages only, one of each group of near-duplicates, no benchmark items, no
personal data, encoded and decoded again.

Each stage takes the documents its predecessor kept and returns a DataFrame that
is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm import bpe, decontamination, language, personal_data, simhash
from pingtrail.session import written_once

# A text whose bytes speak for its language with less than this share on average is taken for no language at all.
MIN_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that look like none of the languages of the corpus."""
    # Ids can be missing or repeated, so a document is known by its id and its text.
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    found = language.identify_languages(keyed, language.train_network(docs.filter(~language.held_out())), id_col="key")
    rejected = found.filter((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)) \
        .select("doc_id.*")
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"])
                     & (F.xxhash64(docs["text"]) == rejected["text_hash"]), "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    return bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("personal data", no_personal_data),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents after all stages, as tokens."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written_once(stage(spark, docs, sf_dir), "stage")
    return docs
