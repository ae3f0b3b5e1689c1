"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and writes its result as Parquet
before the next one reads it. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm import mixing, ngram_join, packing, quality, suffix_dedup
from featureflow.llm.common import documents, tokenizer_path, word_count
from featureflow.session import load_table, run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    judged = quality.classify(docs, load_table(spark, data_dir, "labels"))
    return judged.where(~F.col("rejected")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents without words left go."""
    cut = suffix_dedup.cut_documents(docs).where(word_count(F.col("text")) > 0)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the documents of each source as often as its target asks for:
    those of small sources repeat, and large ones give only a part."""
    return mixing.repeat_rows(mixing.mix(docs, word_count(F.col("text"))), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of related text."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = documents(spark, data_dir), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
