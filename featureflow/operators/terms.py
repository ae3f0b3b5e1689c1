"""Word statistics over cleaned text: word counts, TF-IDF, hashed term
frequencies. Per-row term counts are computed inside each row (sort and
run-length count), so only (term, count) pairs are shuffled."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.functions.text import term_frequencies, words_of
from featureflow.session import cut_lineage


def word_counts(df: DataFrame, clean_col: str) -> DataFrame:
    """``word, n_uses, n_rows`` over all rows (repeats included)."""
    per_row = df.select(F.inline(term_frequencies(words_of(clean_col))))
    return per_row.groupBy(F.col("term").alias("word")).agg(
        F.sum("tf").cast("bigint").alias("n_uses"), F.count(F.lit(1)).alias("n_rows")
    )


def term_rows(df: DataFrame, id_col: str, clean_col: str) -> DataFrame:
    """(id, term, tf): one row per document row and distinct term."""
    return df.select(id_col, F.inline(term_frequencies(words_of(clean_col))))


def tf_idf(df: DataFrame, id_col: str, clean_col: str) -> DataFrame:
    """``id, term, tf, idf, tf_idf`` with idf = ln((N + 1) / (df + 1)).

    Document frequencies are one aggregation by term; they join back on
    term, a join whose hot terms adaptive execution splits.
    """
    n_docs = df.count()
    # Stored once: frequencies and weights both read these rows, and cleaning text is the costly part.
    terms = cut_lineage(df.sparkSession, term_rows(df, id_col, clean_col))
    doc_freq = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0))
    weighted = terms.join(doc_freq, "term").withColumn("idf", idf)
    return weighted.select(id_col, "term", F.col("tf").cast("bigint").alias("tf"), "idf",
                           (F.col("tf") * F.col("idf")).alias("tf_idf"))


def sparse_entries(vector_col: str) -> "F.Column":
    """Index/value pairs of an ml vector column as an array of structs."""
    v = F.unwrap_udt(vector_col)
    dense_idx = F.sequence(F.lit(0), F.size(v["values"]) - 1)
    idx = F.when(v["type"] == 0, v["indices"]).otherwise(dense_idx)
    return F.arrays_zip(idx.alias("index"), v["values"].alias("value"))


def hashed_term_counts(df: DataFrame, id_col: str, clean_col: str, num_features: int) -> DataFrame:
    """``id, term_index, count`` from Spark's HashingTF (32-bit MurmurHash3,
    seed 42, of the UTF-8 bytes, non-negative modulo ``num_features``)."""
    words = df.select(id_col, words_of(clean_col).alias("_words"))
    hashed = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features).transform(words)
    entries = hashed.select(id_col, F.inline(sparse_entries("_tf")))
    return entries.where(F.col("value") != 0).select(
        id_col, F.col("index").alias("term_index"), F.col("value").cast("bigint").alias("count")
    )
