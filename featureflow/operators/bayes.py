"""Multinomial naive Bayes over words, as grouped counts and a matrix product.

The model is two tables, one row per label and one per (label, word) seen in
training; neither words nor labels are gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.functions.text import term_frequencies
from featureflow.operators.label_scores import best_labels
from featureflow.session import cut_lineage

#: Stand for the prior and the size of a label among the hashes of words.
PRIOR, SIZE = (1 << 62) + 1, (1 << 62) + 2


def classify(train: DataFrame, test: DataFrame, label: str, key: str, smoothing: float = 1.0) -> DataFrame:
    """``<key>, <label>``: the most likely label of each row of ``test``.

    Both tables have an array column ``words``; ``key`` is unique in ``test``.
    With c uses of a word among the n words of a label and v distinct training
    words, a word adds log((c + s) / (n + s v)); words never seen in training
    add nothing. Equal scores go to the smallest label.

    A score is a sum over words: those of the row, one for the label's prior and
    one, used as often as the row has words, for the size of the label. So the
    scores are a product of two matrices, taken in blocks.
    """
    spark = train.sparkSession
    pairs = train.select(label, F.inline(term_frequencies(F.col("words")))).groupBy(label, F.xxhash64("term").alias("word")).agg(F.sum("tf").alias("c"))
    pairs = cut_lineage(spark, pairs)
    vocabulary = pairs.select("word").distinct()
    v, n_rows = vocabulary.count(), train.count()
    floor = F.log(F.lit(smoothing))
    labels = train.groupBy(label).agg(F.count(F.lit(1)).alias("_rows")).join(
        pairs.groupBy(label).agg(F.sum("c").alias("_n")), label, "left").select(label, F.inline(F.array(
            F.struct(F.lit(PRIOR).alias("word"), F.log(F.col("_rows") / F.lit(float(n_rows))).alias("weight")),
            F.struct(F.lit(SIZE).alias("word"), (floor - F.log(F.coalesce("_n", F.lit(0)) + F.lit(smoothing * max(v, 1)))).alias("weight")))))
    gains = pairs.select(label, "word", (F.log(F.col("c") + F.lit(smoothing)) - floor).alias("weight"))
    weights = cut_lineage(spark, gains.unionByName(labels).withColumnRenamed(label, "label"))

    uses = test.select(F.col(key).alias("text"), F.explode_outer(term_frequencies(F.col("words"))).alias("_use")).select(
        "text", F.xxhash64("_use.term").alias("word"), F.col("_use.tf").cast("double").alias("tf"))
    known = uses.join(vocabulary.withColumn("_known", F.lit(True)), "word", "left").groupBy("text").agg(
        F.collect_list(F.when(F.col("_known") & F.col("tf").isNotNull(), F.struct("word", "tf"))).alias("found"))
    size = F.aggregate("found.tf", F.lit(0.0), lambda total, tf: total + tf)
    texts = cut_lineage(spark, known.select(
        "text", F.concat("found.word", F.array(F.lit(PRIOR), F.lit(SIZE))).alias("words"), F.concat("found.tf", F.array(F.lit(1.0), size)).alias("uses")))

    best_first = F.struct(F.round(-F.col("score"), 9), F.col("label"))
    return best_labels(texts, weights, 1).groupBy(F.col("text").alias(key)).agg(F.min_by("label", best_first).alias(label))
