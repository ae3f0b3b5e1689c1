"""Labels for texts from an inverted index of words.

Each word votes for the labels it was seen with, by how often they came along
and how rare the word is; a text's labels are those with the most votes. All
votes of a text are added up, in blocks of texts and labels.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureflow.operators.label_scores import best_labels
from featureflow.session import cut_lineage

#: Labels of a text that each block of labels puts forward, or as many as asked
#: for if these are more; spare ones settle ties after rounding.
STRONGEST = 8
#: Rows that every word's votes are diluted by, so that a word seen once proves little.
DOUBT = 2.0


class TagIndex(NamedTuple):
    votes: DataFrame  # word, tag, vote
    frequent: list[str]  # the most frequent tags, for texts that say nothing


def fit_tag_index(train: DataFrame, k: int = 3) -> TagIndex:
    """The index of ``train``, rows with arrays ``words`` and ``tags``. Words
    and tags count once per row; rows without tags teach nothing."""
    spark = train.sparkSession
    rows = train.select(F.array_distinct("words").alias("words"), F.array_distinct("tags").alias("tags")).where(F.size("tags") > 0)
    rows = cut_lineage(spark, rows)
    n = rows.count()
    words = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    both = rows.select("words", F.explode("tags").alias("tag")).select("tag", F.explode("words").alias("word")).groupBy("word", "tag").agg(
        F.count(F.lit(1)).alias("n_both"))
    rarity = F.log(F.lit(n + 1.0) / (F.col("n_word") + 1.0))
    votes = both.join(words, "word").select("word", "tag", (rarity * F.col("n_both") / (F.col("n_word") + DOUBT)).alias("vote"))
    votes = cut_lineage(spark, votes.where("vote > 0"))
    frequent = rows.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "tag").limit(k)
    return TagIndex(votes, [r["tag"] for r in frequent.collect()])


def suggest_tags(index: TagIndex, texts: DataFrame, key: str, k: int = 3) -> DataFrame:
    """``<key>, rank, tag, score``: the ``k`` labels with the most votes of the
    text's distinct ``words``, equal scores by label. ``key`` is unique. Texts
    with votes for fewer labels are filled up with the most frequent ones."""
    words = F.coalesce(F.array_distinct("words"), F.array().cast("array<string>"))
    asked = texts.select(F.col(key).alias("text"), F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    asked = cut_lineage(texts.sparkSession, asked.withColumn("uses", F.transform("words", lambda w: F.lit(1.0))))
    votes = index.votes.select(F.col("tag").alias("label"), F.xxhash64("word").alias("word"), F.col("vote").alias("weight"))
    found = best_labels(asked, votes, max(k, STRONGEST)).where("score > 0").select(
        F.col("text").alias("_text"), F.col("label").alias("tag"), F.col("score").alias("vote"))
    fill = texts.select(F.col(key).alias("_text"), F.explode(F.lit(index.frequent).cast("array<string>")).alias("tag")).withColumn("vote", F.lit(0.0))
    filling = F.array_position(F.lit(index.frequent).cast("array<string>"), F.col("tag"))
    # A frequent tag that was not put forward may only fill a gap, without votes.
    scores = found.unionByName(fill).groupBy("_text", "tag").agg(F.round(F.sum("vote"), 9).alias("score"))
    order = Window.partitionBy("_text").orderBy(F.desc("score"), F.when(F.col("score") == 0, filling), "tag")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("_text").alias(key), "rank", "tag", "score")
