"""Connected components of a link table, without gathering links anywhere.

Alternating star steps: every node hands its larger neighbours to its smallest
neighbour, then its smaller ones. The number of links never grows, and in a
few steps each component is a star around its smallest node. Minima are
combined before the shuffle, and the joins are plain equi-joins whose large
keys Spark splits, so one node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import cut_lineage


def _hand_over(pairs: DataFrame) -> DataFrame:
    """``a, b`` rows (b linked to a) to ``b -> smallest of a and its links``."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("_m")).select(
        F.col("a").alias("_a"), F.least("a", "_m").alias("_m"))
    return pairs.join(smallest, F.col("a") == F.col("_a")).select("a", "b", "_m")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``),
    component being the smallest node reachable. Nodes without links to others
    do not appear; links with a null end are ignored."""
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(spark, edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hand_over(both).where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        small = _hand_over(large)
        edges = small.select(F.explode(F.array(F.struct(F.col("a"), F.col("_m").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("_m").alias("b")))).alias("e"))
        edges = cut_lineage(spark, edges.select("e.*").where("a != b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
