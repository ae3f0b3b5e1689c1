"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are laid out on a
line, each as long as its expected number of copies; one random offset shifts
a ruler of unit marks along that line, and a document is taken once for every
mark inside its stretch. Copies therefore differ from their expectation by
less than one, and because documents are laid out by size, the words taken
differ from the target by about the size of one document.

The line is never built in one task: positions are the sum of an offset per
(source, size), an offset per shard of such a group, and a row number within
the shard, so a source or a size that holds most rows is still spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.common import documents, free_name, word_count

#: Shards of the documents of one source that have the same size.
SHARDS = 256


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """``source, source_size, target`` per source, from ``source, size`` rows.

    Sources in code point order, null last, take the ``weights`` in turn.
    Together they receive ``total_share`` of all words, split by weight; no
    target exceeds ``max_repeat`` times the source's own size, and what is cut
    off goes to the others by weight until none is above.

    With sources ordered by (cap / weight), the capped ones come first, so one
    running sum finds the common level. That table has one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    weighted = per_source.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("_w"),
        (F.col("source_size") * F.lit(float(max_repeat))).alias("_cap"),
    )
    before = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    levelled = weighted.select(
        "*",
        (F.sum("source_size").over(everything) * F.lit(float(total_share))
         - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))).alias("_left"),
        (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))).alias("_w_left"),
    ).withColumn("_level", F.col("_left") / F.col("_w_left"))
    # The first source whose cap is not reached sets the level for itself and all after it.
    level = F.max(F.when(F.col("_cap") >= F.col("_level") * F.col("_w"), F.col("_level"))).over(everything)
    return levelled.select("source", "source_size",
                           F.least("_cap", F.coalesce(level * F.col("_w"), F.col("_cap"))).alias("target"))


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
        max_repeat: float = 2.0, least_repeat: float = 0.0, seed: int = 17, order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``docs`` with ``size, source_size, target, copies``: how often the mix
    takes each document. ``docs`` needs a ``source`` column (null is a source
    of its own); ``size`` is a non-negative whole number.

    With ``least_repeat`` no document is expected fewer times than that, even
    where its source is above its target.

    The random offset depends on ``seed`` and the source alone and ties break
    by ``order_by``, so a rerun gives the same mix. Documents of a source
    without any words are taken once. Rows that are equal in ``order_by`` are
    interchangeable. An empty table gives an empty result. Columns of ``docs``
    that are named like a result give way to it; any other name is free.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in order_by]), F.lit(SHARDS)).cast("int")
    carried = {c: f"own_{k}" for k, c in enumerate(own)}  # own names may be those of columns below
    rows = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in carried.items()], "source", size.cast("bigint").alias("size"), shard.alias("_shard"))
    small = docs.select("source", size.cast("bigint").alias("size"), shard.alias("_shard"))

    per_shard = small.groupBy("source", "size", "_shard").agg(F.count(F.lit(1)).alias("_n"))
    per_size = per_shard.groupBy("source", "size").agg(F.sum("_n").alias("_n"))
    targets = source_targets(per_size.select("source", (F.col("size") * F.col("_n")).alias("size")),
                             weights, total_share, max_repeat)

    def earlier(*keys: str):
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    size_start = per_size.select("source", "size", F.coalesce(
        F.sum("_n").over(earlier("source").orderBy(F.desc("size"))), F.lit(0)).alias("_size_start"))
    shard_start = per_shard.select("source", "size", "_shard", F.coalesce(
        F.sum("_n").over(earlier("source", "size").orderBy("_shard")), F.lit(0)).alias("_shard_start"))
    starts = shard_start.join(size_start, _same_source(shard_start, size_start)
                              & (shard_start["size"] == size_start["size"])).select(
        shard_start["source"], shard_start["size"], "_shard", (F.col("_size_start") + F.col("_shard_start")).alias("_start"))
    starts = starts.join(targets, _same_source(starts, targets)).select(
        starts["source"].alias("_source"), starts["size"].alias("_size"), starts["_shard"].alias("_in_shard"),
        "_start", "source_size", "target")

    in_shard = Window.partitionBy("source", "size", "_shard").orderBy(*[carried[c] for c in order_by])
    placed = rows.withColumn("_row", F.row_number().over(in_shard) - 1).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
        & (F.col("_shard") == F.col("_in_shard")))
    expected = F.when(F.col("source_size") > 0, F.greatest(F.col("target") / F.col("source_size"),
                                                           F.lit(float(least_repeat)))).otherwise(1.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull()),
                    F.lit(1 << 30)) / float(1 << 30)
    place = F.col("_start") + F.col("_row")
    copies = F.floor(offset + expected * (place + 1)) - F.floor(offset + expected * place)
    return placed.select(*[F.col(name).alias(c) for c, name in carried.items()], "size", "source_size", "target", copies.cast("bigint").alias("copies"))


def repeat_rows(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row of ``mix`` as often as it was taken."""
    copy = free_name(mixed, "copy")
    return mixed.where(F.col("copies") > 0).select(
        *columns, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias(copy)).select(*columns)


def mixed_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document of ``documents``."""
    mixed = mix(documents(spark, data_dir).select("doc_id", "source", "text"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
