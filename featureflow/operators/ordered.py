"""Exact positions and running sums over a global order, without a window
that pulls a whole group into one task.

The rows are range-partitioned on the order; each range bucket computes its
local running sum, and a tiny table of bucket totals supplies the offset of
every bucket. Work per task is bounded by the bucket size, which range
partitioning balances by sampling, so a column with millions of distinct
values still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import cut_lineage


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column],
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over the rows strictly before each
    row in ``order``, within each group of ``partition_by``.

    ``order`` must be a total order inside each group (unique keys), which
    callers obtain by aggregating first.
    """
    parts = list(partition_by)
    width = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(width, *[F.col(p) for p in parts], *order)
    # Range boundaries are sampled anew each time a plan runs, so the buckets
    # are stored before their totals and their rows are read.
    ranged = cut_lineage(df.sparkSession, ranged.withColumn("_bucket", F.spark_partition_id()))

    totals = ranged.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, "_bucket",
        *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values],
    )

    local = Window.partitionBy(*parts, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.select("*", *[F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_l_{v}") for v in values])
    joined = scanned.join(offsets, [*parts, "_bucket"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.col(f"_l_{v}")).alias(f"{v}_before") for v in values]
    )


def positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_buckets: int | None = None,
) -> DataFrame:
    """0-based position of each row in ``order`` within its group."""
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = prefix_sums(with_one, order, ["_one"], partition_by, num_buckets)
    return ranked.withColumnRenamed("_one_before", name).drop("_one")
