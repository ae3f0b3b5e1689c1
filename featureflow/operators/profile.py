"""Outcome profiles, value counts, histograms and data-quality counts.

Each profile is one aggregation: several columns are unpivoted first and
grouped together, so a multi-column profile is still one scan and one shuffle
of pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.numeric import rate


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per exact value of ``col``; NULL is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def outcome_rate(df: DataFrame, col: str | Column, label: str, positive=1, name: str | None = None,
                 ordered: bool = False) -> DataFrame:
    """Rows, positive rows and their rate (2 places) per value of ``col``.

    A group without positives keeps its row with 0 positives and rate 0.
    ``ordered`` sorts the (small) result by value, as a report would show it.
    """
    key = F.col(col) if isinstance(col, str) else col
    if name:
        key = key.alias(name)
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.lit(positive)).alias("positives"),
    )
    out = grouped.withColumn("rate", rate(F.col("positives"), F.col("n")))
    return out.orderBy(out.columns[0]) if ordered else out


def unpivot_as_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and column: ``column_name`` and its value as text."""
    projected = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    return projected.unpivot(list(keep), list(cols), "column_name", "value")


def outcome_rate_multi(df: DataFrame, cols: Sequence[str], label: str, positive=1) -> DataFrame:
    """``outcome_rate`` of several columns in one scan, keyed by column name."""
    long = unpivot_as_text(df, cols, keep=[label])
    grouped = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.lit(positive)).alias("positives"),
    )
    return grouped.withColumn("rate", rate(F.col("positives"), F.col("n")))


def nonzero_means(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """One row: mean of the non-NULL, non-zero values of each column,
    rounded half up; NULL when no value qualifies."""
    return df.agg(*[F.round(F.avg(F.when(F.col(c) != 0, F.col(c))), places).alias(f"{c}_mean") for c in cols])


def nonzero_means_long(df: DataFrame, cols: Sequence[str], places: int = 2) -> DataFrame:
    """Per column: count of non-NULL non-zero values and their rounded mean."""
    aggs = []
    for c in cols:
        nz = F.when(F.col(c) != 0, F.col(c))
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(nz).alias("n"),
                             F.round(F.avg(nz), places).alias("mean")))
    return df.agg(F.array(*aggs).alias("p")).select(F.inline("p"))


def histogram(df: DataFrame, col: str, bins: int = 50, log10: bool = False) -> DataFrame:
    """Density histogram with ``bins`` equal-width bins over [min, max].

    Bin b covers [lo + (b-1)w, lo + bw); the maximum falls in the last bin.
    Empty bins are listed. If all values are equal, all fall in bin 1 and the
    density is NULL. min, max and count are fitted first, as literals.
    ``log10`` bins the base-10 logarithm of the positive values instead, the
    usual view of a long-tailed amount such as a fare.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    if log10:
        x = F.when(x > 0, F.log10(x))
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    total, lo, hi = stats["n"], stats["lo"], stats["hi"]
    skeleton = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if not total:
        empty = T.StructType([T.StructField("bin", T.IntegerType()), T.StructField("n", T.LongType())])
        counts = spark.createDataFrame([], empty)
        width = None
    else:
        width = (hi - lo) / bins
        x = F.col("x")
        if width > 0:
            guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1
            lower = F.lit(lo) + (guess - 1) * F.lit(width)
            upper = F.lit(lo) + guess * F.lit(width)
            fixed = F.when(x < lower, guess - 1).when(x >= upper, guess + 1).otherwise(guess)
            b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
        else:
            b = F.lit(1)
        counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    w = F.lit(width).cast("double")
    out = skeleton.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo).cast("double") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.lit(lo).cast("double") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    density = F.when(w > 0, F.col("n") / (F.lit(total) * w))
    return out.withColumn("density", density)


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank strings (empty or only ASCII spaces),
    numeric zeros, and rows that exactly repeat an earlier row.

    Rows are first grouped on all columns (partial aggregation removes
    repeats before the shuffle); every count is then a weighted sum over the
    distinct rows, so the whole report is one shuffle and one global reduce.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_cnt"))
    w = F.col("_cnt")
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.sum(w).alias("_rows"), F.sum(w - 1).alias("_repeated")]
    for c in cols:
        dtype = fields[c]
        aggs.append(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).alias(f"{c}__null"))
        if isinstance(dtype, T.StringType):
            blank = F.sum(F.when(F.col(c).rlike(r"^ *\z"), w).otherwise(0))
        else:
            blank = F.lit(0).cast("bigint")
        if isinstance(dtype, T.NumericType):
            zero = F.sum(F.when(F.col(c) == 0, w).otherwise(0))
        else:
            zero = F.lit(0).cast("bigint")
        aggs += [blank.alias(f"{c}__blank"), zero.alias(f"{c}__zero")]
    totals = distinct.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("n_rows"),
            F.col(f"{c}__null").cast("bigint").alias("n_null"),
            F.col(f"{c}__blank").cast("bigint").alias("n_blank"),
            F.col(f"{c}__zero").cast("bigint").alias("n_zero"),
            F.col("_repeated").cast("bigint").alias("n_repeated"),
        )
        for c in cols
    ]
    return totals.select(F.inline(F.array(*rows)))
