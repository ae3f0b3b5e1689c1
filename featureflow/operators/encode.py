"""Frequency indexes of categorical columns, as tables.

The index of a value is its 0-based rank by row count, descending, ties by
value ascending. Ranks come from a range-partitioned prefix scan, so even a
column with millions of distinct values is ranked across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.operators.ordered import positions
from featureflow.operators.profile import unpivot_as_text


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n`` for every non-NULL value of each column."""
    long = unpivot_as_text(df, cols).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, n, idx`` with idx the frequency rank as double."""
    freq = value_frequencies(df, cols)
    ranked = positions(freq, [F.col("n").desc(), F.col("value").asc()], ["column_name"], name="idx")
    return ranked.withColumn("idx", F.col("idx").cast("double"))


def index_label(df: DataFrame, label: str) -> DataFrame:
    """Adds ``label_index`` (frequency rank of the label value, as double).

    A label has few values, so their ranking is read first and becomes a
    constant of the plan: rows are mapped where they are.
    """
    ranking = {r["value"]: r["idx"] for r in frequency_index(df, [label]).select("value", "idx").collect()}
    if not ranking:
        return df.withColumn("label_index", F.lit(None).cast("double"))
    ranks = F.create_map(*[F.lit(x) for pair in sorted(ranking.items()) for x in pair])
    return df.withColumn("label_index", F.try_element_at(ranks, F.col(label).cast("string")))
