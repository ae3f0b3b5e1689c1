"""Feature selection by what a feature adds to those chosen before.

All counts come from one pass: every row gives one entry per pair of features,
and entries are combined before the shuffle. Mutual information is summed from
the counts in place, so only one number per pair reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> dict[tuple[str, str | None], float]:
    """``I(f; label | g)`` in nats for each ordered pair of features, and
    ``I(f; label)`` under the key ``(f, None)``. Null is a value of its own."""
    entries = [F.struct(F.lit(i).alias("f"), F.lit(j).alias("g"), F.col(f).cast("string").alias("x"),
                        (F.lit(None) if j < 0 else F.col(features[j])).cast("string").alias("z"))
               for i, f in enumerate(features) for j in range(-1, len(features)) if j != i]
    counts = df.select(F.col(label).cast("string").alias("y"), F.inline(F.array(*entries))).groupBy("f", "g", "x", "z", "y").agg(
        F.count(F.lit(1)).cast("double").alias("n"))

    def total(*keys: str):
        return F.sum("n").over(Window.partitionBy("f", "g", *keys))

    term = F.col("n") * F.log(F.col("n") * total("z") / (total("x", "z") * total("z", "y")))
    sums = counts.select("f", "g", "n", term.alias("term")).groupBy("f", "g").agg((F.sum("term") / F.sum("n")).alias("i"))
    return {(features[r["f"]], features[r["g"]] if r["g"] >= 0 else None): r["i"] for r in sums.collect()}


def nonredundant_order(df: DataFrame, features: Sequence[str], label: str) -> list[tuple[str, float]]:
    """Features in order of choice with their gain: first the one that tells
    most about the label, then always the one whose information beyond any
    feature chosen before is largest. Gains are compared to 12 places, ties go
    to the earlier feature, and features that add nothing are left out."""
    information = mutual_information(df, features, label)
    chosen: list[tuple[str, float]] = []
    left = list(features)
    while left and information:
        gains = [min([information[f, g] for g, _ in chosen] or [information[f, None]]) for f in left]
        best = max(range(len(left)), key=lambda i: (round(gains[i], 12), -i))
        if round(gains[best], 12) <= 0:
            break
        chosen.append((left.pop(best), gains[best]))
    return chosen
