"""Bands of a numeric column that best separate an outcome.

The column is first reduced to a bounded number of small steps: its distinct
values, or ranges between quantiles if there are too many. Dynamic programming
over the steps then finds the best cut into a given number of bands.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import cut_lineage

#: Most steps of a column that the search looks at.
MAX_STEPS = 2000


def value_steps(df: DataFrame, value: str, label: str, positive=1, most: int = MAX_STEPS) -> np.ndarray:
    """Rows ``lowest, highest, n, positives`` per step in ascending order, at
    most about ``most`` of them. Null, NaN and 0 are left out."""
    x = F.col(value).cast("double")
    rows = df.where(x.isNotNull() & ~F.isnan(x) & (x != 0)).select(x.alias("x"), (F.col(label) == F.lit(positive)).alias("y"))
    values = rows.groupBy("x").agg(F.count(F.lit(1)).alias("n"), F.count_if("y").alias("positives"))
    values = cut_lineage(df.sparkSession, values)
    step = F.col("x")
    if values.count() > most:
        ends = rows.agg(F.percentile_approx("x", [i / most for i in range(1, most)], 10 * most)).first()[0]
        ends = F.lit(sorted(set(ends))).cast("array<double>")
        step = F.size(F.filter(ends, lambda e: e < F.col("x")))
    steps = values.groupBy(step.alias("step")).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("n").alias("n"),
                                                    F.sum("positives").alias("positives")).orderBy("lo").collect()
    return np.array([(r["lo"], r["hi"], r["n"], r["positives"]) for r in steps], float).reshape(-1, 4)


def best_cut(n: np.ndarray, positives: np.ndarray, bands: int) -> list[int]:
    """First steps of the bands into which the steps are cut so that the
    weighted squared distance of the bands' rates from the overall rate is
    largest. No band is empty."""
    steps, bands = len(n), min(bands, len(n))
    rows, hits = np.concatenate(([0.0], np.cumsum(n))), np.concatenate(([0.0], np.cumsum(positives)))
    best = np.full(steps + 1, -np.inf)
    best[0] = 0.0
    starts = []
    for _ in range(bands):
        reached, start = np.full(steps + 1, -np.inf), np.zeros(steps + 1, int)
        for end in range(1, steps + 1):
            # hits**2 / rows differs from the separation by a constant
            gains = best[:end] + (hits[end] - hits[:end]) ** 2 / (rows[end] - rows[:end])
            start[end] = np.argmax(gains)
            reached[end] = gains[start[end]]
        best = reached
        starts.append(start)
    cuts, end = [], steps
    for start in reversed(starts):
        end = int(start[end])
        cuts.append(end)
    return cuts[::-1]


def outcome_bands(df: DataFrame, value: str, label: str, bands: int, positive=1) -> list[tuple]:
    """``(band, lo, hi, n, positives)`` of the best bands, from 0 upwards. A
    band holds ``lo <= value < hi``, the last one also ``hi``."""
    steps = value_steps(df, value, label, positive)
    if not len(steps):
        return []
    cuts = [*best_cut(steps[:, 2], steps[:, 3], bands), len(steps)]
    return [(i, float(steps[a, 0]), float(steps[b, 0] if b < len(steps) else steps[-1, 1]),
             int(steps[a:b, 2].sum()), int(steps[a:b, 3].sum())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
