"""Errors of areas under the ROC curve, to tell whether one score ranks better
than another by more than chance.

The placement of a positive row is the share of negative rows it outscores,
that of a negative row the share of positive rows that outscore it. An area is
the mean placement of either side, and the spread of the placements gives its
variance; since several scores are placed on the same rows, their covariance
is known as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.operators.ordered import prefix_sums
from featureflow.session import cut_lineage


def with_placements(df: DataFrame, scores: Sequence[str], label: str, positive=1) -> DataFrame:
    """``is_positive``, one placement per score (in the score's name), and
    ``_rows``: how many rows with a label have these. Null scores rank lowest.
    Equal scores count half.

    All scores share one prefix scan over their distinct values.
    """
    rows = df.where(F.col(label).isNotNull()).select(
        (F.col(label) == F.lit(positive)).alias("is_positive"), *[F.coalesce(F.col(s).cast("double"), F.lit(float("-inf"))).alias(s) for s in scores])
    rows = rows.groupBy("is_positive", *scores).agg(F.count(F.lit(1)).alias("_rows"))
    rows = cut_lineage(df.sparkSession, rows)
    long = rows.unpivot(["is_positive", "_rows"], list(scores), "_score", "_value")
    values = long.groupBy("_score", "_value").agg(F.sum(F.when(F.col("is_positive"), F.col("_rows")).otherwise(0)).alias("pos"),
                                                  F.sum(F.when(~F.col("is_positive"), F.col("_rows")).otherwise(0)).alias("neg"))
    scanned = prefix_sums(values, [F.col("_value").asc()], ["pos", "neg"], partition_by=["_score"])
    n = rows.agg(F.sum(F.when(F.col("is_positive"), F.col("_rows"))), F.sum(F.when(~F.col("is_positive"), F.col("_rows")))).first()
    n_pos, n_neg = float(n[0] or 0), float(n[1] or 0)
    outscored = (F.col("neg_before") + F.col("neg") / 2) / F.lit(n_neg or None)
    outscoring = (F.lit(n_pos) - F.col("pos_before") - F.col("pos") / 2) / F.lit(n_pos or None)
    places = cut_lineage(df.sparkSession, scanned.select("_score", "_value", outscored.alias("_high"), outscoring.alias("_low")))
    for s in scores:
        of = places.where(F.col("_score") == s).select(F.col("_value").alias(s), "_high", "_low")
        rows = rows.join(of, s).withColumn(f"_place_{s}", F.when(F.col("is_positive"), F.col("_high")).otherwise(F.col("_low"))).drop("_high", "_low")
    return rows.select("is_positive", "_rows", *[F.col(f"_place_{s}").alias(s) for s in scores])


def area_moments(df: DataFrame, scores: Sequence[str], label: str, positive=1) -> dict:
    """``n_pos``, ``n_neg``, the ``area`` of each score, and the ``covariance``
    of the areas of each pair of scores, in both orders, a score with itself
    included (its variance). With fewer than two rows of a label, areas and
    covariances are None."""
    placed = cut_lineage(df.sparkSession, with_placements(df, scores, label, positive))
    pairs = [(a, b) for i, a in enumerate(scores) for b in scores[i:]]
    found = {r["is_positive"]: r for r in placed.groupBy("is_positive").agg(
        F.sum("_rows").alias("n"), *[(F.sum(F.col(s) * F.col("_rows")) / F.sum("_rows")).alias(f"mean_{i}") for i, s in enumerate(scores)]).collect()}
    n_pos, n_neg = (found[side]["n"] if side in found else 0 for side in (True, False))
    enough = n_pos > 1 and n_neg > 1
    covariance = {}
    if enough:
        def off(s: str):
            i = scores.index(s)
            return F.col(s) - F.when(F.col("is_positive"), F.lit(found[True][f"mean_{i}"])).otherwise(F.lit(found[False][f"mean_{i}"]))

        products = placed.groupBy("is_positive").agg(*[F.sum(F.col("_rows") * off(a) * off(b)).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
        sums = {r["is_positive"]: r for r in products.collect()}
        for i, pair in enumerate(pairs):
            covariance[pair] = covariance[pair[::-1]] = sum(sums[side][f"c{i}"] / (n - 1) / n for side, n in ((True, n_pos), (False, n_neg)))
    else:
        covariance = {(a, b): None for a in scores for b in scores}
    return {"n_pos": n_pos, "n_neg": n_neg, "covariance": covariance,
            "area": {s: found[True][f"mean_{i}"] if enough else None for i, s in enumerate(scores)}}


def gap_error(moments: dict, a: str, b: str) -> float:
    """Standard error of the difference between the areas of two scores."""
    c = moments["covariance"]
    return max(0.0, c[a, a] + c[b, b] - 2 * c[a, b]) ** 0.5
