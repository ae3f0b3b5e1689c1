"""Fitted passenger preparations for every cross-validation fold from one
pass over the data.

Counts and sums are grouped by fold once; the statistics of training fold f
(all rows outside fold f) are the totals minus fold f's share. Each fold's
preparation is then assembled from fitted models without another scan.
"""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.operators.features import PassengerFeatures
from featureflow.operators.impute import MeanImputerModel, ModeImputerModel

_CATEGORIES = ["sex", "pclass", "embarked", "survived"]
_NUMBERS = ["fare", "age"]


def _half_up(value: float, places: int) -> float:
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _ranked(counts: Counter) -> list[str]:
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def fold_preparations(rows: DataFrame, fold_col: str, folds: int) -> dict[int, PipelineModel]:
    """Preparation (plus label index) fitted on the rows outside each fold,
    equal to fitting the preparation pipeline on those rows."""
    cats = rows.select(fold_col, *[F.col(c).cast("string").alias(c) for c in _CATEGORIES]).unpivot(
        [fold_col], _CATEGORIES, "column_name", "value")
    counts = cats.groupBy(fold_col, "column_name", "value").agg(F.count(F.lit(1)).alias("n")).collect()
    sums = rows.groupBy(fold_col).agg(
        *[F.sum(F.when(F.col(c) != 0, F.col(c))).alias(f"{c}_sum") for c in _NUMBERS],
        *[F.count(F.when(F.col(c) != 0, F.col(c))).alias(f"{c}_n") for c in _NUMBERS],
    ).collect()

    per_fold = {f: {c: Counter() for c in _CATEGORIES} for f in range(folds)}
    totals = {c: Counter() for c in _CATEGORIES}
    for r in counts:
        per_fold.setdefault(r[fold_col], {c: Counter() for c in _CATEGORIES})[r["column_name"]][r["value"]] += r["n"]
        totals[r["column_name"]][r["value"]] += r["n"]
    sum_total = {k: sum((r[k] or 0) for r in sums) for k in ["fare_sum", "age_sum", "fare_n", "age_n"]}
    sum_fold = {r[fold_col]: r for r in sums}

    models = {}
    for f in range(folds):
        own = per_fold.get(f, {c: Counter() for c in _CATEGORIES})
        outside = {c: totals[c] - own[c] for c in _CATEGORIES}
        ports = Counter({v: n for v, n in outside["embarked"].items() if v not in (None, "")})
        fill = _ranked(ports)[0] if ports else None
        filled = Counter(ports)
        missing = sum(n for v, n in outside["embarked"].items() if v in (None, ""))
        if fill is not None and missing:
            filled[fill] += missing
        means = []
        for c in _NUMBERS:
            fr = sum_fold.get(f)
            s = sum_total[f"{c}_sum"] - ((fr[f"{c}_sum"] or 0) if fr else 0)
            n = sum_total[f"{c}_n"] - ((fr[f"{c}_n"] or 0) if fr else 0)
            means.append(_half_up(s / n, 2) if n else None)
        labels = _ranked(Counter({v: n for v, n in outside["survived"].items() if v is not None}))
        indexers = StringIndexerModel.from_arrays_of_labels(
            [_ranked(Counter({v: n for v, n in outside[c].items() if v is not None})) for c in ["sex", "pclass"]]
            + [_ranked(filled)],
            inputCols=["sex", "pclass", "embarked"],
            outputCols=["sex_index", "pclass_index", "embarked_index"],
            handleInvalid="keep",
        )
        label = StringIndexerModel.from_labels(labels, inputCol="survived", outputCol="label")
        models[f] = PipelineModel(stages=[
            ModeImputerModel(inputCols=["embarked"], fills=[fill]),
            MeanImputerModel(inputCols=_NUMBERS, fills=means, zeroIsMissing=["true", "false"]),
            PassengerFeatures(),
            indexers,
            label,
        ])
    return models
