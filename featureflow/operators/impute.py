"""Imputers fitted on training rows and applied unchanged to scoring rows.

Both are pyspark.ml Estimator/Model pairs; the fitted fill values are Params,
so a saved pipeline reloads them exactly and scoring never refits.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, col: str) -> str | None:
    """Value with the most rows, ignoring NULL and ''; ties to the smallest.

    Distinct values are counted with partial aggregation and the winner is a
    top-1, so only one row reaches the driver.
    """
    counts = (
        df.where(F.col(col).isNotNull() & (F.col(col).cast("string") != ""))
        .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.orderBy(F.desc("n"), F.asc(col)).first()
    return None if best is None else best[col]


def fill_mode(df: DataFrame, col: str, fill) -> DataFrame:
    """NULL and '' become ``fill``; other values stay."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull() | (c.cast("string") == ""), F.lit(fill)).otherwise(c))


def nonzero_mean(df: DataFrame, col: str, places: int = 2) -> float | None:
    """Mean of the non-NULL non-zero values, rounded half up."""
    return df.agg(F.round(F.avg(F.when(F.col(col) != 0, F.col(col))), places)).first()[0]


def fill_mean(df: DataFrame, col: str, mean: float | None, zero_is_missing: bool = True) -> DataFrame:
    """NULL (and 0 when ``zero_is_missing``) becomes ``mean``."""
    c = F.col(col)
    missing = c.isNull() | (c == 0) if zero_is_missing else c.isNull()
    return df.withColumn(col, F.when(missing, F.lit(mean).cast(df.schema[col].dataType)).otherwise(c))


class _HasFills(Params):
    fills = Param(Params._dummy(), "fills", "fitted fill value per input column", TypeConverters.toList)

    def getFills(self):
        return self.getOrDefault(self.fills)


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL and '' with each column's most frequent training value."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        fills = [most_frequent(dataset, c) for c in self.getInputCols()]
        return self._copyValues(ModeImputerModel(fills=fills))


class ModeImputerModel(Model, HasInputCols, _HasFills, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for c, fill in zip(self.getInputCols(), self.getFills()):
            dataset = fill_mode(dataset, c, fill)
        return dataset


class MeanImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills missing numbers with the training mean of non-zero values,
    rounded to ``scale`` places. ``zeroIsMissing`` lists, per column, whether
    a 0 counts as missing too."""

    scale = Param(Params._dummy(), "scale", "decimal places of the mean", TypeConverters.toInt)
    zeroIsMissing = Param(Params._dummy(), "zeroIsMissing", "per column: treat 0 as missing",
                          TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, scale=2, zeroIsMissing=None):
        super().__init__()
        self._setDefault(scale=2)
        self._set(**self._input_kwargs)

    def _zero_flags(self):
        if self.isDefined(self.zeroIsMissing):
            return [z == "true" for z in self.getOrDefault(self.zeroIsMissing)]
        return [True] * len(self.getInputCols())

    def _fit(self, dataset: DataFrame) -> "MeanImputerModel":
        cols = self.getInputCols()
        scale = self.getOrDefault(self.scale)
        row = dataset.agg(*[F.round(F.avg(F.when(F.col(c) != 0, F.col(c))), scale) for c in cols]).first()
        flags = ["true" if z else "false" for z in self._zero_flags()]
        return MeanImputerModel(inputCols=cols, fills=list(row), zeroIsMissing=flags)


class MeanImputerModel(Model, HasInputCols, _HasFills, DefaultParamsReadable, DefaultParamsWritable):
    zeroIsMissing = MeanImputer.zeroIsMissing

    @keyword_only
    def __init__(self, *, inputCols=None, fills=None, zeroIsMissing=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flags = self.getOrDefault(self.zeroIsMissing)
        for c, fill, zero in zip(self.getInputCols(), self.getFills(), flags):
            dataset = fill_mean(dataset, c, fill, zero == "true")
        return dataset
