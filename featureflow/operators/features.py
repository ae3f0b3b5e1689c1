"""Passenger feature preparation as pyspark.ml stages.

The preparation is one Pipeline: port and number imputers (fitted), a
stateless feature deriver (title group, log fare, age and fare bands), and
frequency indexers for sex, class and port. Fitting it on training rows and
reusing the fitted PipelineModel for scoring guarantees that scoring never
learns anything from the rows it scores.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.functions.names import extract_title, title_group
from featureflow.functions.numeric import bucket, log10_rounded
from featureflow.operators.impute import MeanImputer, ModeImputer
from featureflow.presets import AGE_SPLITS, FARE_LOG_SPLITS, FEATURES


class PassengerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``title``, ``title_group``, ``fare_log``, ``age_bucket`` and
    ``fare_bucket``. Stateless: all of it is column expressions."""

    ageSplits = Param(Params._dummy(), "ageSplits", "age band edges", TypeConverters.toListFloat)
    fareLogSplits = Param(Params._dummy(), "fareLogSplits", "log10 fare band edges", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, ageSplits=None, fareLogSplits=None):
        super().__init__()
        self._setDefault(ageSplits=AGE_SPLITS, fareLogSplits=FARE_LOG_SPLITS)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        age_splits = self.getOrDefault(self.ageSplits)
        fare_splits = self.getOrDefault(self.fareLogSplits)
        out = dataset
        if "title" not in dataset.columns:
            out = out.withColumn("title", extract_title("name"))
        return out.withColumns({
            "title_group": title_group("title"),
            "fare_log": log10_rounded("fare"),
            "age_bucket": bucket("age", age_splits),
        }).withColumn("fare_bucket", bucket("fare_log", fare_splits, clamp=True))


def preparation_stages() -> list:
    """Imputers, deriver and indexers, in fitting order."""
    return [
        ModeImputer(inputCols=["embarked"]),
        MeanImputer(inputCols=["fare", "age"], scale=2, zeroIsMissing=["true", "false"]),
        PassengerFeatures(),
        StringIndexer(
            inputCols=["sex", "pclass", "embarked"],
            outputCols=["sex_index", "pclass_index", "embarked_index"],
            stringOrderType="frequencyDesc",
            handleInvalid="keep",
        ),
    ]


def preparation_pipeline() -> Pipeline:
    return Pipeline(stages=preparation_stages())


def feature_array(df: DataFrame) -> DataFrame:
    """Adds ``features``: the six prepared features as array<double>."""
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))
