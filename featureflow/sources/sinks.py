"""Prediction sink: header-less CSV folders that are never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()), T.StructField("survived", T.IntegerType()),
])


def write_predictions(predictions: DataFrame, path: str, id_col: str = "passenger_id",
                      class_col: str = "survived") -> None:
    """Write ``id, class`` lines with no header; fails, leaving the target
    untouched, if ``path`` already exists."""
    predictions.select(id_col, class_col).write.mode("errorifexists").csv(path, header=False)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PREDICTION_SCHEMA).csv(path, header=False)
