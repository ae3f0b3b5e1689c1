"""featureflow: Spark-native data preparation, profiling, text cleaning and
model training for supervised-learning tables.

Every operator is a function from Columns or DataFrames to Columns or
DataFrames, or a ``pyspark.ml`` Estimator/Model pair, so Catalyst sees the
whole plan and training and scoring share one code path.
"""

__version__ = "0.1.0"
