"""Chi-square feature scoring and top-k selection.

For a feature with values v and label classes j, with O the observed count,
R_v the rows of v, C_j the rows of class j and N all rows,

    chi2 = sum_{v,j} (O - R_v C_j / N)^2 / (R_v C_j / N)
         = N * (sum_j (1 / C_j) * sum_v O_vj^2 / R_v  -  1),

so one grouping by (feature, value) with per-class counts, followed by one
tiny grouping by feature, gives every statistic: no join and no window over a
feature's values, however many values it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureflow.operators.profile import unpivot_as_text


def label_values(df: DataFrame, label: str) -> list:
    """Distinct non-NULL label values (a classifier's classes: a short list)."""
    return sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())


def chi_square_table(df: DataFrame, cols: Sequence[str], label: str, labels: Sequence | None = None) -> DataFrame:
    """``feature, position, statistic, dof, rank`` for each column.

    NULL is a value of its own. Ranks go by statistic descending, ties to the
    earlier position.
    """
    labels = label_values(df, label) if labels is None else list(labels)
    long = unpivot_as_text(df, cols, keep=[label])
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("r"),
        *[F.count_if(F.col(label) == F.lit(lab)).alias(f"o{j}") for j, lab in enumerate(labels)],
    )
    per_feature = per_value.groupBy("column_name").agg(
        F.sum("r").alias("n"),
        F.count(F.lit(1)).alias("n_values"),
        *[F.sum(f"o{j}").alias(f"c{j}") for j in range(len(labels))],
        *[F.sum(F.col(f"o{j}") * F.col(f"o{j}") / F.col("r")).alias(f"a{j}") for j in range(len(labels))],
    )
    ratio = sum(
        (F.when(F.col(f"c{j}") > 0, F.col(f"a{j}") / F.col(f"c{j}")).otherwise(0.0) for j in range(len(labels))),
        F.lit(0.0),
    )
    classes = sum((F.when(F.col(f"c{j}") > 0, 1).otherwise(0) for j in range(len(labels))), F.lit(0))
    position = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    scored = per_feature.select(
        F.col("column_name").alias("feature"),
        position[F.col("column_name")].alias("position"),
        (F.col("n") * (ratio - 1.0)).alias("statistic"),
        ((F.col("n_values") - 1) * (classes - 1)).cast("int").alias("dof"),
    )
    ranking = Window.orderBy(F.desc("statistic"), F.asc("position"))
    return scored.withColumn("rank", F.row_number().over(ranking))


def top_k(scores: DataFrame, k: int, cols: Sequence[str]) -> list[str]:
    """Names of the k best-ranked features, in their original order."""
    chosen = {r["feature"] for r in scores.where(F.col("rank") <= k).select("feature").collect()}
    return [c for c in cols if c in chosen]


class ChiSquareTopK(Estimator, HasInputCols, HasLabelCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the k input columns with the largest chi-square statistic against
    the label (never ranked by p-value, which underflows to 0 on large data)
    and assembles them, in input order, into a vector."""

    k = Param(Params._dummy(), "k", "number of features to keep", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="label", outputCol="features", k=3):
        super().__init__()
        self._setDefault(k=3, labelCol="label", outputCol="features")
        self._set(**self._input_kwargs)

    def setK(self, value: int):
        return self._set(k=value)

    def getK(self) -> int:
        return self.getOrDefault(self.k)

    def _fit(self, dataset: DataFrame) -> "ChiSquareTopKModel":
        cols = self.getInputCols()
        scores = chi_square_table(dataset, cols, self.getLabelCol())
        chosen = top_k(scores, self.getK(), cols)
        return ChiSquareTopKModel(selectedCols=chosen, outputCol=self.getOutputCol())


class ChiSquareTopKModel(Model, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    selectedCols = Param(Params._dummy(), "selectedCols", "kept columns, in input order",
                         TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, selectedCols=None, outputCol="features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def getSelectedCols(self) -> list[str]:
        return self.getOrDefault(self.selectedCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembler = VectorAssembler(inputCols=self.getSelectedCols(), outputCol=self.getOutputCol(),
                                    handleInvalid="keep")
        return assembler.transform(dataset)
