"""Survival model: prepare passenger features, select features by
chi-square, tune the number kept by cross-validated ROC area of a random
forest, refit, and score.

Training rows are deduplicated (exact repeats count once), assigned to folds
by a hash of their id, and checkpointed to the shared folder before the 31
fits, so every fit reads the same stable input and a lost executor never
replays the deduplication.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.operators.features import feature_array, preparation_pipeline, preparation_stages
from featureflow.operators.fold_stats import fold_preparations
from featureflow.operators.forest_grid import grid_scores
from featureflow.operators.relevance import nonredundant_order
from featureflow.operators.selection import ChiSquareTopK, ChiSquareTopKModel, chi_square_table
from featureflow.operators.stats import area_under_roc, hash_fold
from featureflow.presets import CV_FOLDS, FEATURES, SEED, SELECT_K_GRID
from featureflow.session import cut_lineage, fixed_layout, read_parquet, run_dir
from featureflow.sources import manifest
from featureflow.sources.sinks import read_predictions, write_predictions

PASSENGERS_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()), T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()), T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()), T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()), T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()), T.StructField("embarked", T.StringType()),
])
#: How far behind the best mean ROC area a setting must be to be given up.
GIVE_UP = 0.02
FOREST_DEPTHS, FOREST_SIZES = (3, 5, 7, 10), (5, 10, 15, 20)

SCORING_SCHEMA = T.StructType([f for f in PASSENGERS_SCHEMA.fields if f.name != "survived"])


def read_passengers(spark: SparkSession, data_dir: str, scoring: bool = False) -> DataFrame:
    """Passenger records with the declared schema (never inferred)."""
    name = "passengers_to_score" if scoring else "passengers"
    schema = SCORING_SCHEMA if scoring else PASSENGERS_SCHEMA
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schema)


def training_rows(passengers: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Distinct training rows with their fold."""
    return passengers.dropDuplicates().withColumn("fold", hash_fold("passenger_id", folds))


def scoring_rows(scoring: DataFrame) -> DataFrame:
    """One row per passenger id (rows sharing an id are copies)."""
    return scoring.dropDuplicates(["passenger_id"])


def model_pipeline(classifier=None, k: int = 3) -> tuple[Pipeline, ChiSquareTopK]:
    """Preparation, label index, chi-square top-k and a classifier."""
    selector = ChiSquareTopK(inputCols=FEATURES, labelCol="label", outputCol="selected", k=k)
    classifier = classifier or RandomForestClassifier(labelCol="label", featuresCol="selected", seed=SEED)
    label = StringIndexer(inputCol="survived", outputCol="label", stringOrderType="frequencyDesc")
    return Pipeline(stages=preparation_stages() + [label, selector, classifier]), selector


def roc_evaluator() -> BinaryClassificationEvaluator:
    """Exact ROC area (no binning of scores)."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC", numBins=0)


class TuningResult:
    """Outcome of tuning: mean metric per setting and the refitted model.

    A setting is (k, max_depth, num_trees); by default only k varies.
    """

    def __init__(self, settings: list[tuple[int, int, int]], avg_metrics: list[float], best_model: PipelineModel):
        self.settings = settings
        self.avgMetrics = avg_metrics
        self.bestModel = best_model

    @property
    def grid(self) -> list[int]:
        return [k for k, _, _ in self.settings]

    @property
    def best_index(self) -> int:
        return max(range(len(self.avgMetrics)), key=lambda i: (self.avgMetrics[i], -i))


def _forest(max_depth: int, num_trees: int) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="label", featuresCol="selected", seed=SEED,
                                  maxDepth=max_depth, numTrees=num_trees)


def _fold_rows(train: DataFrame, fold: int, prep: PipelineModel) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Prepared rows outside and inside ``fold``, and the rank of each feature
    by chi-square outside it. ``prep`` is the preparation fitted there."""
    # Stored once: the ranking, every forest and every evaluation read these rows.
    prepared = cut_lineage(train.sparkSession, prep.transform(train).select("fold", "label", *FEATURES))
    fitted = prepared.where(F.col("fold") != fold)
    labels = [float(i) for i in range(len(_label_indexer(prep).labels))]
    scores = chi_square_table(fitted, FEATURES, "label", labels=labels)
    return fitted, prepared.where(F.col("fold") == fold), {r["feature"]: r["rank"] for r in scores.collect()}


def _selector(ranking: dict[str, int], k: int) -> ChiSquareTopKModel:
    return ChiSquareTopKModel(selectedCols=[c for c in FEATURES if ranking[c] <= k], outputCol="selected")


def _fold_metrics(train: DataFrame, fold: int, settings: list[tuple[int, int, int]],
                  prep: PipelineModel) -> list[float]:
    """ROC area on ``fold`` of models fitted on the other folds, per setting.

    The preparation and the chi-square scores do not depend on the setting, so
    only the forests differ.
    """
    fitted, scored, ranking = _fold_rows(train, fold, prep)
    metrics = []
    for k, depth, trees in settings:
        selector = _selector(ranking, k)
        model = _forest(depth, trees).fit(selector.transform(fitted))
        metrics.append(roc_evaluator().evaluate(model.transform(selector.transform(scored))))
    return metrics


def tune(spark: SparkSession, passengers: DataFrame, grid=SELECT_K_GRID, folds: int = CV_FOLDS,
         parallelism: int = 4, depths=(5,), trees=(20,)) -> TuningResult:
    """Cross-validate the number of chi-square-selected features (and,
    optionally, forest depth and size), then refit the best setting on all
    training rows.

    Every statistic (fills, indexes, chi-square ranking, trees) is fitted
    inside each training fold; the fills and indexes of all folds come from
    one grouped pass over the rows (``fold_stats``). Up to ``parallelism``
    folds run as concurrent Spark jobs from a driver thread pool; each running
    forest caches its own bagged copy of nine tenths of the rows, so lower it
    when the training set is large relative to cluster memory. The training
    rows are checkpointed first so every fold reads the same stable input.
    """
    settings = [(int(k), int(d), int(t)) for k in grid for d in depths for t in trees]
    train = cut_lineage(spark, fixed_layout(training_rows(passengers, folds), "passenger_id"))
    preps = fold_preparations(train, "fold", folds)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
        per_fold = list(pool.map(lambda f: _fold_metrics(train, f, settings, preps[f]), range(folds)))
    avg = [sum(m[i] for m in per_fold) / folds for i in range(len(settings))]
    best = max(range(len(settings)), key=lambda i: (avg[i], -i))
    k, depth, n_trees = settings[best]
    pipeline, _ = model_pipeline(classifier=_forest(depth, n_trees), k=k)
    return TuningResult(settings, avg, pipeline.fit(train))


def search_forest_grid(spark: SparkSession, passengers: DataFrame, grid=SELECT_K_GRID, depths=FOREST_DEPTHS, sizes=FOREST_SIZES,
                       folds: int = CV_FOLDS, parallelism: int = 4) -> tuple[dict[tuple[int, int, int], float | None], PipelineModel]:
    """Mean ROC area per setting (k, max_depth, num_trees), None if it was
    given up, and the best setting's model refitted on all rows.

    Each fold fits one forest per k, the deepest and largest, and scores it as
    all smaller ones. After half of the folds, settings that trail the best one
    by more than ``GIVE_UP`` and by four standard errors of the difference are
    given up; a k without settings left is not fitted again.
    """
    train = cut_lineage(spark, fixed_layout(training_rows(passengers, folds), "passenger_id"))
    preps = fold_preparations(train, "fold", folds)
    open_settings = [(k, d, t) for k in grid for d in depths for t in sizes]
    areas: dict[tuple[int, int, int], list[float]] = {s: [] for s in open_settings}

    def scores(fold: int) -> list[DataFrame]:
        fitted, held_out, ranking = _fold_rows(train, fold, preps[fold])
        found = []
        for k in sorted({k for k, _, _ in open_settings}):
            selector = _selector(ranking, k)
            model = _forest(max(depths), max(sizes)).fit(selector.transform(fitted))
            rows = selector.transform(held_out).select("label", vector_to_array("selected").alias("x"))
            found.append(grid_scores(model, rows, depths, sizes).select(F.lit(fold).alias("fold"), F.lit(k).alias("k"), "*"))
        return found

    for part in (range(folds // 2), range(folds // 2, folds)):
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
            scored = [df for found in pool.map(scores, part) for df in found]
        if not scored:
            continue
        keys = ["k", "max_depth", "num_trees"]
        found = area_under_roc(reduce(DataFrame.unionByName, scored), "p", "label", by=["fold", *keys]).orderBy("fold").collect()
        for r in found:
            if tuple(r[c] for c in keys) in open_settings:
                areas[tuple(r[c] for c in keys)].append(r["auc"])
        best = max(open_settings, key=lambda s: (sum(areas[s]), [-x for x in s]))
        if part.stop < folds:
            gaps = {s: np.subtract(areas[best], areas[s]) for s in open_settings}
            open_settings = [s for s, gap in gaps.items()
                             if gap.mean() <= max(GIVE_UP, 4 * gap.std(ddof=1) / len(gap) ** 0.5 if len(gap) > 1 else np.inf)]
    k, depth, n_trees = best
    pipeline, _ = model_pipeline(classifier=_forest(depth, n_trees), k=k)
    return {s: sum(a) / folds if s in open_settings else None for s, a in areas.items()}, pipeline.fit(train)


def survival_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, max_depth, num_trees, mean_auc, is_best`` over the whole grid of
    forests. The best one, refitted, is saved in the shared folder."""
    areas, model = search_forest_grid(spark, read_passengers(spark, data_dir))
    model.write().save(f"{run_dir(spark, 'survival-grid')}/model")
    best = max((s for s, a in areas.items() if a is not None), key=lambda s: (areas[s], [-x for x in s]))
    return spark.createDataFrame([(*s, a, s == best) for s, a in areas.items()],
                                 "k int, max_depth int, num_trees int, mean_auc double, is_best boolean")


def _label_indexer(model: PipelineModel) -> StringIndexerModel:
    for stage in model.stages:
        if isinstance(stage, PipelineModel):
            try:
                return _label_indexer(stage)
            except ValueError:
                continue
        if (isinstance(stage, StringIndexerModel) and stage.isSet(stage.inputCol)
                and stage.getInputCol() == "survived"):
            return stage
    raise ValueError("no label indexer in model")


def predict(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """``passenger_id, survived, probability``: the predicted class decoded
    to the label's own values and the probability of survival (label 1)."""
    labels = _label_indexer(model).labels
    positive = labels.index("1") if "1" in labels else None
    decoded = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1)
    prob = (F.element_at(vector_to_array("probability"), positive + 1) if positive is not None
            else F.lit(0.0))
    return model.transform(scoring).select(
        "passenger_id", decoded.cast("int").alias("survived"), prob.alias("probability")
    )


def report(cv_model: TuningResult) -> DataFrame:
    """``k, mean_auc, is_best, selected_features`` per setting; the forest
    depth and size are added when they were tuned too."""
    spark = SparkSession.getActiveSession()
    best = cv_model.best_index
    chosen = next(s for s in cv_model.bestModel.stages if isinstance(s, ChiSquareTopKModel)).getSelectedCols()
    rows = [(k, d, t, float(m), i == best, chosen if i == best else None)
            for i, ((k, d, t), m) in enumerate(zip(cv_model.settings, cv_model.avgMetrics))]
    schema = ("k int, max_depth int, num_trees int, mean_auc double, is_best boolean, "
              "selected_features array<string>")
    out = spark.createDataFrame(rows, schema)
    if len({(d, t) for _, d, t in cv_model.settings}) == 1:
        out = out.drop("max_depth", "num_trees")
    return out


def train_and_score_rows(spark: SparkSession, passengers: DataFrame, scoring: DataFrame) -> dict:
    """The whole job: tune and refit on ``passengers``, save the model, score
    ``scoring``, write header-less CSV predictions (never overwriting) and the
    tuning report. Returns the written paths."""
    out = run_dir(spark, "survival")
    cv_model = tune(spark, passengers)
    cv_model.bestModel.write().save(f"{out}/model")
    write_predictions(predict(cv_model.bestModel, scoring_rows(scoring)), f"{out}/predictions")
    report(cv_model).write.parquet(f"{out}/report")
    return {"model": f"{out}/model", "predictions": f"{out}/predictions", "report": f"{out}/report"}


def train_and_score(spark: SparkSession, data_dir: str) -> dict:
    """``train_and_score_rows`` on the passenger tables of ``data_dir``."""
    return train_and_score_rows(spark, read_passengers(spark, data_dir), read_passengers(spark, data_dir, scoring=True))


def train_and_score_files(spark: SparkSession, labelled: str | list[str], to_score: str | list[str]) -> dict:
    """``train_and_score_rows`` on passenger CSV files, or folders of them.
    Fields are read by the header of their file; headers, also repeated ones,
    and malformed lines are dropped."""
    passengers, scoring = (
        cut_lineage(spark, manifest.ingest(manifest.read_lines(spark, paths), labelled=has_label).select(schema.names))
        for paths, has_label, schema in ((labelled, True, PASSENGERS_SCHEMA), (to_score, False, SCORING_SCHEMA)))
    return train_and_score_rows(spark, passengers, scoring)


def survival_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the trained survival model, read back from the CSV sink."""
    return read_predictions(spark, train_and_score(spark, data_dir)["predictions"])


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``k, mean_auc, is_best`` of the 10-fold tuning."""
    return report(tune(spark, read_passengers(spark, data_dir))).drop("selected_features")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuning report with the selected feature names of the refitted model."""
    return report(tune(spark, read_passengers(spark, data_dir)))


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score passengers_to_score with the saved model, reloaded from disk."""
    saved = train_and_score(spark, data_dir)["model"]
    model = PipelineModel.load(saved)
    scoring = scoring_rows(read_passengers(spark, data_dir, scoring=True))
    return predict(model, scoring).select("passenger_id", "survived")


def fit_prepared(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """Preparation fitted on all passengers rows, saved and reloaded."""
    model = preparation_pipeline().fit(read_passengers(spark, data_dir))
    path = f"{run_dir(spark, 'preparation')}/model"
    model.write().save(path)
    return PipelineModel.load(path), path


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``passenger_id, is_training, features`` for both record sets, with the
    preparation fitted on passengers only and reloaded from disk."""
    model, _ = fit_prepared(spark, data_dir)
    train = model.transform(read_passengers(spark, data_dir)).withColumn("is_training", F.lit(True))
    score = model.transform(read_passengers(spark, data_dir, scoring=True)).withColumn("is_training", F.lit(False))
    cols = ["passenger_id", "is_training", "features"]
    return feature_array(train).select(cols).unionByName(feature_array(score).select(cols))


def prepare_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared scoring rows: the six features as columns."""
    model, _ = fit_prepared(spark, data_dir)
    return model.transform(read_passengers(spark, data_dir, scoring=True)).select("passenger_id", *FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``passenger_id, features`` for every passengers row."""
    model = preparation_pipeline().fit(read_passengers(spark, data_dir))
    return feature_array(model.transform(read_passengers(spark, data_dir))).select("passenger_id", "features")


def _fit_classifier(prep: PipelineModel, rows: DataFrame, classifier) -> PipelineModel:
    """Label index, assembled six features and a classifier, fitted on the
    distinct prepared rows (exact repeats count once)."""
    label = StringIndexer(inputCol="survived", outputCol="label", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="selected", handleInvalid="keep")
    distinct = prep.transform(fixed_layout(rows.dropDuplicates(), "passenger_id"))
    return Pipeline(stages=[label, assembler, classifier]).fit(distinct)


def _survival_probability(model: PipelineModel) -> F.Column:
    labels = _label_indexer(model).labels
    return F.element_at(vector_to_array("probability"), labels.index("1") + 1)


def _classifier_scores(spark: SparkSession, data_dir: str, classifier) -> DataFrame:
    """Preparation fitted on all passengers rows, the classifier on their
    distinct rows; one scored row per distinct scoring passenger id."""
    passengers = read_passengers(spark, data_dir)
    prep = preparation_pipeline().fit(passengers)
    model = _fit_classifier(prep, passengers, classifier)
    scoring = prep.transform(scoring_rows(read_passengers(spark, data_dir, scoring=True)))
    prob = _survival_probability(model)
    return model.transform(scoring).select("passenger_id", prob.alias("probability"),
                                           (prob > 0.5).cast("int").alias("prediction"))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest with default settings (20 trees, depth 5, Gini) and a
    fixed seed on the six prepared features."""
    return _classifier_scores(spark, data_dir, RandomForestClassifier(labelCol="label", featuresCol="selected",
                                                                      seed=SEED))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single decision tree with default settings (depth 5, Gini)."""
    return _classifier_scores(spark, data_dir, DecisionTreeClassifier(labelCol="label", featuresCol="selected",
                                                                      seed=SEED))


def holdout_auc(spark: SparkSession, data_dir: str, classifier, fold: int = 0) -> float:
    """ROC area of a classifier trained on the other folds and scored on
    ``fold``; the quality check of the tree models."""
    rows = read_passengers(spark, data_dir).withColumn("fold", hash_fold("passenger_id", CV_FOLDS))
    train = rows.where(F.col("fold") != fold)
    prep = preparation_pipeline().fit(train)
    model = _fit_classifier(prep, train, classifier)
    scored = model.transform(prep.transform(rows.where(F.col("fold") == fold).dropDuplicates()))
    auc = area_under_roc(scored.select(_survival_probability(model).alias("p"), "survived"), "p", "survived")
    return auc.first()["auc"]


def nonredundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feature, position, rank, gain``: the prepared features in the order in
    which each adds most to those chosen before; rank is null if it adds nothing."""
    rows = read_passengers(spark, data_dir)
    chosen = nonredundant_order(preparation_pipeline().fit(rows).transform(rows), FEATURES, "survived")
    ranks = {f: (rank, gain) for rank, (f, gain) in enumerate(chosen, 1)}
    return spark.createDataFrame([(f, i, *ranks.get(f, (None, 0.0))) for i, f in enumerate(FEATURES)],
                                 "feature string, position int, rank int, gain double")


def survival_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feature, importance, rank``: impurity-based importance of each of the
    six prepared features in a default random forest fitted on the distinct
    passengers rows, to explain which features carry the survival signal."""
    train = fixed_layout(read_passengers(spark, data_dir).dropDuplicates(), "passenger_id")
    label = StringIndexer(inputCol="survived", outputCol="label", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="selected", handleInvalid="keep")
    model = Pipeline(stages=[preparation_pipeline(), label, assembler, _forest(5, 20)]).fit(train)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ordered = sorted(range(len(FEATURES)), key=lambda i: (-importances[i], i))
    rows = [(FEATURES[i], float(importances[i]), ordered.index(i) + 1) for i in range(len(FEATURES))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
