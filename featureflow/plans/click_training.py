"""Click-through prediction: numeric training sets, a saved model for
impressions as they arrive, and a model that learns day by day."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators import encode, profile, stats
from featureflow.operators.roc import area_moments, gap_error
from featureflow.plans.clicks import hashed_features, read_clicks
from featureflow.presets import CLICK_CAT_COLS, CLICK_INT_COLS, SEED
from featureflow.session import cut_lineage, fixed_layout, run_dir

LAST_TRAINING_DAY = 5
#: Rows that are encoded in one join, which bounds the memory of its tasks.
ENCODED_ROWS = 5_000_000
#: The most rows that a task of a model's training holds, about; each has 39
#: features. Tables above it are trained on in at least so many tasks.
TRAINED_ROWS, TRAINING_TASKS = 500_000, 16


def fit_encoding(train: DataFrame, path: str) -> None:
    """Learn from ``train`` what ``encode_clicks`` needs and save it: the mean
    of every integer column, and a dictionary of every category column."""
    profile.nonzero_means_long(train, CLICK_INT_COLS).write.parquet(f"{path}/means")
    numbered = encode.frequency_index(train, CLICK_CAT_COLS)
    numbered.select("column_name", "value", (F.col("idx") + 1).cast("bigint").alias("number")).write.parquet(f"{path}/dictionary")


def encode_clicks(clicks: DataFrame, path: str) -> DataFrame:
    """``clicks`` as numbers: missing integers become the saved mean, and
    categories their number in the saved dictionary, 0 if missing or unknown.

    All 26 columns are looked up in one join: each row sends its values to the
    dictionary's entries, and their numbers meet again by row. Adaptive
    execution splits the values that many rows share. Large tables are encoded
    in parts, each by a join of its own.
    """
    spark = clicks.sparkSession
    means = {r["column_name"]: r["mean"] or 0.0 for r in spark.read.parquet(f"{path}/means").collect()}
    integers = [F.coalesce(F.col(c).cast("double"), F.lit(means[c])).alias(c) for c in CLICK_INT_COLS]
    parts, folder = 1 + clicks.count() // ENCODED_ROWS, run_dir(spark, "click-rows")
    numbered = clicks.withColumn("_row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("part", F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int"))
    numbered.write.partitionBy("part").parquet(folder)
    stored = spark.read.schema(numbered.schema).parquet(folder)

    def encoded(rows: DataFrame) -> DataFrame:
        values = rows.select("_row", *CLICK_CAT_COLS).unpivot("_row", CLICK_CAT_COLS, "column_name", "value")
        numbers = values.where("value is not null").join(spark.read.parquet(f"{path}/dictionary"), ["column_name", "value"])
        # Brought together before they are grouped: until then each row would take room for all columns per value.
        numbers = numbers.select("_row", "column_name", "number").repartition("_row").groupBy("_row").agg(
            *[F.max(F.when(F.col("column_name") == c, F.col("number"))).alias(c) for c in CLICK_CAT_COLS])
        return rows.select("_row", "label", "day", *integers).join(numbers, "_row", "left").select(
            "label", *CLICK_INT_COLS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in CLICK_CAT_COLS], "day")

    return reduce(DataFrame.unionByName, [encoded(stored.where(F.col("part") == k)) for k in range(parts)])


def click_training_set(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Numeric rows for any click-through model. The encoding, learned on the
    training days, and training and test rows are written to folders of their
    own under ``out`` (default: a new one in the shared folder)."""
    out = out or run_dir(spark, "click-training-set")
    clicks = read_clicks(spark, data_dir)
    training = F.col("day") <= LAST_TRAINING_DAY
    fit_encoding(clicks.where(training), f"{out}/encoding")
    for name, part in (("train", clicks.where(training)), ("test", clicks.where(~training))):
        encode_clicks(part, f"{out}/encoding").write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/train").unionByName(spark.read.parquet(f"{out}/test"))


def spread(rows: DataFrame) -> DataFrame:
    """``rows``, dealt out evenly if they are more than one task should hold."""
    n = rows.count()
    return rows.repartition(max(TRAINING_TASKS, 1 + n // TRAINED_ROWS)) if n > TRAINED_ROWS else rows


def fit_click_model(train: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on the hashed features of impressions."""
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=30, regParam=1e-3,
                            elasticNetParam=0.0, standardization=False)
    return lr.fit(hashed_features(spread(train)).withColumn("label_d", F.col("label").cast("double")))


def with_click_probability(clicks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``clicks``, a table or a stream, with ``click_probability``. It depends
    on the features alone; values that training lacked count as absent."""
    scored = model.transform(hashed_features(clicks))
    return scored.select(*clicks.columns, F.element_at(vector_to_array("probability"), 2).alias("click_probability"))


def click_through_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on hashed features, trained on days 0-5 and
    measured by exact ROC area on day 6."""
    clicks = read_clicks(spark, data_dir)
    train = clicks.where(F.col("day") <= LAST_TRAINING_DAY)
    model = fit_click_model(train)
    n_train = train.count()
    auc = stats.area_under_roc(with_click_probability(clicks.where(F.col("day") == 6), model), "click_probability", "label")
    return auc.select(F.lit(n_train).cast("bigint").alias("n_train"),
                      (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc")


def model_probabilities(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    """``label`` and one column of click probabilities per model for every row
    of ``test``, and the models' names. All see the features alone: hashed ones,
    or the sizes of the integers for the forest."""
    sizes = [F.coalesce(stats.log2_bin(F.col(c)), F.lit(-2)).cast("double") for c in CLICK_INT_COLS]

    def prepared(rows: DataFrame) -> DataFrame:
        rows = hashed_features(spread(rows)).select("features", F.col("label").cast("double").alias("label"), array_to_vector(F.array(*sizes)).alias("sizes"))
        return cut_lineage(rows.sparkSession, rows)

    learn, scored = prepared(train), prepared(test)
    share = learn.agg(F.avg("label")).first()[0]
    scored = scored.withColumn("baseline", F.lit(share))
    models = {
        "logistic_regression": LogisticRegression(maxIter=30, regParam=1e-3, elasticNetParam=0.0, standardization=False),
        "naive_bayes": NaiveBayes(),
        "random_forest": RandomForestClassifier(featuresCol="sizes", numTrees=20, maxDepth=6, seed=SEED),
    }
    for name, estimator in models.items():
        scored = estimator.fit(learn).transform(scored).withColumn(name, F.element_at(vector_to_array("probability"), 2))
        scored = scored.drop("rawPrediction", "probability", "prediction")
    names = ["baseline", *models]
    return scored.select(F.col("label").cast("int").alias("label"), *names), names


def click_model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, n_test, auc, log_loss, is_best, auc_gap, gap_error``: several
    algorithms trained on the first days and compared on the same later
    impressions. The best has the lowest log loss; the others trail it by
    ``auc_gap``, which is more than chance beyond about two ``gap_error``."""
    clicks = read_clicks(spark, data_dir)
    training = F.col("day") <= LAST_TRAINING_DAY
    scored, names = model_probabilities(clicks.where(training), clicks.where(~training))
    scored = cut_lineage(spark, scored)
    own = [F.when(F.col("label") == 1, F.col(m)).otherwise(1 - F.col(m)) for m in names]
    losses = scored.agg(*[F.avg(-F.log(F.greatest(p, F.lit(1e-15)))).alias(m) for p, m in zip(own, names)]).first()
    found = area_moments(scored, names, "label")
    best = min(names, key=lambda m: (losses[m] is None, losses[m], m))
    area = found["area"]
    known = area[best] is not None
    return spark.createDataFrame(
        [(m, found["n_pos"] + found["n_neg"], area[m], losses[m], m == best, area[best] - area[m] if known else None,
          (gap_error(found, best, m) if m != best else 0.0) if known else None) for m in names],
        "model string, n_test long, auc double, log_loss double, is_best boolean, auc_gap double, gap_error double")


# Day-by-day learning. A feature is a slot of a fixed number of weights, so the
# state is a table of at most SLOTS rows however long the log runs.
SLOTS = 1 << 18
RATE = 0.02
STEP_ROWS = 32
#: How often a task goes over each batch of rows while it has them in memory.
PASSES = 3
#: Rows of a day that one task learns from.
TASK_ROWS = 50_000
STATE = "slot int, weight double, squares double"
WIDTH = len(CLICK_INT_COLS) + len(CLICK_CAT_COLS) + 1


def with_slots(clicks: DataFrame) -> DataFrame:
    """``day, label, slots``: one slot per feature, and one that all rows share."""
    tokens = [F.lit(0)]
    for number, c in enumerate(CLICK_INT_COLS + CLICK_CAT_COLS, 1):
        value = stats.log2_bin(F.col(c)).cast("string") if c in CLICK_INT_COLS else F.col(c)
        tokens.append((1 + F.pmod(F.xxhash64(F.lit(number), F.coalesce(value, F.lit("missing"))), F.lit(SLOTS - 1))).cast("int"))
    return clicks.select("day", "label", F.array(*tokens).alias("slots"))


def _arrays(state: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights and sums of squared gradients, at most ``SLOTS`` numbers each."""
    weight, squares = np.zeros(SLOTS), np.zeros(SLOTS)
    rows = state.toArrow()
    weight[rows["slot"].to_numpy()], squares[rows["slot"].to_numpy()] = rows["weight"].to_numpy(), rows["squares"].to_numpy()
    return weight, squares


def _slots_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["slots"].flatten().to_numpy().reshape(-1, WIDTH)


def _chance(weight: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weight[slots].sum(axis=1), -30, 30)))


def score_day(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``day, label, p`` with the click probability by the weights of ``state``."""
    sent = rows.sparkSession.sparkContext.broadcast(_arrays(state)[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["day"], batch["label"], pa.array(_chance(sent.value, _slots_of(batch)))],
                                             names=["day", "label", "p"])

    return rows.mapInArrow(score, "day int, label int, p double")


def learn_day(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The state after the day's ``rows``. Every task goes on from the given
    weights with its share of the rows, by gradient steps that shorten as a
    slot's squared gradients add up; then the tasks' weights are averaged by
    how much each learned about a slot."""
    sent = rows.sparkSession.sparkContext.broadcast(_arrays(state))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, known = sent.value
        weight, squares = before.copy(), known.copy()
        for batch in batches:
            every, labels = _slots_of(batch), batch["label"].to_numpy()
            for at in [*range(0, len(labels), STEP_ROWS)] * PASSES:
                slots = every[at:at + STEP_ROWS]
                error = _chance(weight, slots) - labels[at:at + STEP_ROWS]
                touched, place = np.unique(slots, return_inverse=True)
                gradient = np.bincount(place.ravel(), np.repeat(error, WIDTH))
                squares[touched] += gradient**2
                weight[touched] -= RATE * gradient / np.sqrt(squares[touched] + 1)
        slots = np.flatnonzero(squares > known)
        gained = squares[slots] - known[slots]
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array((weight[slots] - before[slots]) * gained),
                                          pa.array(gained)], names=["slot", "moved", "gained"])

    learned = rows.mapInArrow(learn, "slot int, moved double, gained double").groupBy("slot").agg(
        (F.sum("moved") / F.sum("gained")).alias("moved"), F.sum("gained").alias("gained"))
    return state.join(learned, "slot", "full").select(
        "slot", (F.coalesce("weight", F.lit(0.0)) + F.coalesce("moved", F.lit(0.0))).alias("weight"),
        (F.coalesce("squares", F.lit(0.0)) + F.coalesce("gained", F.lit(0.0))).alias("squares"))


def _saved(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def learn_days(clicks: DataFrame, folder: str) -> DataFrame:
    """Score every day by the model of the days before, then learn it, going
    on from the state saved in ``folder``. Days learned before are neither
    read nor changed. Returns ``day, label, p`` of all scored days."""
    spark = clicks.sparkSession
    state = spark.createDataFrame([], STATE)
    rows = with_slots(clicks)
    days = sorted(r["day"] for r in clicks.select("day").distinct().collect())
    for day in days:
        learned = _saved(spark, f"{folder}/state/{day}")
        if learned is None:
            today = rows.where(F.col("day") == day).withColumn("_key", F.xxhash64("slots", "label"))
            today = cut_lineage(spark, fixed_layout(today, "_key", 1 + today.count() // TASK_ROWS).drop("_key"))
            if day != days[0]:
                score_day(today, state).write.mode("overwrite").parquet(f"{folder}/scores/scored={day}")
            learn_day(today, state).coalesce(1).write.mode("overwrite").parquet(f"{folder}/state/{day}")
            learned = spark.read.parquet(f"{folder}/state/{day}")
        state = learned
    scores = _saved(spark, f"{folder}/scores")
    return spark.createDataFrame([], "day int, label int, p double") if scores is None else scores.drop("scored")


def click_daily_learning(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How well each day's clicks were predicted by the model of the days
    before: ``day, impressions, clicks, expected_clicks, auc``. The state goes
    to ``folder`` (default: a new one in the shared folder)."""
    scores = learn_days(read_clicks(spark, data_dir), folder or run_dir(spark, "click-learning"))
    sums = scores.groupBy("day").agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicks"),
                                     F.sum("p").alias("expected_clicks"))
    areas = stats.area_under_roc(scores, "p", "label", by=["day"]).select("day", F.when(F.col("n_pos") * F.col("n_neg") > 0, F.col("auc")).alias("auc"))
    return sums.join(areas, "day").select("day", "impressions", "clicks", "expected_clicks", "auc")

