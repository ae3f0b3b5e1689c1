"""Model invariants: one answer per id, decoded classes, held-out quality,
stable results for the same seed, and identical output after save and load."""

import csv
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from featureflow.operators.features import feature_array, preparation_pipeline
from featureflow.operators import forest_grid
from featureflow.plans import click_training, clicks, questions, survival
from featureflow.presets import SEED
from featureflow.sources import manifest, sinks


def test_tree_models_beat_chance_on_held_out_fold(spark, sf001):
    rf = RandomForestClassifier(labelCol="label", featuresCol="selected", seed=SEED)
    dt = DecisionTreeClassifier(labelCol="label", featuresCol="selected", seed=SEED)
    assert survival.holdout_auc(spark, sf001, rf) >= 0.7
    assert survival.holdout_auc(spark, sf001, dt) >= 0.7


def test_random_forest_one_row_per_id_and_repeatable(spark, sf001):
    first = survival.random_forest(spark, sf001).collect()
    second = survival.random_forest(spark, sf001).collect()
    ids = [r["passenger_id"] for r in first]
    assert len(ids) == len(set(ids))
    assert sorted(first) == sorted(second)
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5) for r in first)


def test_preparation_is_fitted_on_training_rows_only(spark, sf001):
    train = survival.read_passengers(spark, sf001)
    score = survival.read_passengers(spark, sf001, scoring=True)
    model = preparation_pipeline().fit(train)
    full = {r["passenger_id"]: r["features"] for r in feature_array(model.transform(score)).collect()}
    half = score.where(F.col("passenger_id") % 2 == 0)
    part = {r["passenger_id"]: r["features"] for r in feature_array(model.transform(half)).collect()}
    assert all(full[k] == v for k, v in part.items())
    assert all(None not in v for v in full.values())


def test_unseen_category_gets_the_extra_index(spark, sf001):
    train = survival.read_passengers(spark, sf001)
    model = preparation_pipeline().fit(train)
    # A made-up scoring row with an unseen port and title.
    odd = spark.createDataFrame([(1, "2", "Zed, Prof. Q", "female", None, 0, 0, "T", 0.0, None, "X")],
                                survival.SCORING_SCHEMA)
    row = model.transform(odd).first()
    seen_ports = train.select("embarked").where("embarked IS NOT NULL AND embarked <> ''").distinct().count()
    assert row["embarked_index"] == float(seen_ports) and row["title_group"] == 0.0
    assert row["fare"] > 0 and row["age"] > 0


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return survival.tune(spark, survival.read_passengers(spark, sf001))


def test_tuning_report(spark, trained):
    rep = survival.report(trained).collect()
    assert [r["k"] for r in rep] == [2, 3, 4]
    best = [r for r in rep if r["is_best"]]
    assert len(best) == 1 and best[0]["mean_auc"] >= 0.7
    assert len(best[0]["selected_features"]) == best[0]["k"]


def test_saved_model_scores_identically(spark, sf001, trained, tmp_path):
    scoring = survival.scoring_rows(survival.read_passengers(spark, sf001, scoring=True))
    before = sorted(survival.predict(trained.bestModel, scoring).collect())
    trained.bestModel.write().save(str(tmp_path / "m"))
    after = sorted(survival.predict(PipelineModel.load(str(tmp_path / "m")), scoring).collect())
    assert before == after
    assert {r["survived"] for r in after} <= {0, 1}
    assert len({r["passenger_id"] for r in after}) == len(after)


def test_files_and_tables_give_the_same_predictions(spark, sf0001, tmp_path):
    for name, scoring in (("train", False), ("test", True)):
        rows = survival.read_passengers(spark, sf0001, scoring)
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow([header for header, column, _ in manifest.PASSENGER_FIELDS if column in rows.columns])
            out.writerows(rows.collect())
            # Made-up lines that must be dropped: bad numbers and field counts, and a second header.
            label = [] if scoring else ["1"]
            for age in ("7.5d", "NaN"):
                out.writerow(["999999999", *label, "1", "X, Mr. Y", "male", age, "0", "0", "t", "1", "", "S"])
            out.writerow(["999999999", *label, "1"])
            out.writerow([header for header, column, _ in manifest.PASSENGER_FIELDS if column in rows.columns])
    paths = survival.train_and_score_files(spark, str(tmp_path / "train.csv"), str(tmp_path / "test.csv"))
    got = sorted(sinks.read_predictions(spark, paths["predictions"]).collect())
    assert got == sorted(survival.survival_train_and_score(spark, sf0001).collect())
    assert spark.read.parquet(paths["report"]).count() == 3


def test_accuracy_beats_majority_on_held_out_rows(spark, sf001):
    rows = survival.training_rows(survival.read_passengers(spark, sf001))
    held = rows.where(F.col("fold") == 0)
    result = survival.tune(spark, rows.where(F.col("fold") != 0).drop("fold"), folds=3)
    pred = survival.predict(result.bestModel, held.drop("survived")).join(
        held.select("passenger_id", F.col("survived").alias("truth")), "passenger_id")
    stats = pred.agg(F.avg((F.col("survived") == F.col("truth")).cast("double")).alias("acc"),
                     F.avg("truth").alias("pos")).first()
    assert stats["acc"] > max(stats["pos"], 1 - stats["pos"])


def test_click_model_quality(spark, sf001):
    row = click_training.click_through_model(spark, sf001).first()
    assert row["auc"] >= 0.6
    counts = Counter(r["day"] for r in clicks.read_clicks(spark, sf001).select("day").collect())
    assert row["n_test"] == counts[6] and row["n_train"] == sum(v for d, v in counts.items() if d <= 5)


def test_naive_bayes_predicts_seen_labels(spark, sf001):
    q = questions.read_questions(spark, sf001)
    seen = {r[0] for r in q.where(F.col("id") % 2 == 0).select(F.split("tags", " ")[0]).collect()}
    got = questions.naive_bayes(spark, sf001).collect()
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids)) and all(i % 2 == 1 for i in ids)
    assert {r["predicted_tag"] for r in got} <= seen


def test_tuning_over_depth_and_trees(spark, sf0001):
    result = survival.tune(spark, survival.read_passengers(spark, sf0001), grid=[2, 3], folds=3,
                           depths=(3, 5), trees=(5, 10))
    rep = survival.report(result).collect()
    assert len(rep) == 8 and sum(r["is_best"] for r in rep) == 1
    assert {"max_depth", "num_trees"} <= set(rep[0].asDict())
    best = [r for r in rep if r["is_best"]][0]
    assert best["mean_auc"] == max(r["mean_auc"] for r in rep)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_one_pass_fold_preparations_equal_pipeline_fits(spark, data_root, name):
    import os

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer

    from featureflow.operators.features import preparation_stages
    from featureflow.operators.fold_stats import fold_preparations
    from featureflow.presets import FEATURES

    rows = survival.training_rows(survival.read_passengers(spark, os.path.join(data_root, name))).cache()
    models = fold_preparations(rows, "fold", 10)
    cols = ["passenger_id", *FEATURES, "label"]
    for f in (0, 3, 9):
        label = StringIndexer(inputCol="survived", outputCol="label", stringOrderType="frequencyDesc")
        ref = Pipeline(stages=preparation_stages() + [label]).fit(rows.where(F.col("fold") != f))
        assert sorted(ref.transform(rows).select(cols).collect()) == sorted(models[f].transform(rows).select(cols).collect())
    rows.unpersist()


def test_smaller_forests_score_as_parts_of_a_larger_one(spark, sf001):
    rows = survival.read_passengers(spark, sf001)
    train = survival.cut_lineage(spark, survival.fixed_layout(survival.training_rows(rows), "passenger_id"))
    prep = survival.fold_preparations(train, "fold", 10)[0]
    fitted, held_out, ranking = survival._fold_rows(train, 0, prep)
    selector = survival._selector(ranking, 4)
    whole = survival._forest(7, 20).fit(selector.transform(fitted))
    scored = selector.transform(held_out)
    parts = forest_grid.grid_scores(whole, scored.select("label", vector_to_array("selected").alias("x")), (3, 7), (5, 20))
    want = sorted(r[0] for r in whole.transform(scored).select(vector_to_array("probability")[1]).collect())
    got = sorted(r["p"] for r in parts.where("max_depth = 7 and num_trees = 20").collect())
    assert got == pytest.approx(want)
    shallow = survival.area_under_roc(parts.where("max_depth = 3 and num_trees = 20"), "p", "label").first()["auc"]
    own = survival.roc_evaluator().evaluate(survival._forest(3, 20).fit(selector.transform(fitted)).transform(scored))
    assert abs(shallow - own) < 0.03


def test_grid_search_keeps_the_best_setting(spark, sf0001):
    areas, model = survival.search_forest_grid(spark, survival.read_passengers(spark, sf0001), grid=(2, 4), depths=(2, 4), sizes=(2, 6), folds=4)
    assert set(areas) == {(k, d, t) for k in (2, 4) for d in (2, 4) for t in (2, 6)}
    best = max((s for s, a in areas.items() if a is not None), key=areas.get)
    forest = model.stages[-1]
    assert 0.5 < areas[best] <= 1 and forest.getNumTrees == best[2] and forest.numFeatures == best[0]
