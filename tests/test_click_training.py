"""Click-through jobs: numeric training sets, stream scoring, daily learning."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from featureflow.plans import click_training, clicks
from featureflow.presets import CLICK_CAT_COLS, CLICK_INT_COLS
from featureflow.streaming import jobs


def test_training_set_equals_a_plain_encoding(spark, sf0001, tmp_path):
    got = click_training.click_training_set(spark, sf0001, str(tmp_path / "set"))
    rows = clicks.read_clicks(spark, sf0001).collect()
    learn = [r for r in rows if r["day"] <= 5]
    means, numbers = {}, defaultdict(dict)
    for c in CLICK_INT_COLS:
        known = [r[c] for r in learn if r[c]]
        means[c] = float(Decimal(sum(known) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if known else 0.0
    for c in CLICK_CAT_COLS:
        counts = Counter(r[c] for r in learn if r[c] is not None)
        numbers[c] = {v: i for i, (v, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])), 1)}
    want = Counter((r["label"], *[means[c] if r[c] is None else float(r[c]) for c in CLICK_INT_COLS],
                    *[numbers[c].get(r[c], 0) for c in CLICK_CAT_COLS], r["day"]) for r in rows)
    assert Counter(map(tuple, got.collect())) == want
    later = spark.read.parquet(str(tmp_path / "set" / "test"))
    assert {r["day"] for r in later.select("day").distinct().collect()} == {r["day"] for r in rows if r["day"] > 5}
    again = click_training.encode_clicks(clicks.read_clicks(spark, sf0001).where("day > 5"), str(tmp_path / "set" / "encoding"))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, later.collect()))


def test_stream_scores_equal_table_scores_after_a_restart(spark, sf0001, tmp_path):
    log = clicks.read_clicks(spark, sf0001)
    click_training.fit_click_model(log.where("day <= 5")).write().save(str(tmp_path / "model"))
    later = log.where("day > 5")
    later.repartition(4).write.parquet(str(tmp_path / "source"))
    args = (spark, str(tmp_path / "source"), str(tmp_path / "model"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    first = jobs.run_click_scoring(*args, {"processingTime": "0 seconds"}, 1)
    jobs.await_batches(first, 1)
    first.stop()
    jobs.run_click_scoring(*args, None, 1).awaitTermination()
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    want = click_training.with_click_probability(later, model)
    got = spark.read.parquet(str(tmp_path / "table")).select(want.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_days_are_learned_once_and_in_order(spark, sf001, tmp_path):
    log = clicks.read_clicks(spark, sf001)
    folder = str(tmp_path / "state")

    def totals(scores):
        return {r["day"]: (r["n"], round(r["p"], 6)) for r in scores.groupBy("day").agg(F.count("*").alias("n"), F.sum("p").alias("p")).collect()}

    part = totals(click_training.learn_days(log.where("day <= 3"), folder))
    whole = totals(click_training.learn_days(log, folder))
    assert sorted(part) == [1, 2, 3] and sorted(whole) == [1, 2, 3, 4, 5, 6]
    assert {d: whole[d] for d in part} == part
    assert totals(click_training.learn_days(log, folder)) == whole
    fresh = click_training.click_daily_learning(spark, sf001, str(tmp_path / "fresh")).collect()
    assert {r["day"]: (r["impressions"], round(r["expected_clicks"], 6)) for r in fresh} == whole
    assert sum(r["auc"] for r in fresh) / len(fresh) >= 0.6
    assert abs(sum(r["expected_clicks"] for r in fresh) / sum(r["clicks"] for r in fresh) - 1) < 0.15


def test_benchmark_compares_models_on_the_same_rows(spark, sf001):
    rows = {r["model"]: r for r in click_training.click_model_benchmark(spark, sf001).collect()}
    best = next(r for r in rows.values() if r["is_best"])
    assert len(rows) == 4 and sum(r["is_best"] for r in rows.values()) == 1
    assert {r["n_test"] for r in rows.values()} == {clicks.read_clicks(spark, sf001).where("day > 5").count()}
    assert rows["baseline"]["auc"] == 0.5 and best["auc"] >= 0.6 and best["log_loss"] < rows["baseline"]["log_loss"]
    assert best["auc_gap"] == best["gap_error"] == 0
    assert all(r["gap_error"] > 0 for r in rows.values() if not r["is_best"])


def test_parts_are_encoded_like_the_whole(spark, sf0001, monkeypatch):
    whole = Counter(tuple(r) for r in click_training.click_training_set(spark, sf0001).collect())
    monkeypatch.setattr(click_training, "ENCODED_ROWS", 40)
    assert Counter(tuple(r) for r in click_training.click_training_set(spark, sf0001).collect()) == whole


def test_training_rows_are_dealt_out_evenly(spark, monkeypatch):
    monkeypatch.setattr(click_training, "TRAINED_ROWS", 50)
    dealt = click_training.spread(spark.range(2_000).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in dealt) == 2_000 and max(r["count"] for r in dealt) <= 60
    assert click_training.spread(spark.range(40).coalesce(1)).rdd.getNumPartitions() == 1
