"""Results that must not depend on partitioning, exchange reuse or reloads."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from featureflow.operators import bayes, stats
from featureflow.operators.ordered import positions
from featureflow.plans import passengers, survival
from featureflow.sources import click_log


@pytest.fixture
def shuffle(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.exchange.reuse")
    before = {k: spark.conf.get(k) for k in keys}

    def put(partitions, reuse="true"):
        spark.conf.set(keys[0], str(partitions))
        spark.conf.set(keys[1], reuse)

    yield put
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("partitions, reuse", [(3, "true"), (8, "false"), (200, "false")])
def test_ranks_and_roc_area_of_many_values(spark, shuffle, partitions, reuse):
    shuffle(partitions, reuse)
    n = 150_000
    rows = spark.range(n).select(F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("score"), (F.pmod(F.hash("id"), F.lit(3)) == 0).cast("int").alias("y"))
    ranked = positions(rows.select("score").distinct(), [F.col("score").asc()]).agg(
        F.count_distinct("position"), F.min("position"), F.max("position"), F.count(F.lit(1))).first()
    assert ranked[0] == ranked[3] and ranked[1] == 0 and ranked[2] == ranked[3] - 1
    got = stats.area_under_roc(rows, "score", "y").first()
    pairs = sorted((r["score"], r["y"]) for r in rows.collect())
    below = wins = 0
    for _, y in pairs:
        wins, below = (wins + below, below) if y else (wins, below + 1)
    assert math.isclose(got["auc"], wins / (below * (n - below)), abs_tol=1e-9)


def test_forest_is_the_same_under_any_shuffle_width(spark, shuffle, sf001):
    results = []
    for partitions in (3, 8):
        shuffle(partitions)
        results.append(sorted(tuple(r) for r in survival.random_forest(spark, sf001).collect()))
    assert results[0] == results[1]


# Made-up click lines: valid ones, one with a word where a number belongs.
GOOD = "\t".join(["1", "9000000000000000000", *["2"] * 12, *["0a0b0c0d"] * 26])
BAD = GOOD.replace("9000000000000000000", "many")
TOO_LONG = GOOD.replace("9000000000000000000", "99999999999999999999")


def _write_days(spark, path, days):
    rows = [(d, line) for d, lines in days.items() for line in lines]
    spark.createDataFrame(rows, "day int, value string").coalesce(1).write.partitionBy("day").text(path)


def test_reloading_a_day_replaces_rows_and_rejected_lines(spark, tmp_path):
    table = str(tmp_path / "table")
    _write_days(spark, str(tmp_path / "a"), {0: [GOOD, BAD], 1: [GOOD, GOOD, TOO_LONG]})
    state = lambda: (Counter(r["day"] for r in click_log.read_table(spark, table).collect()),
                     Counter(r["day"] for r in click_log.read_rejected(spark, table).collect()))
    click_log.ingest(spark, str(tmp_path / "a"), table)
    assert state() == ({0: 1, 1: 2}, {0: 1, 1: 1})
    assert click_log.read_table(spark, table).first()["i1"] == 9000000000000000000
    click_log.ingest(spark, str(tmp_path / "a"), table, days=[0])
    assert state() == ({0: 1, 1: 2}, {0: 1, 1: 1})
    _write_days(spark, str(tmp_path / "b"), {1: [BAD]})
    click_log.ingest(spark, str(tmp_path / "b"), table)
    assert state() == ({0: 1}, {0: 1, 1: 1})


def test_naive_bayes_equals_a_plain_model(spark):
    train = [("x", ["a", "a", "b"]), ("x", ["c"]), ("y", ["b", "b", "d"]), ("z", []), ("y", ["a"]), ("y", ["e", "e"])]
    test = [(k, w) for k, w in enumerate([["a"], ["b", "b"], ["new"], [], ["d", "a", "a", "a"], ["c", "c", "b"], ["e"] * 5])]
    got = {r["id"]: r["tag"] for r in bayes.classify(
        spark.createDataFrame(train, "tag string, words array<string>"),
        spark.createDataFrame(test, "id int, words array<string>"), "tag", "id").collect()}
    counts, rows = defaultdict(Counter), Counter(t for t, _ in train)
    for tag, words in train:
        counts[tag].update(words)
    vocabulary = {w for _, words in train for w in words}

    def score(tag, words):
        total = sum(counts[tag].values()) + len(vocabulary)
        return math.log(rows[tag] / len(train)) + sum(math.log((counts[tag][w] + 1) / total) for w in words if w in vocabulary)

    assert got == {k: min(rows, key=lambda t: (round(-score(t, words), 9), t)) for k, words in test}


def test_fare_bands_cover_all_rows(spark, sf001):
    rows = passengers.outcome_rate_fare_band(spark, sf001).collect()
    assert sum(r["n"] for r in rows) == survival.read_passengers(spark, sf001).count()
    assert {r["fare_bucket"] for r in rows} <= {0.0, 1.0, 2.0, 3.0, None}
