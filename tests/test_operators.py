"""Operators checked against brute force on small invented tables."""

import random

from pyspark.sql import functions as F

from featureflow.operators import encode, impute, profile, selection, stats, tags
from featureflow.operators.ordered import positions, prefix_sums


def test_outcome_rate_keeps_groups_without_positives(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 0), (None, 1)], "c string, y int")
    got = {r["c"]: (r["n"], r["positives"], r["rate"]) for r in profile.outcome_rate(df, "c", "y").collect()}
    assert got == {"a": (2, 1, 0.5), "b": (1, 0, 0.0), None: (1, 1, 1.0)}


def test_mode_imputer_ignores_blank_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("",), (None,)], "e string")
    model = impute.ModeImputer(inputCols=["e"]).fit(df)
    assert model.getFills() == ["a"]
    assert [r[0] for r in model.transform(df).collect()] == ["b", "a", "b", "a", "a", "a"]


def test_mean_imputer_uses_training_rows_only(spark):
    train = spark.createDataFrame([(10.0,), (0.0,), (None,), (20.5,)], "f double")
    score = spark.createDataFrame([(0.0,), (100.0,), (None,)], "f double")
    model = impute.MeanImputer(inputCols=["f"]).fit(train)
    assert [r[0] for r in model.transform(score).collect()] == [15.25, 100.0, 15.25]


def test_positions_match_sorting_with_many_buckets(spark):
    rnd = random.Random(7)
    rows = [(g, f"v{i:04d}", rnd.randint(1, 20)) for g in "xyz" for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v string, n long")
    got = positions(df, [F.col("n").desc(), F.col("v").asc()], ["g"], num_buckets=13).collect()
    expected = {}
    for g in "xyz":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i for i, r in enumerate(ordered)})
    assert {(r["g"], r["v"]): r["position"] for r in got} == expected


def test_prefix_sums_without_groups(spark):
    rows = [(float(i), i % 3) for i in range(100)]
    df = spark.createDataFrame(rows, "s double, w long")
    got = {r["s"]: r["w_before"] for r in prefix_sums(df, [F.col("s")], ["w"], num_buckets=7).collect()}
    assert got == {float(i): sum(j % 3 for j in range(i)) for i in range(100)}


def _auc_brute(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_area_under_roc_with_ties(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 15)), rnd.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = stats.area_under_roc(df, "s", "y").first()
    assert abs(got["auc"] - _auc_brute(rows)) < 1e-12
    assert got["n_pos"] + got["n_neg"] == 400


def test_chi_square_matches_definition(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("abc"), rnd.choice([1.0, 2.0, None]), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a string, b double, y int")
    got = {r["feature"]: r for r in selection.chi_square_table(df, ["a", "b"], "y").collect()}
    for i, name in enumerate(["a", "b"]):
        values = sorted({r[i] for r in rows}, key=str)
        n = len(rows)
        stat = 0.0
        for v in values:
            for lab in (0, 1):
                obs = sum(1 for r in rows if r[i] == v and r[2] == lab)
                exp = sum(1 for r in rows if r[i] == v) * sum(1 for r in rows if r[2] == lab) / n
                stat += (obs - exp) ** 2 / exp
        assert abs(got[name]["statistic"] - stat) < 1e-9
        assert got[name]["dof"] == len(values) - 1


def test_chi_square_top_k_prefers_perfect_predictor(spark):
    # An 80% predictor is listed before a perfect one; k = 1 keeps the perfect one.
    rows = [(float(y if i % 5 else 1 - y), float(y), y) for i, y in enumerate([i % 2 for i in range(2000)])]
    df = spark.createDataFrame(rows, "weak double, perfect double, label int")
    model = selection.ChiSquareTopK(inputCols=["weak", "perfect"], labelCol="label", k=1).fit(df)
    assert model.getSelectedCols() == ["perfect"]


def test_frequency_index_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    got = {r["value"]: r["idx"] for r in encode.frequency_index(df, ["x"]).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_histogram_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "f double")
    got = {r["bin"]: r["n"] for r in profile.histogram(df, "f", 10).collect()}
    assert got[1] == 1 and got[2] == 1 and got[10] == 1 and sum(got.values()) == 3 and len(got) == 10


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "f double")
    rows = profile.histogram(df, "f", 50).collect()
    assert rows[0]["n"] == 2 and all(r["density"] is None for r in rows)


def test_quality_report_counts(spark):
    df = spark.createDataFrame([(1, " ", 0.0), (1, " ", 0.0), (2, None, 1.0), (3, "x", None)], "i int, s string, d double")
    got = {r["column_name"]: r for r in profile.quality_report(df).collect()}
    assert got["s"]["n_blank"] == 2 and got["s"]["n_null"] == 1
    assert got["d"]["n_zero"] == 2 and got["d"]["n_null"] == 1
    assert all(r["n_repeated"] == 1 and r["n_rows"] == 4 for r in got.values())


def test_explode_tags_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a  a"), (2, None), (3, "")], "id long, tags string")
    got = [(r["id"], r["tag"]) for r in tags.explode_tags(df).collect()]
    assert sorted(got) == [(1, ""), (1, "a"), (1, "a"), (3, "")]


def test_tag_pairs_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 40), " ".join(rnd.choice("abcdef") for _ in range(rnd.randint(0, 4)))) for _ in range(200)]
    df = spark.createDataFrame(rows, "id long, tags string")
    expected = {}
    for i, t in rows:
        ts = sorted({p for p in t.split(" ") if p})
        for x in range(len(ts)):
            for y in range(x + 1, len(ts)):
                expected.setdefault((ts[x], ts[y]), set()).add(i)
    got = {(r["tag_a"], r["tag_b"]): r["n_questions"] for r in tags.tag_pairs(df).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_duplicate_ids_versions(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", "x"), (2, "b", "x"), (3, "c", "y")],
                               "id long, t string, u string")
    got = {r["id"]: (r["n_rows"], r["n_versions"]) for r in tags.duplicate_ids(df, "id", ["t", "u"]).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def test_log2_bins_are_exact(spark):
    values = [-5, 0, 1, 2, 3, 7, 8, 1023, 1024, 2**40 - 1, 2**40]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(stats.log2_bin(F.col("v"))).collect()]
    assert got == [-1] + [(v + 1).bit_length() - 1 for v in values[1:]]


def test_pca_axis_aligned(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.5), (0.0, -0.5)], "a double, b double")
    got = stats.principal_components(df, "a", "b", ("la", "lb")).collect()
    assert got[0]["la"] == 1.0 and got[0]["lb"] == 0.0
    assert got[1]["la"] == 0.0 and got[1]["lb"] == 1.0
    assert got[0]["variance"] > got[1]["variance"]


def test_log10_histogram(spark):
    df = spark.createDataFrame([(1.0,), (10.0,), (100.0,), (0.0,), (None,)], "f double")
    rows = profile.histogram(df, "f", 2, log10=True).collect()
    assert [r["n"] for r in rows] == [1, 2] and rows[0]["bin_lo"] == 0.0 and rows[1]["bin_hi"] == 2.0


def test_area_under_roc_per_group(spark):
    rnd = random.Random(9)
    rows = [(g, float(rnd.randint(0, 9)), rnd.randint(0, 1)) for g in "ab" for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in stats.area_under_roc(df, "s", "y", by=["g"]).collect()}
    for g in "ab":
        assert abs(got[g] - _auc_brute([(s, y) for gg, s, y in rows if gg == g])) < 1e-12


def test_outcome_rate_ordered_by_value(spark):
    df = spark.createDataFrame([("c", 1), ("a", 0), ("b", 1), ("a", 1)], "c string, y int")
    assert [r["c"] for r in profile.outcome_rate(df, "c", "y", ordered=True).collect()] == ["a", "b", "c"]
