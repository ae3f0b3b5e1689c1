"""Bands, feature choice, errors of ROC areas and components against plain
calculations on small invented tables, and tag coverage on real questions."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from featureflow.functions import text
from featureflow.operators import bands, relevance, roc, stats
from featureflow.plans import questions


def separation(rows, cuts):
    rate = sum(y for _, y in rows) / len(rows)
    total = 0.0
    for lo, hi in zip(cuts, cuts[1:]):
        inside = [y for x, y in rows if lo <= x < hi]
        total += len(inside) * (sum(inside) / len(inside) - rate) ** 2
    return total


def test_bands_separate_as_well_as_any(spark):
    rng = random.Random(3)
    values = [float(rng.randint(1, 14)) for _ in range(300)]
    rows = [(x, int(rng.random() < (0.8 if 4 <= x < 9 else 0.3))) for x in values]
    table = spark.createDataFrame([*rows, (None, 1), (0.0, 1), (float("nan"), 0)], "x double, y int")
    found = bands.outcome_bands(table, "x", "y", 4)
    edges = sorted(set(values))
    best = max(separation(rows, [edges[0], *cut, math.inf]) for cut in itertools.combinations(edges[1:], 3))
    got = separation(rows, [*[b[1] for b in found], math.inf])
    assert got == pytest.approx(best)
    assert sum(b[3] for b in found) == len(rows) and found[-1][2] == edges[-1]
    assert all(a[2] == b[1] for a, b in zip(found, found[1:]))
    few = bands.outcome_bands(spark.createDataFrame([(2.0, 1), (3.0, 0), (3.0, 1)], "x double, y int"), "x", "y", 7)
    assert few == [(0, 2.0, 3.0, 1, 1), (1, 3.0, 3.0, 2, 1)]
    assert bands.outcome_bands(table.limit(0), "x", "y", 4) == []


def test_many_values_are_reduced_to_steps_first(spark):
    rng = random.Random(7)
    rows = [(x, int(rng.random() < (0.7 if 0.2 < x < 0.5 else 0.3))) for x in (rng.lognormvariate(0, 1) for _ in range(5000))]
    table = spark.createDataFrame([*rows, *rows[:1] * 900], "x double, y int")
    coarse, fine = bands.value_steps(table, "x", "y", most=150), bands.value_steps(table, "x", "y", most=10_000)
    assert len(coarse) <= 151 and len(fine) == 5000 and coarse[:, 2].sum() == fine[:, 2].sum() == 5900

    def reached(steps):
        cuts = [*bands.best_cut(steps[:, 2], steps[:, 3], 4), len(steps)]
        return sum(steps[a:b, 3].sum() ** 2 / steps[a:b, 2].sum() for a, b in zip(cuts, cuts[1:])) - steps[:, 3].sum() ** 2 / steps[:, 2].sum()

    assert reached(coarse) >= 0.95 * reached(fine)


def information(rows, f, g, y):
    n = Counter((r[f], None if g is None else r[g], r[y]) for r in rows)
    sums = defaultdict(int)
    for (a, b, c), k in n.items():
        for key in ((b,), (a, b, "x"), (b, c, "y")):
            sums[key] += k
    return sum(k * math.log(k * sums[b,] / (sums[a, b, "x"] * sums[b, c, "y"])) for (a, b, c), k in n.items()) / len(rows)


def test_of_two_copies_one_feature_is_chosen(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(500):
        a, b, c = rng.randrange(3), rng.choice([0, 1, None]), rng.randrange(2)
        rows.append((a, b, 5 - a, c, int(rng.random() < 0.2 + 0.3 * (a == 1) + 0.3 * (b == 1))))
    table = spark.createDataFrame(rows, "a int, b int, copy int, noise int, y int")
    names = ["a", "b", "copy", "noise"]
    got = relevance.mutual_information(table, names, "y")
    for (f, g), value in got.items():
        assert value == pytest.approx(information(rows, names.index(f), None if g is None else names.index(g), 4), abs=1e-12)
    chosen = [f for f, _ in relevance.nonredundant_order(table, names, "y")]
    assert chosen[:2] in (["a", "b"], ["b", "a"]) and "copy" not in chosen
    assert relevance.nonredundant_order(table.limit(0), names, "y") == []


def test_errors_of_areas_equal_a_direct_calculation(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(6), rng.choice([None, *range(9)]), int(rng.random() < 0.4)) for _ in range(200)]
    found = roc.area_moments(spark.createDataFrame(rows, "a int, b int, y int"), ["a", "b"], "y")
    places = {}
    for i, s in enumerate("ab"):
        high, low = ([-1 if r[i] is None else r[i] for r in rows if r[2] == y] for y in (1, 0))
        places[s] = ([np.mean([(p > q) + (p == q) / 2 for q in low]) for p in high], [np.mean([(p > q) + (p == q) / 2 for p in high]) for q in low])
        assert found["area"][s] == pytest.approx(np.mean(places[s][0]))
    for s, t in itertools.product("ab", repeat=2):
        want = sum(np.cov(places[s][k], places[t][k])[0, 1] / len(places[s][k]) for k in (0, 1))
        assert found["covariance"][s, t] == pytest.approx(want)
    one_sided = roc.area_moments(spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "a int, y int"), ["a"], "y")
    assert (one_sided["n_pos"], one_sided["n_neg"], one_sided["area"]["a"]) == (2, 1, None)


def test_components_equal_those_of_the_whole_matrix(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * [1, 100, 1e5, 1, 1] + 7
    x[:, 3] = 2.0
    found = stats.standard_components(spark.createDataFrame(x.tolist(), ["a", "b", "c", "constant", "d"]), ["a", "b", "c", "constant", "d"])
    z = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0, ddof=1), 1)
    want = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1]
    assert [v for _, v, _, _ in found] == pytest.approx(want, abs=1e-9)
    assert sum(v for _, v, _, _ in found) == pytest.approx(4)
    for _, variance, _, v in found:
        assert np.cov(z.T) @ v == pytest.approx(variance * np.array(v), abs=1e-9)
        assert next(k for k in v if abs(k) > 1e-6) > 0


def test_tag_coverage_equals_a_plain_count(spark, sf0001):
    got = {r["tag"]: tuple(r)[1:4] for r in questions.question_answer_tag_coverage(spark, sf0001).collect()}
    rows = questions.with_clean_text(questions.read_questions(spark, sf0001)).collect()
    tags = sorted({t for r in rows for t in (r["tags"] or "").split(" ") if t})
    cleaned = spark.createDataFrame([(t, t.replace("-", " ")) for t in tags], "tag string, words string")
    own = {r["tag"]: set(r["w"]) for r in cleaned.select("tag", text.clean_words("words").alias("w")).collect()}
    ids = {t: (set(), set(), set()) for t in tags}
    for r in rows:
        body = set(r["content_clean"].split(" "))
        for t in {t for t in (r["tags"] or "").split(" ") if t}:
            for found, ok in zip(ids[t], (True, own[t] & body, own[t] and own[t] <= body)):
                if ok:
                    found.add(r["id"])
    assert got == {t: tuple(map(len, found)) for t, found in ids.items()}
