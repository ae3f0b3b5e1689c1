"""Jobs without an SQL statement, compared with plain-Python models over the
test tables, or checked against their accuracy bounds."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from featureflow.functions.text import english_stop_words
from featureflow.plans import clicks, passengers, questions, records, survival
from featureflow.presets import FEATURES, TITLE_GROUPS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _title(name):
    if name is None or "," not in name:
        return None
    return re.match(r"[^,]*,([^.,]*)", name).group(1).strip(" ")


def _bucket(x, splits, clamp=False):
    if x is None:
        return None
    if x < splits[0] or x > splits[-1]:
        if not clamp:
            return None
        return 0.0 if x < splits[0] else float(len(splits) - 2)
    for i in range(len(splits) - 2):
        if x < splits[i + 1]:
            return float(i)
    return float(len(splits) - 2)


def _half_up(x, places):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _prepared(train_rows, rows):
    """Plain-Python model of the preparation fitted on ``train_rows``."""
    ports = Counter(r["embarked"] for r in train_rows if r["embarked"] not in (None, ""))
    fill = sorted(ports.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]

    def mean(col):
        vals = [r[col] for r in train_rows if r[col] not in (None, 0)]
        return _half_up(sum(vals) / len(vals), 2)

    fare_fill, age_fill = mean("fare"), mean("age")

    def index(values):
        counts = Counter(values)
        return {v: float(i) for i, (v, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0])))}

    sex_idx = index(r["sex"] for r in train_rows)
    cls_idx = index(r["pclass"] for r in train_rows)
    port_idx = index(fill if r["embarked"] in (None, "") else r["embarked"] for r in train_rows)
    out = {}
    for r in rows:
        port = fill if r["embarked"] in (None, "") else r["embarked"]
        fare = fare_fill if r["fare"] in (None, 0) else r["fare"]
        age = age_fill if r["age"] is None else r["age"]
        fare_log = round(math.log10(fare), 5) if fare > 0 else None
        out.setdefault(r["passenger_id"], []).append([
            sex_idx.get(r["sex"], float(len(sex_idx))),
            TITLE_GROUPS.get(_title(r["name"]), 0.0),
            cls_idx.get(r["pclass"], float(len(cls_idx))),
            port_idx.get(port, float(len(port_idx))),
            _bucket(age, [0, 13, 18, 23, 29, 34, 43, 150]),
            _bucket(fare_log, [0, 0.9, 1.2, 1.5, 10], clamp=True),
        ])
    return out


def test_prepare_scoring_set_matches_model(spark, folder):
    train = survival.read_passengers(spark, folder).collect()
    score = survival.read_passengers(spark, folder, scoring=True).collect()
    want = _prepared(train, score)
    got = {}
    for r in survival.prepare_scoring_set(spark, folder).collect():
        got.setdefault(r["passenger_id"], []).append([r[c] for c in FEATURES])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_assemble_features_matches_model(spark, folder):
    train = survival.read_passengers(spark, folder).collect()
    want = _prepared(train, train)
    got = {}
    for r in survival.assemble_features(spark, folder).collect():
        got.setdefault(r["passenger_id"], []).append(r["features"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def _chi2(pairs):
    n = len(pairs)
    rows, cols, cells = Counter(v for v, _ in pairs), Counter(y for _, y in pairs), Counter(pairs)
    stat = sum((cells[(v, y)] - rows[v] * cols[y] / n) ** 2 / (rows[v] * cols[y] / n) for v in rows for y in cols)
    return stat, (len(rows) - 1) * (len(cols) - 1)


def test_chi_square_scores_and_selection_match_model(spark, sf001):
    train = survival.read_passengers(spark, sf001).collect()
    feats = _prepared(train, train)
    by_id = Counter()
    pairs = {c: [] for c in FEATURES}
    for r in train:
        vec = feats[r["passenger_id"]][by_id[r["passenger_id"]]]
        by_id[r["passenger_id"]] += 1
        for i, c in enumerate(FEATURES):
            pairs[c].append((vec[i], r["survived"]))
    got = {r["feature"]: r for r in passengers.chi_square_scores(spark, sf001).collect()}
    for c in FEATURES:
        stat, dof = _chi2(pairs[c])
        assert abs(got[c]["statistic"] - stat) < 1e-6 * max(1.0, stat) and got[c]["dof"] == dof
    ranked = sorted(FEATURES, key=lambda c: (-got[c]["statistic"], FEATURES.index(c)))
    assert [got[c]["rank"] for c in ranked] == [1, 2, 3, 4, 5, 6]
    chosen = [c for c in FEATURES if c in ranked[:3]]
    rows = passengers.chi_square_select(spark, sf001).collect()
    assert all(len(r["selected"]) == 3 for r in rows)
    want = Counter((pid, tuple(v[FEATURES.index(c)] for c in chosen)) for pid, vs in feats.items() for v in vs)
    assert Counter((r["passenger_id"], tuple(r["selected"])) for r in rows) == want


def test_approx_distinct_within_five_percent(spark, folder):
    exact = {r["column_name"]: r["n_distinct"] for r in clicks.click_feature_profile(spark, folder).collect()}
    for r in clicks.approx_distinct_categories(spark, folder).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e


def test_approx_quantiles_rank_bound(spark, folder):
    rows = clicks.read_clicks(spark, folder).collect()
    for r in clicks.approx_integer_quantiles(spark, folder).collect():
        values = sorted(x[r["column_name"]] for x in rows if x[r["column_name"]] is not None)
        if not values:
            assert r["value"] is None
            continue
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_pca_matches_numpy(spark, folder):
    rows = [r for r in survival.read_passengers(spark, folder).collect()
            if r["fare"] is not None and r["pclass"] in ("1", "2", "3")]
    m = np.array([[r["fare"], float(r["pclass"])] for r in rows])
    vals, vecs = np.linalg.eigh(np.cov(m.T))
    got = sorted(passengers.pca(spark, folder).collect(), key=lambda r: r["component"])
    for comp, i in zip(got, [1, 0]):
        v = vecs[:, i] * (1 if vecs[0, i] > 0 or (vecs[0, i] == 0 and vecs[1, i] > 0) else -1)
        assert abs(comp["variance"] - vals[i]) <= 1e-9 * max(1.0, abs(vals[i]))
        assert abs(comp["fare_loading"] - v[0]) < 1e-9 and abs(comp["class_loading"] - v[1]) < 1e-9


def test_regex_tokens_and_stop_words_match_model(spark, folder):
    markup = re.compile(r"<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>", re.I | re.S)
    stop = set(english_stop_words())
    punct = set('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')
    got = Counter((r["id"], tuple(r["tokens"])) for r in questions.regex_tokenize(spark, folder).collect())
    want = Counter()
    for r in questions.read_questions(spark, folder).collect():
        text = markup.sub(" ", r["content"])
        for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                     ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&")]:
            text = text.replace(a, b)
        text = re.sub(r"[\t\n\x0b\f\r ]+", " ", text).strip(" ").lower()
        want[(r["id"], tuple(re.findall(r"[^\W_]+", text)))] += 1
    assert got == want
    got_sw = Counter((r["id"], tuple(r["tokens"])) for r in questions.remove_stopwords(spark, folder).collect())
    want_sw = Counter()
    for r in questions.read_questions(spark, folder).collect():
        words = [w for w in re.split(r"[\t\n\x0b\f\r ]+", r["title"].lower()) if w]
        words = ["".join(ch for ch in w if ch not in punct) for w in words]
        want_sw[(r["id"], tuple(w for w in words if w and w not in stop))] += 1
    assert got_sw == want_sw


def test_header_and_malformed_laws(spark, folder):
    lines = records.read_manifest_lines(spark, folder).collect()
    firsts = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        firsts.setdefault(r["file_name"], r["line"].removesuffix("\r"))
    headers = sum(1 for r in lines if r["line"].removesuffix("\r") == firsts[r["file_name"]])
    assert records.csv_drop_header(spark, folder).count() + headers == len(lines)
    scanned = {r["record_id"]: len(r["fields"]) for r in records.csv_multiline_scan(spark, folder).collect()}
    kept = {r["record_id"] for r in records.csv_drop_malformed(spark, folder).collect()}
    assert kept == {k for k, n in scanned.items() if n == 4}


def test_hashed_click_features_cover_every_feature(spark, sf001):
    for r in clicks.click_hashed_features(spark, sf001).limit(500).collect():
        assert sum(r["feature_values"]) == 39.0
        assert all(0 <= i < (1 << 18) for i in r["feature_indices"])
