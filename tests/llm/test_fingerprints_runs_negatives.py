"""Fingerprints, periodic runs and hard negatives against plain versions."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from featureflow.llm import fingerprints, hard_negatives, periodic_runs


def similarity(a, b):
    a, b = (collections.Counter((t or "").encode().split()) for t in (a, b))
    words = set(a) | set(b)
    return sum(min(a[w], b[w]) for w in words) / sum(max(a[w], b[w]) for w in words) if words else 1.0


def test_fingerprints_agree_as_often_as_texts_are_similar(spark, text):
    pairs = []
    for i in range(150):
        a, b = text(i, 120).split(), text(1000 + i, 120).split()
        pairs.append((i, " ".join(a), " ".join(a[:i % 120] + b[i % 120:])))
    one, other = (fingerprints.fingerprints(spark.createDataFrame([(p[0], p[k]) for p in pairs], "id long, text string"), ["id"])
                  for k in (1, 2))
    got = dict(one.join(other.withColumnRenamed("fingerprint", "other"), "id").select(
        "id", fingerprints.likeness("fingerprint", "other")).collect())
    errors = [got[i] - similarity(a, b) for i, a, b in pairs]
    assert abs(np.mean(errors)) < 0.03
    assert np.sqrt(np.mean(np.square(errors))) < 0.11


def test_fingerprints_of_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumns({"_row": F.lit(1), "_word": F.lit("x"), "fingerprint": F.lit(None).cast("string")})
    rows = [(r["doc_id"], r["source"], r["fingerprint"]) for r in fingerprints.fingerprints(docs, ["doc_id", "source"]).collect()]
    texts = {(r["doc_id"], r["source"]): r["text"] for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    by_text = collections.defaultdict(set)
    for i, source, found in rows:
        by_text[" ".join((texts[i, source] or "").split())].add(found)
    assert all(len(found) == 1 for found in by_text.values())
    assert len(set.union(*by_text.values())) >= len(by_text) - 1  # one text is a near copy
    assert fingerprints.fingerprints(docs.limit(0), ["doc_id"]).collect() == []


def plain_runs(words, shortest):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            smaller = any(part[r:] == part[:-r] for r in range(1, q))
            if len(part) >= max(shortest, 2 * q) and not smaller:
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found)


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(1, 70))]
        if rng.random() < 0.5:
            a = rng.randrange(len(words))
            p = rng.randint(1, len(words) - a)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        for shortest in (1, 5, 12):
            assert periodic_runs.find_runs(np.array(words), shortest) == plain_runs(words, shortest)


def test_runs_of_odd_rows(spark, odd_docs, text):
    loop = text(70, 9)
    looping = spark.createDataFrame([(50, f"one  two\n{loop} {loop}\t{loop} end", "a", 1), (51, "na " * 3000, "a", 1)], odd_docs.schema)
    docs = odd_docs.unionByName(looping).withColumns({"runs": F.lit("old"), "b.c": F.col("size")})
    rows = periodic_runs.with_runs(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = (r["text"] or "").encode().split()
        want = plain_runs(words, 12) if len(words) < 1000 else None
        if r["doc_id"] == 51:
            want = [(0, 3000, 1)]
        if want is not None:
            assert [tuple(x) for x in r["runs"]] == want
            gone = {i for s, n, p in want for i in range(s + p, s + n)}
            left = [w for i, w in enumerate(words) if i not in gone]
            assert r["collapsed"].encode() == b" ".join(left)
        assert r["b.c"] == r["size"]
    assert periodic_runs.with_runs(docs.limit(0)).collect() == []


def plain_negatives(rows):
    """``rows``: unique ids with a label and integer vectors of one length."""
    found = set()
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found |= {(a, positive, k, i, -p, -s) for k, (s, i) in enumerate(inside, 1)}
    return found


def test_negatives_equal_those_of_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 15)
    rng = random.Random(8)
    for size in (3, 10**8):  # many ties, and scores beyond the exact floats
        rows = [(i, rng.randrange(3), [rng.randint(-size, size) for _ in range(6)]) for i in range(300)]
        rows += [(300 + i, i % 3, rows[0][2]) for i in range(80)]  # one common vector
        odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0, None] * 3), (930, 1, []),
               (940, 1, [float("nan")] * 6), (950, 1, [float("inf")] * 6), (0, rows[0][1], [float(x) for x in rows[0][2]])]
        table = spark.createDataFrame([(i, n, [float(x) for x in v]) for i, n, v in rows] + odd,
                                      "vec_id long, label int, embedding array<double>")
        table = table.withColumns({"v": F.lit(1), "block": F.lit("x"), "anchor": F.lit("y")})
        got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, scale=1).collect()
        assert {tuple(r) for r in got} == plain_negatives(rows) and len(got) == len({tuple(r) for r in got})
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
