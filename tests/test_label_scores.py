"""Block-wise label scores equal one plain matrix product."""

import random
from collections import Counter

import pytest

from featureflow.operators import label_scores


def test_scores_of_many_blocks_equal_plain_sums(spark, monkeypatch):
    for name, value in (("TEXT_WORDS", 300), ("WEIGHTS", 200), ("LABELS", 7)):
        monkeypatch.setattr(label_scores, name, value)
    rng = random.Random(4)
    weights = [(f"l{i}", w, rng.random()) for i in range(30) for w in rng.sample(range(-40, 40), 25)]
    texts = [(i, rng.sample(range(-50, 50), n), [float(rng.randrange(1, 4)) for _ in range(n)]) for i, n in enumerate([0, 1, *[20] * 60])]
    found = label_scores.best_labels(spark.createDataFrame(texts, "text long, words array<bigint>, uses array<double>"),
                                     spark.createDataFrame(weights, "label string, word bigint, weight double"), 2).collect()
    got = {}
    for r in found:
        got.setdefault(r["text"], []).append(r["score"])
    for text, words, uses in texts:
        sums = Counter()
        for label, word, weight in weights:
            sums[label] += weight * dict(zip(words, uses)).get(word, 0)
        assert sorted(got[text], reverse=True)[:2] == pytest.approx(sorted(sums.values(), reverse=True)[:2])
    assert len(found) < 62 * 30
