"""Suggested tags equal those of a model that lets every word vote."""

import math
import random
from collections import Counter

import pytest

from featureflow.operators import tag_index
from featureflow.plans import questions


@pytest.mark.parametrize("strongest", [1, 8])
def test_pruned_votes_equal_all_votes(spark, strongest, monkeypatch):
    monkeypatch.setattr(tag_index, "STRONGEST", strongest)
    rng = random.Random(9)
    tags = [f"t{i}" for i in range(12)]

    def made_up(tag):
        common = rng.choices(["a", "b", "c", "d", "e"], k=12)
        return common + [f"{tag}-{rng.randrange(4)}" for _ in range(rng.randrange(4))] + [f"w{rng.randrange(60)}" for _ in range(3)]

    train = []
    for _ in range(400):
        own = rng.sample(tags, rng.choices([0, 1, 2, 3], [1, 5, 3, 1])[0])
        train.append(([w for t in own or tags[:1] for w in made_up(t)], own))
    new = [(i, made_up(rng.choice(tags))) for i in range(120)] + [(900, []), (901, ["unknown"]), (902, ["a"])]
    index = tag_index.fit_tag_index(spark.createDataFrame(train, "words array<string>, tags array<string>"))
    got = {}
    for r in tag_index.suggest_tags(index, spark.createDataFrame(new, "id long, words array<string>"), "id").collect():
        got.setdefault(r["id"], {})[r["rank"]] = (r["tag"], r["score"])

    rows = [(set(w), t) for w, t in train if t]
    n_word = Counter(w for words, _ in rows for w in words)
    n_both = Counter((w, t) for words, own in rows for w in words for t in own)
    for i, words in new:
        sums = Counter()
        for w in set(words):
            for t in tags:
                sums[t] += math.log((len(rows) + 1) / (n_word[w] + 1)) * n_both[w, t] / (n_word[w] + tag_index.DOUBT)
        best = sorted(sums.values(), reverse=True)[:3] or [0.0] * 3
        assert sorted(got[i]) == [1, 2, 3] and len({t for t, _ in got[i].values()}) == 3
        assert [got[i][k][1] for k in (1, 2, 3)] == pytest.approx(best, abs=1e-8)
        for t, score in got[i].values():
            assert score == pytest.approx(sums[t], abs=1e-8)


def test_suggestions_hit_more_often_than_frequent_tags(spark, sf001):
    rows = questions.suggest_question_tags(spark, sf001).collect()
    own = {r["record_id"]: set(r["tags"].split(" ")) - {""} for r in questions.question_dump.ingest(
        spark.read.parquet(f"{sf001}/question_records.parquet")).collect()}
    suggested = {}
    for r in rows:
        suggested.setdefault(r["record_id"], set()).add(r["tag"])
    assert set(suggested) == set(own) and all(len(t) == 3 for t in suggested.values())
    used = Counter(t for r in questions.read_questions(spark, sf001).dropDuplicates().collect() for t in set((r["tags"] or "").split(" ")) - {""})
    frequent = {t for t, _ in used.most_common(3)}
    tagged = [i for i, tags in own.items() if tags]
    assert sum(bool(own[i] & suggested[i]) for i in tagged) >= sum(bool(own[i] & frequent) for i in tagged)
