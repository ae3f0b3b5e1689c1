"""A quality classifier trained from weak labels.

Several labellers each say of a document whether they object to it: lists of
insults, symbols, shouting, repetition, and two scorers fitted to separate
halves of a labelled sample. None is reliable alone. Expectation maximisation
over how often each combination of objections occurs estimates how often every
labeller is right, without true labels, and gives each combination a
probability. These probabilities train a linear scorer on hashed words, word
beginnings and text statistics, which judges all documents.

The number of combinations and the hashed weights have fixed sizes. Scorers
are fitted to bounded samples; combinations are counted over all documents.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import documents, make_room
from featureflow.session import load_table, small_batches

#: Common English insults: names for people, and words of contempt. Each list is a labeller of its own.
INSULTS = (frozenset(b"""
    bastard bitch buffoon clown coward creep cretin dimwit dunce fool freak halfwit idiot imbecile jerk liar loser
    lunatic moron nitwit rat scum scumbag simpleton swine trash twit vermin weirdo wimp""".split()), frozenset(b"""
    brainless clueless contemptible despicable disgraceful disgusting dumb filthy hideous idiotic ignorant lousy
    moronic nasty pathetic repulsive rotten shameful stupid ugly useless vile worthless""".split()))
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hashed features; the first 64 places are levels of text statistics.
BINS, STATISTICS = 1 << 20, 64
#: Most labelled documents, and most documents overall, that scorers are fitted to.
LABELLED_ROWS, TRAINING_ROWS = 12_000, 12_000
#: Texts that are read at a time while scorers are fitted.
STEP = 2_000
#: Most words remembered per task.
REMEMBERED = 100_000
LABELLERS = ("insults_a", "insults_b", "symbols", "shouting", "repeats", "fitted_a", "fitted_b")


class Places(dict):
    """The hashed places of a word and its beginnings, worked out once; only
    those in ``chosen``, if given."""

    def __init__(self, chosen: np.ndarray | None = None):
        super().__init__()
        self.chosen = None if chosen is None else frozenset(chosen.tolist())

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        letters = word.strip(b".,;:!?\"'()[]").decode("utf-8", "replace")
        found = {STATISTICS + zlib.crc32(f"{n} {letters[:n]}".encode()) % (BINS - STATISTICS) for n in (4, 6, 99)}
        found = tuple(found if self.chosen is None else found & self.chosen)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


def read_text(text: str | None, places: Places) -> tuple[np.ndarray, int]:
    """Hashed features of a whole text, and the objections of the labellers
    that need no fitting, as bits."""
    raw = (text or "").encode("utf-8", "replace")
    words = (text or "").lower().encode("utf-8", "replace").split()
    n = max(1, len(words))
    distinct = set(words)
    symbols = (len(raw) - len(raw.translate(None, SYMBOLS))) / n
    shouts = (len(raw) - len(raw.translate(None, CAPITALS))) / max(1, len(raw))
    repeats = sum(map(operator.eq, words, words[1:])) / n
    said = [not distinct.isdisjoint(insults) for insults in INSULTS] + [symbols > 0.15, shouts > 0.3, repeats > 0.2]
    levels = (16 * k + min(15, int(x * 16)) for k, x in enumerate((symbols, shouts, repeats)))
    features = set(chain.from_iterable(map(places.__getitem__, distinct)))
    features.update(levels)
    return np.fromiter(features, np.int32, len(features)), sum(1 << k for k, x in enumerate(said) if x)


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeller objects, per class, and a probability for each
    combination that its documents deserve rejection.

    ``votes`` has a row of 0 and 1 per combination, ``counts`` how many
    documents have it. Labellers are taken as independent given the true class.
    It starts from the belief that an objection is usually right.
    """
    votes = votes.astype(float)
    chance = np.where(votes.any(axis=1), 0.8, 0.02)
    rates = np.full((2, votes.shape[1]), 0.5)
    for _ in range(rounds):
        rates = np.clip([(w @ votes + 0.1) / (w.sum() + 1.0) for w in (counts * (1 - chance), counts * chance)], 1e-6, 1 - 1e-6)
        prior = np.clip((counts * chance).sum() / max(1.0, counts.sum()), 1e-6, 0.5)
        odds = (math.log(prior / (1 - prior)) + votes @ np.log(rates[1] / rates[0])
                + (1 - votes) @ np.log((1 - rates[1]) / (1 - rates[0])))
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        done, chance = np.abs(new - chance).max(initial=0) < 1e-6, new
        if done:
            break
    return rates, chance


def fit_scorer(features: list[np.ndarray], chance: np.ndarray, rounds: int = 200, penalty: float = 1e-4,
               contrast: float = 5.0) -> np.ndarray:
    """Weights of a logistic regression on hashed features; the last is the
    constant.

    Only features whose frequency differs between the two classes by more than
    ``contrast`` standard errors get a weight: most words are rare, and would
    otherwise drown the telling ones.
    """
    weights = np.zeros(BINS + 1, np.float32)
    n = len(features)
    if not n:
        return weights
    columns, rows = np.concatenate(features), np.repeat(np.arange(n), [len(f) for f in features])
    bad, every = np.bincount(columns, chance[rows], BINS), np.bincount(columns, minlength=BINS)
    n_bad, n_good = max(1.0, chance.sum()), max(1.0, n - chance.sum())
    share = (every + 1) / (n + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
    chosen = np.abs(bad / n_bad - (every - bad) / n_good) > contrast * error
    size = int(chosen.sum())
    used = chosen[columns]
    columns, rows = (np.cumsum(chosen) - 1)[columns[used]], rows[used]
    w, memory = np.zeros(size + 1), np.full(size + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(rows, w[columns], n) + w[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - chance
        slope = np.append(np.bincount(columns, miss[rows], size) / n + penalty * w[:-1], miss.mean())
        memory += slope**2
        w -= 0.3 * slope / np.sqrt(memory)
    weights[:-1][chosen], weights[-1] = w[:-1], w[-1]
    return weights


def bounded_sample(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``by``; never more
    than 1.2 times as many."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*by), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(int(1.2 * rows))


def _with_features(texts: DataFrame, chance_of) -> tuple[list[np.ndarray], np.ndarray]:
    """Features of a bounded sample (``text, value``) and ``chance_of`` its
    features, objections and value."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        places = Places()
        for batch in batches:
            rows = [(*read_text(t, places), v) for t, v in zip(*[c.to_pylist() for c in batch.columns], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                              pa.array([float(chance_of(*r)) for r in rows], pa.float64())],
                                             names=["features", "chance"])

    with small_batches(texts.sparkSession, STEP):
        known = texts.mapInArrow(read, "features array<int>, chance double").toArrow()
    return [f.values.to_numpy() for f in known["features"]], known["chance"].to_numpy()


def fit_to_labels(docs: DataFrame, labels: DataFrame | None) -> np.ndarray:
    """Weights of two scorers, each fitted to half of a bounded sample of
    labelled documents (``doc_id, quality, toxic``); without labels they
    never object."""
    none = np.zeros((BINS + 1, 2), np.float32)
    none[-1] = -1
    if labels is None:
        return none
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    sample = bounded_sample(labels.where("doc_id is not null"), LABELLED_ROWS, "doc_id")
    sample = sample.select(F.col("doc_id").alias("_id"), bad.cast("int").alias("_bad"))
    # The sample has a fixed largest size, so it can go to every task.
    texts = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "_bad")
    features, chance = _with_features(texts, lambda features, said, value: value)
    halves = [fit_scorer(features[k::2], chance[k::2]) if len(features) > 1 else none[:, k] for k in (0, 1)]
    return np.stack(halves, axis=1)


def classify(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``docs`` (with ``doc_id``, ``text``) plus ``objections`` (bits, in the
    order of ``LABELLERS``), ``score`` (log odds that the document deserves
    rejection) and ``rejected``.

    Null and empty texts have no words and are judged by the constant and
    their statistics. Repeated rows get equal scores. An empty table gives an
    empty result.
    """
    fitted = fit_to_labels(docs.select("doc_id", "text"), labels)
    telling = np.flatnonzero(fitted[:-1].any(axis=1))

    def objections(features: np.ndarray, said: int, weights: np.ndarray = fitted) -> int:
        scores = weights[features].sum(axis=0) + weights[-1]
        return said | int(scores[0] > 0) << 5 | int(scores[1] > 0) << 6

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        places, seen = Places(telling), Counter()
        for batch in batches:
            seen.update(objections(*read_text(t.as_py(), places)) for t in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())],
                                         names=["objections", "n"])

    with small_batches(docs.sparkSession, STEP):
        seen = docs.select("text").mapInArrow(count, "objections bigint, n bigint").groupBy("objections").agg(
            F.sum("n").alias("n")).orderBy("objections").collect()  # one row per combination, 128 at most
    said = np.array([r["objections"] for r in seen], np.int64)
    chances = label_model(said[:, None] >> np.arange(len(LABELLERS)) & 1, np.array([r["n"] for r in seen], float))[1]
    chance = dict(zip(said.tolist(), chances.tolist(), strict=True))

    sample = bounded_sample(docs.select("doc_id", "text"), TRAINING_ROWS, "doc_id", "text").select("text", F.lit(0).alias("_none"))
    weights = fit_scorer(*_with_features(sample, lambda f, s, _: chance.get(objections(f, s), 0.0)))
    every = np.column_stack([fitted, weights])
    used = np.union1d(np.arange(STATISTICS), np.flatnonzero(every[:-1].any(axis=1)))
    weights, constant = every[used], every[-1].copy()  # most places have no weight: tasks get the others only

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        places = Places(used)
        for batch in batches:
            said, scores = [], []
            for t in batch["text"]:
                features, own = read_text(t.as_py(), places)
                a, b, final = (weights[np.searchsorted(used, features)].sum(axis=0) + constant).tolist()
                said.append(own | (a > 0) << 5 | (b > 0) << 6)
                scores.append(final)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(said, pa.int64()), pa.array(scores, pa.float64()), pa.array([s > 0 for s in scores], pa.bool_())],
                names=[*batch.schema.names, "objections", "score", "rejected"])

    own = docs.select(*[c for c in docs.columns if c not in ("objections", "score", "rejected")])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    return own.mapInArrow(score, f"{schema}, objections bigint, score double, rejected boolean")


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document of ``documents``."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return classify(docs, load_table(spark, data_dir, "labels")).drop("text")
