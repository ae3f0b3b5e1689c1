"""Score documents with a byte model learnt from the corpus itself.

The model (``ppm``) is a trie of byte contexts with counts over all training
documents. It grows with the corpus, so no machine holds it whole. Documents
are cut into chunks of some megabytes. Every chunk lists its distinct grams
and words with their training counts and asks, for each branch of the trie,
what these are worth. A branch adds up the counts of all chunks, works out its
chances once, and answers each chunk with exactly the grams it asked about.

A chunk sends one row to each branch, and there are as many branches as
chunks, so neither side grows with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm import ppm
from featureflow.llm.common import documents

#: Bytes of text in a chunk, and read at a time within it.
CHUNK_BYTES, STEP_BYTES = 16 << 20, 2 << 20
#: Fewest branches, so that common contexts do not pile up in one.
LEAST_BRANCHES = 64
#: Grams looked up together: the place of each fits beside it in 64 bits.
BLOCK = 1 << 64 - ppm.WIDTH
FOLDS, HELD_OUT = 5, 1

GRAMS, WORDS = 0, 1


def _steps(texts: list[bytes], size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, k + 1
            first, held = k + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(counts), len(distinct)).astype(np.int64)


def _gram_counts(texts: list[bytes], training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of all texts, with their counts in the training texts."""
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for learn in (True, False):
        chosen = [t for t, x in zip(texts, training, strict=True) if x == learn]
        for a, b in _steps(chosen):
            found, n = np.unique(ppm.grams(chosen[a:b])[0], return_counts=True)
            keys.append(found)
            counts.append(n if learn else np.zeros(len(found), np.int64))
    return _merge(keys, counts)


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


def _word_counts(texts: list[bytes], training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all distinct words, with their counts in the training texts."""
    learnt, others = Counter(), set()
    for text, learn in zip(texts, training, strict=True):
        (learnt if learn else others).update(text.lower().split())
    others.difference_update(learnt)
    return _merge([_hashes(learnt), _hashes(others)],
                  [np.fromiter(learnt.values(), np.int64), np.zeros(len(others), np.int64)])


def _values_at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` at each ``wanted`` gram, all of which are in sorted ``keys``.
    Blocks are looked up in sorted order, which reads ``keys`` from end to end."""
    result = np.empty(len(wanted))
    bits = np.uint64(64 - ppm.WIDTH)
    for start in range(0, len(wanted), BLOCK):
        part = wanted[start:start + BLOCK].astype(np.uint64)
        part = np.sort(part << bits | np.arange(len(part), dtype=np.uint64))
        place, part = (part & np.uint64(BLOCK - 1)).astype(np.int64), (part >> bits).view(np.int64)
        new = np.append(True, part[1:] != part[:-1])
        result[start + place] = values[np.searchsorted(keys, part[new])][np.cumsum(new) - 1]
    return result


def _branch(kind: int, keys: np.ndarray, branches: int) -> np.ndarray:
    """The branch of each key; grams by the last two bytes of their context."""
    part = (keys >> 8 & 0xFFFF) * 2654435761 >> 8 if kind == GRAMS else keys
    return part % branches


def _texts(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    return ([t.encode() for t in table["text"].to_pylist()],
            ~table["held_out"].to_numpy(zero_copy_only=False).astype(bool))


def _ask(branches: int):
    def ask(table: pa.Table) -> pa.Table:
        texts, training = _texts(table)
        rows = []
        for kind, counted in ((GRAMS, _gram_counts), (WORDS, _word_counts)):
            keys, counts = counted(texts, training)
            of = _branch(kind, keys, branches)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(branches + 1))
            for b in range(branches):
                mine = order[ends[b]:ends[b + 1]]
                rows.append((kind, b, keys[mine].tobytes(), counts[mine].astype(np.int32).tobytes()))
        kinds, of, keys, counts = zip(*rows, strict=True)
        return pa.table({"kind": pa.array(kinds, pa.int32()), "branch": pa.array(of, pa.int32()),
                         "chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return ask


def _answer(pairs: np.ndarray):
    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), np.int64) for x in table["keys"]]
        distinct, counts = _merge(keys, [np.frombuffer(x.as_py(), np.int32) for x in table["counts"]])
        if table["kind"][0].as_py() == GRAMS:
            values = ppm.log_chances(distinct, counts, pairs)
        else:
            values = counts.astype(np.float64)
        return pa.table({
            "kind": table["kind"], "branch": table["branch"], "chunk": table["chunk"],
            "values": pa.array([values[np.searchsorted(distinct, k)].tobytes() for k in keys], pa.binary()),
            "known": pa.array([int((counts > 0).sum())] * len(keys), pa.int64())})

    return answer


def _score(branches: int, tokens: int, ends: int):
    """``tokens`` and ``ends``: all training tokens, and those that end a text."""

    def values(kind: int, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        of, result = _branch(kind, keys, branches), np.zeros(len(keys))
        order = np.argsort(of, kind="stable")
        bounds = np.searchsorted(of[order], np.arange(branches + 1))
        for k, b, got in zip(*[answers[c].to_pylist() for c in ("kind", "branch", "values")], strict=True):
            if k == kind:
                result[order[bounds[b]:bounds[b + 1]]] = np.frombuffer(got)
        return result

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, training = _texts(table)
        keys, _ = _gram_counts(texts, training)
        chances, model = values(GRAMS, keys, answers), []
        for a, b in _steps(texts):
            codes, starts = ppm.grams(texts[a:b])
            model.append(np.add.reduceat(_values_at(keys, chances, codes), starts[:-1]))
        del keys, chances

        words = list(set().union(*(t.lower().split() for t in texts)))
        hashes = _hashes(words)
        distinct = np.unique(hashes)
        counts = values(WORDS, distinct, answers)[np.searchsorted(distinct, hashes)]
        count = dict(zip(words, counts.tolist(), strict=True))
        known = sum(n for k, n in zip(answers["kind"].to_pylist(), answers["known"].to_pylist(), strict=True) if k == WORDS)
        whole = np.log10(tokens + 0.5 * (known + (ends > 0) + 1))
        n_tokens, n_known, base = [], [], []
        for a, b in _steps(texts):
            split = [t.lower().split() for t in texts[a:b]]
            size = np.array([len(w) + 1 for w in split])
            first, last = np.cumsum(size) - size, np.cumsum(size) - 1
            found = np.full(size.sum(), float(ends))
            inner = np.ones(len(found), bool)
            inner[last] = False
            found[inner] = np.fromiter(map(count.__getitem__, chain.from_iterable(split)), np.float64, len(found) - len(split))
            n_tokens.append(size)
            n_known.append(np.add.reduceat((found > 0).astype(np.int64), first))
            base.append(np.add.reduceat(np.log10(found + 0.5), first) - size * whole)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(np.concatenate(n_tokens), pa.int64()),
            "n_known": pa.array(np.concatenate(n_known), pa.int64()), "train_tokens": pa.array([tokens] * len(texts), pa.int64()),
            "base_score": pa.array(np.concatenate(base), pa.float64()), "score": pa.array(np.concatenate(model), pa.float64())})

    return score


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of byte pairs, of tokens (-1) and texts (-2), and the
    bytes of all texts (-3)."""
    pairs, tokens, ends, size = np.zeros(1 << 16, np.int64), 0, 0, 0
    for batch in batches:
        texts, training = _texts(pa.Table.from_batches([batch]))
        size += sum(map(len, texts))
        texts = [t for t, x in zip(texts, training, strict=True) if x]
        ends += len(texts)
        tokens += sum(len(t.split()) + 1 for t in texts)
        for a, b in _steps(texts):
            pairs += np.bincount(ppm.grams(texts[a:b])[0] & 0xFFFF, minlength=1 << 16)
    found = np.flatnonzero(pairs)
    yield pa.RecordBatch.from_arrays([pa.array([*found, -1, -2, -3], pa.int64()),
                                      pa.array([*pairs[found], tokens, ends, size], pa.int64())], names=["what", "n"])


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with ``held_out``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end under the
    byte model; ``base_score`` that of its lower-case words and an end token
    under smoothed word counts. Both learn from the documents whose fold, a
    checksum of the id, is not the held-out one. A null text is empty, and a
    null id belongs to the training documents.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"))
    # At most one row per pair of bytes.
    totals = {r["what"]: r["n"] for r in rows.mapInArrow(_totals, "what bigint, n bigint").groupBy("what").agg(
        F.sum("n").alias("n")).collect()}
    tokens, ends, size = (totals.pop(k, 0) for k in (-1, -2, -3))
    pairs = np.zeros(1 << 16, np.int64)
    pairs[list(totals)] = list(totals.values())

    chunks = max(1, -(-size // CHUNK_BYTES))
    branches = max(LEAST_BRANCHES, chunks)
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))
    asked = chunked.groupBy("chunk").applyInArrow(
        _ask(branches), "kind int, branch int, chunk int, keys binary, counts binary")
    answers = asked.groupBy("kind", "branch").applyInArrow(
        _answer(pairs.reshape(256, 256)), "kind int, branch int, chunk int, values binary, known bigint")
    key = docs.schema["doc_id"].dataType.simpleString()
    return chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score(branches, tokens, ends),
        f"doc_id {key}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all rows of ``documents``."""
    return score_documents(documents(spark, data_dir))
