"""Periodic runs: stretches of a text that repeat the same words over and over.

A run shows as a maximal pair: two places from which the same words follow,
while the words before and after differ. Their distance is the period, and if
it is no longer than what they share, both overlap or touch and form a run.

Maximal pairs come from the suffix array of a text's words. Its intervals of
common prefixes form a tree, visited from the bottom up; each node lists its
places with the word to their left, which is the class of a place. When two
children meet, a place pairs with its nearest neighbours from the other child,
if their classes differ. The second copy of a run's period is always the next
occurrence, so neighbours are enough. Only texts in which some words come back
in the same order are looked at that closely.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words.
MIN_LENGTH = 12
#: Text looked at in one go, in bytes; longer texts go alone.
CHUNK_BYTES = 1 << 22

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``ids``, by prefixes of doubling length."""
    n = len(ids)
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:]
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        if new[order[-1]] == n:
            return order
        rank, step = new, step * 2


def common_prefixes(ids: list[int], order: list[int]) -> list[int]:
    """Words that each suffix of ``order`` shares with the one before it."""
    n = len(ids)
    before = [-1] * n
    for a, b in zip(order, order[1:]):
        before[b] = a
    shared, h = [0] * n, 0
    for i in range(n):
        j = before[i]
        if j < 0:
            h = 0
            continue
        end = n - max(i, j)
        while h < end and ids[i + h] == ids[j + h]:
            h += 1
        shared[i] = h
        h -= h > 0
    return [shared[i] for i in order]


def find_runs(ids: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence, by start, then
    period. Their length is at least ``min_length`` and twice the period."""
    order = suffix_array(ids).tolist()
    ids = ids.tolist()
    left = [None, *ids]  # left[i] is the class of place i
    least = (min_length + 1) // 2
    periods: dict[tuple[int, int], int] = {}

    def meet(places: list[int], others: list[int], shared: int) -> list[int]:
        """Pairs between two children of a node, and the node's places."""
        if len(places) < len(others):
            places, others = others, places
        for i in others:
            at = bisect(places, i)
            for a, b in ((places[at - 1], i) if at else (i, i), (i, places[at]) if at < len(places) else (i, i)):
                period = b - a
                if 0 < period <= shared and period + shared >= min_length and left[a] != left[b]:
                    run = (a, period + shared)
                    periods[run] = min(period, periods.get(run, period))
        for i in others:
            insort(places, i)
        return places

    open_nodes: list[tuple[int, list[int]]] = []
    for place, shared in zip(order, [*common_prefixes(ids, order)[1:], 0]):
        places = [place]
        while open_nodes and open_nodes[-1][0] >= max(shared, least):
            depth, earlier = open_nodes.pop()
            places = meet(earlier, places, depth)
        if shared >= least:
            open_nodes.append((shared, places))
        else:
            while open_nodes:
                depth, earlier = open_nodes.pop()
                places = meet(earlier, places, depth)
    return sorted((start, length, period) for (start, length), period in periods.items())


def _repeating(texts: list[list[bytes]], gram: int) -> set[int]:
    """Texts that may hold the same ``gram`` words in a row twice."""
    sizes = np.array([len(words) for words in texts])
    total = int(sizes.sum())
    if total < gram:
        return set()
    hashed = np.fromiter((h for words in texts for h in map(hash, words)), np.int64, total).view(np.uint64)
    grams = np.zeros(total - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashed[k:total - gram + 1 + k]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = text[:total - gram + 1] == text[gram - 1:]
    bits = np.uint64(max(1, int(len(texts)).bit_length()))
    keys = (text[:total - gram + 1].astype(np.uint64) << (np.uint64(64) - bits)) | (grams >> bits)
    keys = np.sort(keys[inside])
    return set((keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - bits)).tolist())


def _runs_of_texts(texts: list[bytes], min_length: int) -> Iterator[tuple[list[dict], bytes]]:
    split = [text.split() for text in texts]  # bytes are split at ASCII white space
    repeating = _repeating(split, (min_length + 1) // 2)
    for number, words in enumerate(split):
        runs = []
        if number in repeating:
            known: dict[bytes, int] = {}
            runs = find_runs(np.array([known.setdefault(w, len(known)) for w in words]), min_length)
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            words = compress(words, keep.tolist())
        yield [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words)


def with_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start,
    then period) and ``collapsed``: the words left when only the first period
    of each run stays, joined by single spaces.

    Words are runs of characters other than ASCII white space, compared
    exactly. Null, empty and blank texts have no runs and collapse to an empty
    text. Each row stands for itself, whatever its other columns repeat.
    Columns of ``docs`` named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    quoted = [f"`{c.replace('`', '``')}`" for c in kept]
    rows = docs.select(*quoted, F.coalesce(F.col(text), F.lit("")).cast("binary"))
    plain = [f"c{i}" for i in range(len(kept))]
    rows = rows.toDF(*plain, "collapsed")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, start = 0, 0
            lengths = pc.binary_length(batch["collapsed"]).to_pylist()
            for end, length in enumerate(lengths, 1):
                size += length
                if size >= CHUNK_BYTES or end == len(lengths):
                    part = batch.slice(start, end - start)
                    found = list(_runs_of_texts(part["collapsed"].to_pylist(), min_length))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:-1], pa.array([c for _, c in found], pa.binary()).cast(pa.string()),
                         pa.array([r for r, _ in found], RUNS)], names=[*plain, "collapsed", "runs"])
                    size, start = 0, end

    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    found = rows.mapInArrow(find, f"{kinds}collapsed string, runs array<struct<start: bigint, length: bigint, period: bigint>>")
    return found.toDF(*kept, "collapsed", "runs")
