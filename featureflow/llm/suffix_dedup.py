"""Remove long passages that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is found by its anchor: of the shorter
strings in it, the one with the smallest hash. Equal strings have equal
anchors at equal places, so only the suffixes that begin at anchors need
indexing, about one byte in eighty.

The index is a family of sorted arrays. Documents come in batches; each batch
gets its own array, which is scanned against the existing levels: matches are
counted where they were first, and what is new forms a level. Levels of similar
size are merged, so that they grow geometrically and every entry is merged only
a few times. The arrays are ordered by the hash of what a suffix begins with:
matches need equality, not the alphabet. The hash space is dealt out in branches that work side by side.

Neighbouring strings with one anchor form a run. Runs that recur whole are
settled by one entry. Only at the edges of repeated passages do runs differ
behind equal anchors; their strings are then compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import documents, free_name, make_room

LENGTH, ANCHOR = 200, 50
#: Bytes of text in a batch, and read at a time within it.
BATCH_BYTES, STEP_BYTES = 16 << 20, 1 << 19
LEAST_BRANCHES = 32
BASE = 0x9E3779B97F4A7C15 | 1
PLACE = (1 << 30) - 1

#: What the index says of a run: it occurs once, it recurs whole, its strings
#: must be compared, or it recurs and lends its strings to be compared with.
ONCE, WHOLE, COMPARE, LEND = range(4)


@lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    n = 1 << bits
    inverse = pow(BASE, -1, 1 << 64)
    result = []
    for base in (BASE, inverse):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        result.append(np.multiply.accumulate(powers))
    return result[0], result[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


class Runs:
    """Runs of strings with a common anchor in a few texts: ``first`` and
    ``last`` start, hash of the ``anchor`` and of the ``whole`` run."""

    def __init__(self, texts: list[bytes], length: int = LENGTH, anchor: int = ANCHOR):
        self.length = length
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        n = len(data)
        up, self.down = _powers(max(20, n.bit_length()))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(0x1F123BB5)) * up[:n], out=self.sums[1:])
        self.first = self.last = np.zeros(0, np.int64)
        self.anchor = self.whole = np.zeros(0, np.int64)
        if n < length:
            return
        grams = _mix((self.sums[anchor:] - self.sums[:-anchor]) * self.down[:n - anchor + 1])
        # The smallest hash in reach of each start; of equal ones, the last.
        best = grams & ~np.uint64(PLACE) | np.uint64(PLACE) - np.arange(len(grams), dtype=np.uint64)
        reach, width = length - anchor + 1, 1
        while width * 2 <= reach:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < reach:
            best = np.minimum(best[:len(best) - (reach - width)], best[reach - width:])
        inside = np.zeros(n + 1, np.int32)
        lengths = np.diff(self.ends, prepend=0)
        long = lengths >= length
        np.add.at(inside, (self.ends - lengths)[long], 1)
        np.add.at(inside, self.ends[long] - length + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside)[:len(best)])
        if not len(starts):
            return
        at = PLACE - (best[starts] & np.uint64(PLACE)).astype(np.int64)
        new = np.flatnonzero((at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)) + 1
        heads = np.append(0, new)
        self.first, self.last = starts[heads], starts[np.append(new - 1, len(starts) - 1)]
        self.anchor = grams[at[heads]].view(np.int64)
        ends = self.last + length
        self.whole = _mix((self.sums[ends] - self.sums[self.first]) * self.down[self.first]
                          + (ends - self.first).astype(np.uint64)).view(np.int64)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all strings in the chosen runs, and their hashes."""
        first, size = self.first[chosen], self.last[chosen] - self.first[chosen] + 1
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return at, _mix((self.sums[at + self.length] - self.sums[at]) * self.down[at]).view(np.int64)


class IndexFamily:
    """Sorted arrays of hashes with how often each occurs, the batch that
    brought it first and a tag. No two levels share a hash."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, ...]] = []

    @staticmethod
    def _merge(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        order = np.argsort(np.concatenate([a[0], b[0]]), kind="stable")  # merges two sorted runs
        return tuple(np.concatenate(x)[order] for x in zip(a, b, strict=True))

    def add(self, keys: np.ndarray, counts: np.ndarray, batch: int, tags: np.ndarray) -> None:
        """Scan the levels for the suffix array of a new batch (distinct,
        sorted keys) and take in what none of them has."""
        new = np.ones(len(keys), bool)
        for known, n, _, _ in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            match = known[at] == keys
            n[at[match]] += counts[match]
            new &= ~match
        if not new.any():
            return
        level = (keys[new], counts[new].astype(np.int64), np.full(new.sum(), batch, np.int64), tags[new])
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merge(self.levels.pop(), level)
        self.levels.append(level)

    def closed(self) -> tuple[np.ndarray, ...]:
        """All levels as one."""
        while len(self.levels) > 1:
            self.levels.append(self._merge(self.levels.pop(), self.levels.pop()))
        return self.levels[0] if self.levels else (np.zeros(0, np.int64),) * 4


def _steps(table: pa.Table) -> Iterator[list[bytes]]:
    """The texts of a batch in groups of about STEP_BYTES; only one group is taken out at a time."""
    texts, held = [], 0
    for text in table["text"].cast(pa.binary()):
        texts.append(text.as_py())
        held += len(texts[-1])
        if held >= STEP_BYTES:
            yield texts
            texts, held = [], 0
    if texts:
        yield texts


def _distinct(keys: list[np.ndarray], tags: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    keys, tags = np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *tags])
    distinct, at, counts = np.unique(keys, return_index=True, return_counts=True)
    return distinct, counts, tags[at]


def _dealt(kind: int, batch: int, branches: int, keys, counts, tags) -> pa.Table:
    """One row per branch; branches go by the tag, so equal anchors meet."""
    of = (tags.view(np.uint64) >> np.uint64(8)) % np.uint64(branches)
    order = np.argsort(of, kind="stable")
    ends = np.searchsorted(of[order], np.arange(branches + 1, dtype=np.uint64))
    keys, counts, tags = keys[order], np.minimum(counts, 2).astype(np.int8)[order], tags[order]
    rows = [(kind, b, batch, *[x[ends[b]:ends[b + 1]].tobytes() for x in (keys, counts, tags)]) for b in range(branches)]
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["kind", "branch", "batch", "keys", "counts", "tags"])


ASKED = "kind int, branch int, batch int, keys binary, counts binary, tags binary"
ANSWERED = "kind int, branch int, batch int, keys binary, said binary"


def _index_runs(branches: int):
    def index(batch: tuple, table: pa.Table) -> pa.Table:
        make_room()
        whole, anchor = [], []
        for texts in _steps(table):
            runs = Runs(texts)
            whole.append(runs.whole)
            anchor.append(runs.anchor)  # not the runs themselves: their sums take eight times the room of the text
        return _dealt(0, batch[0].as_py(), branches, *_distinct(whole, anchor))

    return index


def _match(table: pa.Table) -> pa.Table:
    """Scan the arrays of all batches in one branch; answer each batch."""
    make_room()
    family, asked = IndexFamily(), []
    runs = table["kind"][0].as_py() == 0
    rows = sorted(zip(*[table[c].to_pylist() for c in ("batch", "keys", "counts", "tags")], strict=True), key=lambda r: r[0])
    for batch, keys, counts, tags in rows:
        keys = np.frombuffer(keys, np.int64)
        asked.append((batch, keys))
        family.add(keys, np.frombuffer(counts, np.int8), batch, np.frombuffer(tags, np.int64))
    keys, counts, first, tags = family.closed()
    if runs:
        _, anchor, shared = np.unique(tags, return_inverse=True, return_counts=True)
        differ = shared[anchor] > 1
        said = np.where(counts > 1, np.where(differ, LEND, WHOLE), np.where(differ, COMPARE, ONCE)).astype(np.int8)
    else:
        said = (counts > 1).astype(np.int8)
    out = []
    for batch, own in asked:
        at = np.searchsorted(keys, own)
        answer = said[at]
        if runs:  # one batch is enough to lend the strings of a run
            answer = np.where((answer == LEND) & (first[at] != batch), WHOLE, answer).astype(np.int8)
        told = answer > 0
        out.append((0 if runs else 1, table["branch"][0].as_py(), batch, own[told].tobytes(), answer[told].tobytes()))
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                    names=["kind", "branch", "batch", "keys", "said"])


def _answers(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and what was said of them."""
    keys, said = [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
    for k, a, b in zip(*[table[c].to_pylist() for c in ("kind", "keys", "said")], strict=True):
        if k == kind:
            keys.append(np.frombuffer(a, np.int64))
            said.append(np.frombuffer(b, np.int8))
    keys, said = np.concatenate(keys), np.concatenate(said)
    order = np.argsort(keys)
    return keys[order], said[order]


def _look_up(answers: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    known, said = answers
    if not len(known):
        return np.zeros(len(keys), np.int8)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, said[at], 0)


def _index_strings(branches: int):
    """Strings of the runs that must be compared one by one."""

    def index(batch: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        make_room()
        said, keys = _answers(answers, 0), []
        for texts in _steps(table):
            runs = Runs(texts)
            keys.append(runs.strings(_look_up(said, runs.whole) >= COMPARE)[1])
        keys, counts, _ = _distinct(keys, keys)
        return _dealt(1, batch[0].as_py(), branches, keys, counts, keys)

    return index


def _cut(table: pa.Table, answers: pa.Table) -> pa.Table:
    make_room()
    of_runs, of_strings = _answers(answers, 0), _answers(answers, 1)
    kept, removed, spans = [], [], []
    for texts in _steps(table):
        runs = Runs(texts)
        said = _look_up(of_runs, runs.whole)
        whole = (said == WHOLE) | (said == LEND)
        edge = np.zeros(len(runs.sums) + 1, np.int32)
        np.add.at(edge, runs.first[whole], 1)
        np.add.at(edge, runs.last[whole] + LENGTH, -1)
        at, keys = runs.strings(said == COMPARE)
        at = at[_look_up(of_strings, keys) > 0]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + LENGTH, -1)
        gone = np.cumsum(edge) > 0
        data, start = np.frombuffer(b"".join(texts), np.uint8), 0
        for end in runs.ends.tolist():
            own = gone[start:end]
            kept.append(data[start:end][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int((own[1:] & ~own[:-1]).sum() + own[:1].sum()))
            start = end
    return pa.table({"kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})


def _digest(table: pa.Table, answers: pa.Table) -> pa.Table:
    cut = _cut(table, answers)
    kept = cut["kept"].to_pylist()
    sizes = [len(k) + r for k, r in zip(kept, cut["n_removed"].to_pylist(), strict=True)]
    return pa.table({"doc_id": table["doc_id"], "n_bytes": pa.array(sizes, pa.int64()), "n_removed": cut["n_removed"],
                     "n_spans": cut["n_spans"], "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())})


def _matched(docs: DataFrame, finish, schema: str) -> DataFrame:
    """``finish`` applied to every batch of documents with all that the index
    says of it. The documents are dealt into batches once, and that exchange
    serves all three readings."""
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = max(1, -(-size // BATCH_BYTES))
    branches = max(LEAST_BRANCHES, batches)
    batch = free_name(docs, "batch")
    rows = rows.withColumn(batch, F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int"))

    def match(asked: DataFrame) -> DataFrame:
        return asked.groupBy("kind", "branch").applyInArrow(_match, ANSWERED)

    of_runs = match(rows.groupBy(batch).applyInArrow(_index_runs(branches), ASKED))
    of_strings = match(rows.groupBy(batch).cogroup(of_runs.groupBy("batch")).applyInArrow(_index_strings(branches), ASKED))
    return rows.groupBy(batch).cogroup(of_runs.unionByName(of_strings).groupBy("batch")).applyInArrow(finish, schema)


def removed_passages(docs: DataFrame) -> DataFrame:
    """What would be left of each row of ``docs`` (``doc_id, text``) without
    its repeated passages: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256``.

    A byte is removed when any string of ``LENGTH`` bytes over it starts
    anywhere else too, in the same or another document. All occurrences go.
    Null texts are empty; shorter texts than ``LENGTH`` keep everything.
    Repeated rows are repeated texts. An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _matched(docs.select("doc_id", "text"), _digest,
                    f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def _shorten(columns: list[str]):
    def shorten(table: pa.Table, answers: pa.Table) -> pa.Table:
        # A passage may end inside a character; what is left of it goes too.
        texts = [k.as_py().decode("utf-8", "ignore") for k in _cut(table, answers)["kept"]]
        at = table.schema.get_field_index("text")
        return table.set_column(at, "text", pa.array(texts, pa.string())).select(columns)

    return shorten


def cut_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text`` and others) with all repeated
    passages cut out of their texts. Null texts become empty."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return _matched(docs, _shorten(docs.columns), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages in all rows of ``documents``."""
    return removed_passages(documents(spark, data_dir))
