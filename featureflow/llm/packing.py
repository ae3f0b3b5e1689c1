"""Pack documents into training sequences with lexically related neighbours.

A document longer than a sequence fills whole sequences on its own; its rest,
like every shorter document, shares a sequence with related ones. Documents
are dealt into shards by content: a tree of splits, fitted to a sample of
documents weighted by corpus-wide frequencies of their ids, sends related ones
to the same shard however many there are. Each shard has an index of token ids with
BM25 weights: an unused document seeds a sequence, the index returns the
unused documents nearest to it, and these fill the sequence in order. The last
one is cut where the sequence is full, and what is left of it seeds the next.

Token ids never leave the task that makes them. A document travels as its
length, the counts of its distinct ids, and checksums of its beginning at
every possible cut, from which the checksum of any piece follows.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import documents, make_room, remembered, tokenizer_path
from featureflow.session import cut_lineage, small_batches

SEQUENCE = 2048
#: Documents are cut at multiples of this many tokens, counted from a sequence boundary.
GRAIN = 16
#: Id that ends every document.
END = 1
SHARD_ROWS = 4096
#: The splits between shards see one document in so many, and this many at least.
SAMPLE_EVERY, SAMPLE_LEAST = 64, 8192
#: Length of the vectors that the splits compare.
SKETCH = 64
#: BM25: saturation of repeats and influence of length.
K1, B = 1.2, 0.75
#: Words remembered per process, and as many earlier ones.
REMEMBERED = 250_000
#: Texts that are read at a time.
STEP = 2_000
#: Signs that always form pieces of their own after a letter.
SIGNS = b"!#$%&*+,-./:;=?@^_~"
#: Seeds whose common ids are compared with a whole shard at once.
BLOCK = 256


class WordIds(dict):
    """Token ids of each word between white space, as little-endian 32-bit
    integers, worked out once. The tokenizer drops white space, so a text's
    ids are those of its words in turn."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.path, self.tokenizer = path, Tokenizer.from_file(path)
        # How the vocabulary writes the 256 bytes: printable ones as they are, others from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in plain)}
        self.shown = {b: shown[b] for b in range(256)}
        self.earlier: dict[bytes, bytes] = {}

    @staticmethod
    def packed(tokens: list) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.work_out(word)
        if len(self) >= REMEMBERED:  # words still in use come back from there
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def work_out(self, word: bytes) -> bytes:
        if word.isalpha():
            return self.packed(self.tokenizer.model.tokenize(word.decode().lower()))
        text, stem = word.decode(), word.rstrip(SIGNS)
        if len(stem) < len(word) and text[:len(stem) - len(word)][-1:].lower().isalpha():
            return self[stem] + self[word[len(stem):]]  # signs after a letter are split off
        if text.isalpha() and max(text) < "İ":
            # Plain Latin letters need no normalising but lower case, and no splitting.
            letters = text.lower().encode().decode("latin-1").translate(self.shown)
            return self.packed(self.tokenizer.model.tokenize(letters))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def word_ids(path: str) -> WordIds:
    """The word memory of this process, kept from task to task."""
    if path not in remembered:
        make_room()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        remembered[path] = WordIds(path)
    return remembered[path]


def _read(path: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = word_ids(path), np.array([END], "<u4").tobytes()
        for batch in batches:
            lengths, cuts, terms = [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode()
                if data.isascii():  # the tokenizer ignores case; accents must meet their letters first
                    data = data.lower()
                data = b"".join([*map(known.__getitem__, data.split()), end])
                n = len(data) // 4
                # Checksum of each full sequence, then of the rest up to every cut and its end.
                rest = n // SEQUENCE * SEQUENCE
                sums = [zlib.crc32(data[4 * s:4 * (s + SEQUENCE)]) for s in range(0, rest, SEQUENCE)]
                crc = 0
                for s in range(rest, n, GRAIN):
                    crc = zlib.crc32(data[4 * s:4 * min(n, s + GRAIN)], crc)
                    sums.append(crc)
                ids, counts = np.unique(np.frombuffer(data, "<u4")[rest:], return_counts=True)
                lengths.append(n)
                cuts.append(np.array(sums, np.uint32).tobytes())
                terms.append(ids.astype(np.uint16).tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(cuts, pa.binary()), pa.array(terms, pa.binary())],
                names=["doc_id", "doc_tokens", "cuts", "terms"])

    return read


def _unpacked(terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, id and count of every distinct id."""
    sizes = np.array([len(t) // 3 for t in terms], np.int64)
    ids = np.concatenate([np.frombuffer(t, np.uint16, s) for t, s in zip(terms, sizes, strict=True)]).astype(np.int64)
    counts = np.concatenate([np.frombuffer(t, np.uint8, s, 2 * s) for t, s in zip(terms, sizes, strict=True)]).astype(np.float64)
    return np.repeat(np.arange(len(terms)), sizes), ids, counts


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this task that have each id."""
    found = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for t in batch["terms"].to_pylist():
            found[np.frombuffer(t, np.uint16, len(t) // 3)] += 1
    ids = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found[ids])], names=["id", "n"])


def _sketches(terms: list[bytes], weight: np.ndarray) -> np.ndarray:
    """A unit vector per document; those of related documents are close. Each
    id adds its weight to one place, with a sign, both drawn once per id."""
    docs, ids, counts = _unpacked(terms)
    rng = np.random.default_rng(0)
    place, sign = rng.integers(0, SKETCH, 1 << 16), rng.choice([-1.0, 1.0], 1 << 16)
    flat = np.bincount(docs * SKETCH + place[ids], (weight * sign)[ids] * counts / (counts + K1), len(terms) * SKETCH)
    vectors = flat.reshape(-1, SKETCH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Splits:
    """A tree that halves a sample where it falls apart best, until no part
    stands for more than a shard. Parts that nothing tells apart, such as many
    copies of one text, get several shards."""

    def __init__(self, sample: np.ndarray, most: float):
        self.direction, self.limit, self.below, self.first, self.shards = [], [], [], [], []
        total, waiting = 0, [(self._node(), np.arange(len(sample)))]
        while waiting:
            node, rows = waiting.pop()
            along, cut = None, None
            if len(rows) > most:
                x = sample[rows]
                direction = np.linalg.eigh(np.cov(x.T))[1][:, -1]
                along = x @ direction
                cut = self._cut(np.sort(along))
            if cut is None:
                self.first[node], self.shards[node] = total, max(1, int(np.ceil(len(rows) / most)))
                total += self.shards[node]
            else:
                self.direction[node], self.limit[node], self.below[node] = direction, cut, len(self.limit)
                waiting += [(self._node(), rows[along <= cut]), (self._node(), rows[along > cut])]
        self.direction = np.array(self.direction, np.float32)
        self.limit, self.below, self.first, self.shards = map(np.array, (self.limit, self.below, self.first, self.shards))

    def _node(self) -> int:
        for column, value in ((self.direction, np.zeros(SKETCH)), (self.limit, 0.0), (self.below, -1), (self.first, 0), (self.shards, 1)):
            column.append(value)
        return len(self.limit) - 1

    @staticmethod
    def _cut(a: np.ndarray) -> float | None:
        """Where two groups of sorted values differ most, in the middle half if possible."""
        n, k = len(a), np.arange(1, len(a))
        apart = (np.cumsum(a)[:-1] - k * a.mean()) ** 2 / (k * (n - k))
        apart[np.diff(a) < 1e-5] = -1
        middle = np.where((k >= n / 4) & (k <= 3 * n / 4), apart, -1)
        best = middle if middle.max() >= 0 else apart
        at = int(best.argmax())
        return float(a[at] + a[at + 1]) / 2 if best[at] >= 0 else None

    def shard(self, vectors: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """Shard of each vector; ``spread`` deals those of a part with several."""
        node = np.zeros(len(vectors), np.int64)
        while (inner := np.flatnonzero(self.below[node] >= 0)).size:
            at = node[inner]
            node[inner] = self.below[at] + ((vectors[inner] * self.direction[at]).sum(axis=1) > self.limit[at])
        return self.first[node] + spread % self.shards[node]


def _deal(splits: Splits, weight: np.ndarray):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                shard = splits.shard(_sketches(batch["terms"].to_pylist(), weight), batch["spread"].to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(shard, pa.int64()), batch["doc_tokens"], batch["cuts"], batch["terms"]],
                    names=["doc_id", "shard", "doc_tokens", "cuts", "terms"])

    return deal


def _sample(weight: np.ndarray):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _sketches(batch["terms"].to_pylist(), weight).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in vectors], pa.binary())], names=["vector"])

    return sample


def into_shards(read: DataFrame) -> DataFrame:
    """``read`` with a ``shard`` of about ``SHARD_ROWS`` related documents at most."""
    n = read.count()
    if n <= SHARD_ROWS:
        return read.select("doc_id", F.lit(0).cast("bigint").alias("shard"), "doc_tokens", "cuts", "terms")
    found = read.select("terms").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    weight = np.zeros(1 << 16)
    weight[found["id"].to_numpy()] = np.log(1 + (n - found["n"].to_numpy() + 0.5) / (found["n"].to_numpy() + 0.5))
    part = min(1.0, max(1 / SAMPLE_EVERY, SAMPLE_LEAST / n))
    chosen = read.where(F.pmod(F.xxhash64("spread"), F.lit(1 << 20)) < int(part * (1 << 20))).select("terms")
    vectors = chosen.mapInArrow(_sample(weight), "vector binary").toArrow()["vector"].to_pylist()
    # Sorted, so that the splits do not depend on the order of arrival.
    splits = Splits(np.frombuffer(b"".join(sorted(vectors)), np.float32).reshape(-1, SKETCH), SHARD_ROWS * part)
    return read.select("doc_id", "doc_tokens", "cuts", "terms", "spread").mapInArrow(
        _deal(splits, weight), f"doc_id {read.schema['doc_id'].dataType.simpleString()}, shard bigint, doc_tokens bigint, cuts binary, terms binary")


class Neighbours:
    """BM25 over the documents of one shard."""

    def __init__(self, terms: list[bytes], lengths: np.ndarray):
        n = len(terms)
        docs, ids, counts = _unpacked(terms)
        found = np.bincount(ids, minlength=1 << 16)
        weight = np.log(1 + (n - found + 0.5) / (found + 0.5))
        score = weight[ids] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * (lengths / max(1.0, lengths.mean()))[docs]))
        # Ids of many documents have a row of scores each, the others a list of documents.
        common = np.flatnonzero(found > n / 8)
        self.row = np.full(1 << 16, -1)
        self.row[common] = np.arange(len(common))
        dense = self.row[ids] >= 0
        self.common = np.zeros((len(common), n), np.float32)
        self.common[self.row[ids[dense]], docs[dense]] = score[dense]
        self.asked: dict[int, np.ndarray] = {}
        order = np.argsort(ids, kind="stable")
        self.docs, self.score, self.ends = docs[order], score[order], np.concatenate([[0], np.cumsum(found)])
        self.ids, self.starts = ids, np.searchsorted(docs, np.arange(n + 1))
        self.n = n
        self.content = np.array([zlib.crc32(t) for t in terms])

    def near(self, seed: int, free: np.ndarray) -> np.ndarray:
        """Free documents that share ids with ``seed``, best first; copies of
        ``seed`` are left for other sequences."""
        own = self.ids[self.starts[seed]:self.starts[seed + 1]]
        block, place = divmod(seed, BLOCK)
        if block not in self.asked:  # common ids of many seeds at once, as one product
            self.asked[block] = (self.common[:, block * BLOCK:(block + 1) * BLOCK] > 0).astype(np.float32).T @ self.common
        total = self.asked[block][place]
        parts = [slice(self.ends[t], self.ends[t + 1]) for t in own[self.row[own] < 0]]
        if parts:
            total = total + np.bincount(np.concatenate([self.docs[p] for p in parts]),
                                        np.concatenate([self.score[p] for p in parts]), self.n)
        total = np.where(free & (self.content != self.content[seed]), total, 0).astype(np.float32)
        found = np.flatnonzero(total > 0)
        # Positive numbers are ordered like their bits; the place beside them settles ties.
        order = np.sort((~total[found].view(np.uint32)).astype(np.uint64) << np.uint64(32) | found.astype(np.uint64))
        return (order & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _piece_sum(before: int, upto: int, tokens: int) -> int:
    """Checksum of a piece from those of the text before it and up to its end:
    the former, carried over as many zeros, drops out of the latter."""
    zeros = bytes(4 * tokens)
    return upto ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)


def _pack(table: pa.Table) -> pa.Table:
    shard = table["shard"][0].as_py() << 32
    order = np.lexsort((np.array([zlib.crc32(c) for c in table["cuts"].to_pylist()]), table["doc_tokens"].to_numpy()))
    table = table.take(pa.array(order))  # the same shard packs the same way whatever order it arrives in
    lengths = table["doc_tokens"].to_numpy()
    cuts = [np.frombuffer(c, np.uint32) for c in table["cuts"].to_pylist()]
    pieces, sequence = [], 0
    whole = lengths // SEQUENCE
    for d in np.flatnonzero(whole):
        for k in range(whole[d]):
            pieces.append((d, k * SEQUENCE, SEQUENCE, int(cuts[d][k]), shard + sequence, 0))
            sequence += 1
    left = lengths - whole * SEQUENCE
    done = np.zeros(len(left), np.int64)
    free = left > 0
    index = Neighbours(table["terms"].to_pylist(), left.astype(np.float64))
    waiting = iter(np.flatnonzero(free))

    def take(d: int, room: int) -> int:
        """Put as much of document ``d`` as fits; returns how much."""
        n = int(left[d] - done[d])
        if n > room:
            n = room // GRAIN * GRAIN
        if n:
            own, start = cuts[d][whole[d]:], int(done[d])
            crc = int(own[-(-(start + n) // GRAIN) - 1])
            if start:
                crc = _piece_sum(int(own[start // GRAIN - 1]), crc, n)
            pieces.append((d, whole[d] * SEQUENCE + start, n, crc, shard + sequence, SEQUENCE - room))
            done[d] += n
            free[d] = done[d] < left[d]
        return n

    seed = next(waiting, None)
    while seed is not None:
        room, cut = SEQUENCE, None
        candidates = iter(index.near(seed, free))
        d = seed
        while d is not None and room >= GRAIN:
            if free[d]:
                room -= take(d, room)
                cut = d if free[d] else None
            if room >= GRAIN:
                d = next(candidates, None)
                if d is None:  # nothing related is left
                    d = next((x for x in waiting if free[x]), None)
        sequence += 1
        seed = cut if cut is not None else next((x for x in waiting if free[x]), None)
    d, start, length, crc, sequences, offset = (np.array(c) for c in zip(*pieces, strict=True))
    return pa.table({
        "doc_id": table["doc_id"].take(pa.array(d)), "start": start.astype(np.int64), "length": length.astype(np.int64),
        "ids_crc32": crc.astype(np.int64), "doc_tokens": lengths[d], "sequence_id": sequences.astype(np.int64),
        "offset": offset.astype(np.int64)})


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of the rows of ``docs`` (``doc_id, text``) in sequences of at
    most ``SEQUENCE`` tokens: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.

    ``tokenizer`` is a vocabulary file that all executors can read. Every id
    of a document, an end id included, lies in one piece. Null and empty texts
    are the end id alone. Repeated rows are packed each. An empty table gives
    an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    read = docs.select("doc_id", "text").mapInArrow(
        _read(tokenizer), f"doc_id {kind}, doc_tokens bigint, cuts binary, terms binary")
    # Written once: texts are tokenized a single time.
    with small_batches(docs.sparkSession, STEP):
        read = cut_lineage(docs.sparkSession, read.withColumn("spread", F.pmod(F.xxhash64("doc_id", "cuts"), F.lit(1 << 40))))
    return into_shards(read).groupBy("shard").applyInArrow(
        _pack, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All rows of ``documents`` packed into sequences."""
    return pack(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizers))
