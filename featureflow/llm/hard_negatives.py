"""Hard negatives: rows of another label that score close to, but safely below,
an anchor's positives.

Vectors are rounded to integers, so that inner products are exact. The rows
are dealt into blocks, each with one sorted list of its rows per dimension.
Every anchor searches every block by the threshold algorithm: it reads the
lists from the end that its sign favours, scores each row met, and stops as
soon as no unseen row can enter a result, because the sum of the last values
read in all dimensions is below the worst score kept. Once it has met most rows
of a block, it scores the few left at once. The best rows of all blocks are then
ranked together.

Positives come first, since they set the windows in which negatives must lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import cut_lineage

BLOCK_ROWS = 16_384
#: Anchors that meet a block in one task; more of them read copies of the block.
ANCHOR_ROWS = 16_384
#: Entries read from each list before the first look at the threshold.
FIRST_READ = 16
#: Share of a block's rows after which the rest is scored without reading lists.
MOSTLY_SEEN = 0.5


class Lists:
    """Rows in order of their ids, with a sorted list of them per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lists = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32))
        self.same: dict[int, Lists] = {}

    def of_label(self, label: int) -> Lists:
        """The rows of one label with lists of their own."""
        if label not in self.same:
            rows = self.labels == label
            self.same[label] = Lists(self.ids[rows], self.labels[rows], self.vectors[rows])
        return self.same[label]

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple]:
        """For each window ``(lowest, highest)`` the ids and scores of the first
        ``k`` allowed rows whose ``100 * score`` lies in it, by descending
        score, then id."""
        n = len(self.ids)
        dims = np.flatnonzero(anchor)
        falling = anchor[dims, None] < 0  # the best end of a list depends on the anchor's sign
        seen = np.zeros(n, bool)
        scores = np.zeros(n, self.vectors.dtype)
        read, want = 0, min(FIRST_READ, n)
        while n:
            depth = np.arange(read, want)
            met = self.lists[dims[:, None], np.where(falling, depth, n - 1 - depth)]
            before = seen.copy()
            seen[met] = True
            if want == n or seen.sum() > MOSTLY_SEEN * n:
                # Reading on would cost more than scoring the few rows left.
                scores = self.vectors @ anchor
                return [self._first(scores, allowed, window, k) for window in windows]
            new = np.flatnonzero(seen & ~before)
            scores[new] = self.vectors[new] @ anchor
            threshold = 100 * (self.vectors[met[:, -1], dims] * anchor[dims]).sum()
            if threshold < max(highest for _, highest in windows):
                found = [self._first(scores, allowed & seen, window, k) for window in windows]
                worst = [100 * s[-1] if len(s) == k else lowest for (_, s), (lowest, _) in zip(found, windows)]
                if threshold < min(worst):
                    return found
            read, want = want, min(2 * want, n)
        return [(self.ids, scores) for _ in windows]

    def _first(self, scores: np.ndarray, allowed: np.ndarray, window: tuple[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        hundredfold = 100 * scores
        rows = np.flatnonzero(allowed & (hundredfold >= window[0]) & (hundredfold <= window[1]))
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
        rows = rows[np.argsort(-scores[rows], kind="stable")][:k]
        return self.ids[rows], scores[rows]


def _search_blocks(find):
    """Search a block with all anchors that meet it."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor": [], "part": [], "id": [], "score": []}
        if len(anchors) and len(rows):
            rows = rows.sort_by("id").combine_chunks()
            vectors, sought = (t[c].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                               for t, c in ((rows, "v"), (anchors, "a_v")))
            size = float(max(np.abs(v.astype(np.float64)).max() for v in (vectors, sought)))
            # Floats are exact up to here; Python's integers are slow but have no limit.
            kind = np.float64 if 100 * size * size * vectors.shape[1] < 2**53 else object
            block = Lists(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(kind))
            for anchor, row in zip(sought.astype(kind), anchors.drop_columns("a_v").to_pylist()):
                for part, (ids, scores) in find(block, anchor, row):
                    found["anchor"] += [row["a_id"]] * len(ids)
                    found["part"] += [part] * len(ids)
                    found["id"] += ids.tolist()
                    found["score"] += [int(s) for s in scores]
        return pa.table({k: pa.array(v, pa.int64()) for k, v in found.items()})

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows per anchor and part, with their ``rank``."""
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(table: DataFrame, is_anchor, n_positives: int = 5, n_negatives: int = 10, lowest: int = 30, highest: int = 90,
         scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as ``floor(scale * x)``; a score is the inner product
    with the anchor. The positives of an anchor (rows where the column
    ``is_anchor`` holds) are its best ``n_positives`` other rows of the same
    label. Each positive gets the best ``n_negatives`` rows of other labels
    that score from ``lowest`` to ``highest`` percent of it. Higher scores come
    first, ties by smaller key.

    Rows with a null key or label, and vectors that are null, empty or hold
    null or non-finite components, take no part. Vectors of different lengths
    never meet. Of rows that repeat a key one takes part, the one with the
    smallest label and vector. Scores must fit 64-bit integers.
    """
    v = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = (F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(F.size(vector) > 0, F.lit(False))
              & F.coalesce(F.forall(F.col(vector).cast("array<double>"),
                                    lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)))
    rows = table.where(usable).select(F.col(key).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), v.alias("v"),
                                      F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*", F.size("r.v").alias("dim"))
    rows = cut_lineage(table.sparkSession, rows)
    counts = {r["dim"]: (r["n"], r["a"]) for r in rows.groupBy("dim").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("a")).collect()}  # one row per vector length
    if not counts:
        counts = {0: (0, 0)}
    spread = F.pmod(F.xxhash64("id"), F.lit(2**31))

    def number(size: int, at: int):
        """Blocks or groups of anchors, by vector length."""
        return F.create_map(*[F.lit(x) for dim, n in counts.items() for x in (dim, -(-n[at] // size) or 1)])[F.col("dim")]

    def every(count):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1))

    blocks = rows.select("id", "label", "v", "dim", (spread % number(BLOCK_ROWS, 0)).alias("block"),
                         every(number(ANCHOR_ROWS, 1)).alias("group"))
    anchors = rows.where("anchor").select(
        F.col("id").alias("a_id"), F.col("label").alias("a_label"), F.col("v").alias("a_v"), F.col("dim").alias("a_dim"),
        every(number(BLOCK_ROWS, 0)).alias("a_block"), (spread % number(ANCHOR_ROWS, 1)).alias("a_group"))
    meeting, a_meeting = ["dim", "block", "group"], ["a_dim", "a_block", "a_group"]
    schema = "anchor bigint, part bigint, id bigint, score bigint"
    top = 2**100

    def positives(block: Lists, anchor: np.ndarray, row: dict):
        same = block.of_label(row["a_label"])
        yield 0, same.search(anchor, same.ids != row["a_id"], [(-top, top)], n_positives)[0]

    def negatives(block: Lists, anchor: np.ndarray, row: dict):
        windows = [(lowest * p["score"], highest * p["score"]) for p in row["positives"]]
        found = block.search(anchor, block.labels != row["a_label"], windows, n_negatives)
        yield from zip([p["id"] for p in row["positives"]], found)

    near = anchors.groupBy(*a_meeting).cogroup(blocks.groupBy(*meeting)).applyInArrow(_search_blocks(positives), schema)
    near = cut_lineage(table.sparkSession, _best(near, n_positives))
    windows = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    ready = anchors.join(windows.withColumnRenamed("anchor", "a_id"), "a_id")
    far = ready.groupBy(*a_meeting).cogroup(blocks.groupBy(*meeting)).applyInArrow(_search_blocks(negatives), schema)
    positive = near.select("anchor", F.col("id").alias("part"), F.col("score").alias("positive_score"))
    return _best(far, n_negatives).join(positive, ["anchor", "part"]).select(
        F.col("anchor").alias("anchor_id"), F.col("part").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
