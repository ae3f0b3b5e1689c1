"""Near-duplicate embeddings by counting collisions of projections.

Two unit vectors with a high cosine lie close together on every random line.
Vectors are sorted along many such lines; around each vector a window is laid
on every line, and for each other vector the windows it falls into are
counted. Pairs with enough collisions are checked by their exact cosine. The
window and the count follow from the cosine and the wanted recall.

Equal vectors are compared once and counted by their number. Along the first
line, vectors of a label are cut into slabs as wide as the widest window, and
large slabs into blocks, so a task never holds more than two blocks. A task
returns link counts per vector and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.components import components
from featureflow.session import cut_lineage, load_table

LINES = 16
#: Half the window, in standard deviations of the gap between two linked vectors.
WINDOW = 2.0
RECALL = 0.999
BLOCK_ROWS = 2048


def needed_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that pairs exactly at the threshold still reach with
    probability ``recall``; the gap along a random line is near normal."""
    hit = math.erf(window / math.sqrt(2))
    tail = 0.0
    for need in range(lines, 0, -1):
        tail += math.comb(lines, need) * hit**need * (1 - hit) ** (lines - need)
        if tail >= recall:
            return need
    return 0


def random_lines(dim: int, lines: int = LINES, seed: int = 7) -> np.ndarray:
    directions = np.random.default_rng(seed).standard_normal((dim, lines))
    return directions / np.linalg.norm(directions, axis=0)


def _unit(vectors: pa.Array, dim: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with ``x[i] . y[j] >= cosine``, found by collision counts."""
    dim = x.shape[1]
    half = WINDOW * math.sqrt(max(0.0, 2 - 2 * cosine) / dim)
    lines = random_lines(dim)
    px, py = x @ lines, y @ lines
    hits = np.zeros((len(x), len(y)), np.uint8)
    for k in range(lines.shape[1]):
        order = np.argsort(py[:, k])
        ordered = py[order, k]
        first = np.searchsorted(ordered, px[:, k] - half, "left")
        last = np.searchsorted(ordered, px[:, k] + half, "right")
        for i in range(len(x)):
            hits[i, order[first[i]:last[i]]] += 1
    i, j = np.nonzero(hits >= needed_collisions())
    good = np.concatenate([np.einsum("ij,ij->i", x[i[s:s + 65536]], y[j[s:s + 65536]]) >= cosine
                           for s in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[good], j[good]


def _spanning_links(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over links i-j."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(cosine: float):
    """Compare the two blocks of a group; ``right`` marks the second one, and
    a group without it is one block compared with itself."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        x = _unit(table["v"].combine_chunks(), table["dim"][0].as_py())
        right = table["right"].to_numpy(zero_copy_only=False).astype(bool)
        both = np.arange(len(x))
        a, b = (both[~right], both[right]) if right.any() else (both, both)
        i, j = linked_pairs(x[a], x[b], cosine)
        i, j = a[i], b[j]
        if not right.any():
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        root = _spanning_links(len(x), i, j)
        found = links > 0
        return pa.table({"cls": table["cls"].filter(pa.array(found)), "links": links[found].astype(np.int64),
                         "a": ids[found], "b": ids[root[found]]})

    return compare


def _slabs(cosine: float):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["v"]).to_numpy(zero_copy_only=False)
            slab = np.zeros(len(dims), np.int64)
            for dim in np.unique(dims):
                of = dims == dim
                width = 2 * WINDOW * math.sqrt(max(1e-12, 2 - 2 * cosine) / dim)
                slab[of] = np.floor(_unit(batch["v"].filter(pa.array(of)), dim) @ random_lines(dim)[:, 0] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dims, pa.int32()), pa.array(slab)],
                                             names=[*batch.schema.names, "dim", "slab"])

    return place


def near_duplicates(table: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """``<key>, n_links, component_id, kept`` per row of ``table``.

    Vectors link when labels are equal and not null and the cosine, in double
    precision, is at least ``cosine``. Null, empty and zero vectors and those
    with null or non-finite components link with nothing; so do vectors of
    different lengths. Rows that repeat a key are vectors of their own and
    share that key's component. Rows without a key have no component.
    """
    v = F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("v") > 0, F.lit(False))
              & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
              & F.exists("v", lambda x: x != 0))
    rows = table.select(F.col(key).alias("id"), F.col(label).alias("label"), v.alias("v"))
    rows = rows.withColumn("cls", F.when(usable, F.xxhash64("label", "v")))
    classes = rows.where("cls is not null").groupBy("cls", "label").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    placed = classes.mapInArrow(_slabs(cosine), "cls bigint, label string, id bigint, copies bigint, v array<double>, "
                                "dim int, slab bigint".replace("label string", f"label {dict(rows.dtypes)['label']}"))
    placed = cut_lineage(table.sparkSession, placed)

    by_slab = Window.partitionBy("label", "dim").orderBy("slab")
    blocks = placed.groupBy("label", "dim", "slab").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("n")).select(
        "*", *[F.coalesce(F.sum("n").over(by_slab.rangeBetween(k, k)), F.lit(0)).alias(name)
               for k, name in ((-1, "n_before"), (1, "n_after"))])
    block = F.pmod(F.col("cls"), F.col("n"))

    def groups(count, make):
        return F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), make), count > 0

    def group(s1, b1, s2, b2, right):
        return F.struct(s1.alias("s1"), b1.cast("bigint").alias("b1"), s2.alias("s2"), b2.cast("bigint").alias("b2"),
                        F.lit(right).alias("right"))

    s, b = F.col("slab"), F.col("block")
    parts = [
        groups(F.col("n") - b, lambda k: group(s, b, s, b + k, False)),
        groups(b, lambda k: group(s, k, s, b, True)),
        groups(F.col("n_after"), lambda k: group(s, b, s + 1, k, False)),
        groups(F.col("n_before"), lambda k: group(s - 1, k, s, b, True)),
    ]
    nothing = F.filter(parts[0][0], lambda x: F.lit(False))
    dealt = placed.join(blocks, ["label", "dim", "slab"]).withColumn("block", block).select(
        "cls", "id", "copies", "v", "dim", "label",
        F.explode(F.concat(*[F.when(some, g).otherwise(nothing) for g, some in parts])).alias("g"))
    dealt = dealt.select("cls", "id", "copies", "v", "dim", "label", "g.*")
    found = dealt.groupBy("label", "dim", "s1", "b1", "s2", "b2").applyInArrow(
        _compare(cosine), "cls bigint, links bigint, a bigint, b bigint")
    found = cut_lineage(table.sparkSession, found)

    linked = placed.select("cls", "id", "copies").join(found.groupBy("cls").agg(F.sum("links").alias("links")), "cls", "left")
    roots = components(found.select("a", "b"))
    result = linked.join(roots, linked["id"] == roots["node"], "left").select(
        F.col("cls").alias("_cls"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"),
        F.coalesce("component", "id").alias("_component"))
    component = F.coalesce("_component", "id")
    return rows.select("id", "cls").join(result, F.col("cls") == F.col("_cls"), "left").select(
        F.col("id").alias(key), F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link counts and groups of all rows of ``embeddings``."""
    return near_duplicates(load_table(spark, data_dir, "embeddings"))
