"""One large random forest scored as every smaller one it contains.

Its first trees are a forest of fewer trees, and its trees cut at a depth are
trees of that depth. So a single fit is enough for a grid of both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import run_dir


class CutTree:
    """A tree as arrays over its nodes, with the nodes where it ends if it is
    grown to each of ``depths`` only. As in training, two leaves that predict
    the same class are one."""

    def __init__(self, nodes: list, depths: Sequence[int]):
        n = max(r["id"] for r in nodes) + 1
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.feature, self.threshold = np.zeros(n, int), np.zeros(n)
        self.categories: dict[int, set] = {}
        self.share, level, predicted = np.zeros((n, 2)), np.zeros(n, int), np.zeros(n)
        for r in sorted(nodes, key=lambda r: r["id"]):  # parents come before their children
            i, stats = r["id"], np.array(r["impurityStats"], float)
            predicted[i], self.share[i] = r["prediction"], stats[:2] / stats.sum() if stats.sum() else 0
            if r["leftChild"] >= 0:
                self.left[i], self.right[i], self.feature[i] = r["leftChild"], r["rightChild"], r["split"]["featureIndex"]
                level[[r["leftChild"], r["rightChild"]]] = level[i] + 1
                values = r["split"]["leftCategoriesOrThreshold"]
                if r["split"]["numCategories"] >= 0:
                    self.categories[i] = set(values)
                else:
                    self.threshold[i] = values[0]
        self.ends = np.zeros((len(depths), n), bool)
        for ends, depth in zip(self.ends, depths):
            for i in range(n - 1, -1, -1):
                a, b = self.left[i], self.right[i]
                ends[i] = level[i] >= depth or a < 0 or (ends[a] and ends[b] and predicted[a] == predicted[b])

    def shares(self, x: np.ndarray) -> np.ndarray:
        """Class shares per depth and row."""
        at = np.zeros(len(x), int)
        found = np.full((len(self.ends), len(x)), -1)
        while (found < 0).any():
            for ends, where in zip(self.ends, found):
                where[(where < 0) & ends[at]] = at[(where < 0) & ends[at]]
            value = x[np.arange(len(x)), self.feature[at]]
            left = value <= self.threshold[at]
            for i in set(at.tolist()) & self.categories.keys():
                here = at == i
                left[here] = np.isin(value[here], list(self.categories[i]))
            at = np.where(self.left[at] < 0, at, np.where(left, self.left[at], self.right[at]))
        return self.share[found]


def grid_scores(model: RandomForestClassificationModel, rows: DataFrame, depths: Sequence[int], sizes: Sequence[int]) -> DataFrame:
    """``label, max_depth, num_trees, p``: the probability of class 1 for every
    row of ``rows`` (``label`` and the array ``x`` of the model's features) by
    each smaller forest. The trees, at most a few thousand nodes each, are sent
    to the tasks."""
    spark = rows.sparkSession
    path = f"{run_dir(spark, 'forest')}/model"
    model.write().save(path)
    by_tree: dict[int, list] = {}
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect():
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = [CutTree(by_tree[t], depths) for t in sorted(by_tree)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            sums = np.cumsum([t.shares(x) for t in trees], axis=0)  # tree, depth, row, class
            for size in sizes:
                for d, depth in enumerate(depths):
                    votes = sums[size - 1, d]
                    yield pa.RecordBatch.from_arrays(
                        [batch["label"], pa.array(np.full(len(x), depth, np.int32)), pa.array(np.full(len(x), size, np.int32)),
                         pa.array(votes[:, 1] / votes.sum(axis=1))], names=["label", "max_depth", "num_trees", "p"])

    return rows.select(F.col("label").cast("double").alias("label"), "x").mapInArrow(score, "label double, max_depth int, num_trees int, p double")
