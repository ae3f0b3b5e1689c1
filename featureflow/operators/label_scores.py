"""The best labels of texts, by summed weights of their words.

Texts times words is one sparse matrix and words times labels another; their
product holds the score of every label for every text. It is taken in blocks of
texts and labels that fit in the memory of a task, and only the best labels of
each block leave it. So what is shuffled grows with the texts and the weights,
not with the pairs of words and labels that meet. Words are compared by 64-bit
hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of all texts of a block.
TEXT_WORDS = 2_000_000
#: Weights and labels of a block, about.
WEIGHTS, LABELS = 2_000_000, 1_000
#: Texts, and words of theirs, that are multiplied at a time.
STEP_TEXTS, STEP_WORDS = 500, 20_000


def _multiply(k: int):
    """One block of the product: the ``k`` best labels of each text."""

    def multiply(texts: pa.Table, weights: pa.Table) -> pa.Table:
        coded = weights["label"].combine_chunks().dictionary_encode()
        names = coded.dictionary.to_pylist()
        by_name = sorted(range(len(names)), key=names.__getitem__)
        label = np.argsort(by_name)[coded.indices.to_numpy()] if names else np.zeros(0, np.int64)
        order = np.argsort(weights["word"].to_numpy(), kind="stable")
        words, first, count = np.unique(weights["word"].to_numpy()[order], return_index=True, return_counts=True)
        label, weight = label[order], weights["weight"].to_numpy()[order]

        owner = np.repeat(np.arange(texts.num_rows), pc.list_value_length(texts["words"]).to_numpy())
        own, uses = pc.list_flatten(texts["words"]).to_numpy(), pc.list_flatten(texts["uses"]).to_numpy()
        place = np.searchsorted(words, own)
        known = place < len(words)
        known[known] = words[place[known]] == own[known]
        owner, place, uses = owner[known], place[known], uses[known]

        best, scores = [np.zeros((0, min(k, len(names))), np.int64)], [np.zeros((0, min(k, len(names))))]
        for at in range(0, texts.num_rows if names else 0, STEP_TEXTS):
            rows = min(STEP_TEXTS, texts.num_rows - at)
            total = np.zeros((rows, len(names)))
            low, high = np.searchsorted(owner, [at, at + rows])
            for start in range(low, high, STEP_WORDS):
                part = slice(start, min(start + STEP_WORDS, high))
                used, column = np.unique(place[part], return_inverse=True)
                n = count[used]
                entry = np.repeat(first[used] - np.cumsum(n) + n, n) + np.arange(n.sum())
                right = np.zeros((len(used), len(names)))
                right[np.repeat(np.arange(len(used)), n), label[entry]] = weight[entry]
                left = np.bincount((owner[part] - at) * len(used) + column, uses[part], rows * len(used))
                total += left.reshape(rows, len(used)) @ right
            # Labels are in order, so the first of equal ones is the smallest.
            best.append(np.argsort(-np.round(total, 9), axis=1, kind="stable")[:, :k])
            scores.append(np.take_along_axis(total, best[-1], 1))
        best, scores = np.concatenate(best), np.concatenate(scores)
        return pa.table({
            "text": texts["text"].combine_chunks().take(pa.array(np.repeat(np.arange(len(best)), best.shape[1]))),
            "label": pa.array([names[i] for i in by_name], pa.string()).take(pa.array(best.ravel())),
            "score": scores.ravel()})

    return multiply


def best_labels(texts: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``text, label, score``: for each text at least its ``k`` labels with the
    highest sums of uses times weight, if there are so many.

    ``texts`` has a unique ``text``, and arrays ``words`` (hashes) and ``uses``
    of equal length; ``weights`` has one row per ``label`` and ``word``. Both are
    read more than once.
    """
    sizes = weights.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    label_blocks = 1 + max(sizes[0] // WEIGHTS, sizes[1] // LABELS)
    text_blocks = 1 + (texts.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // TEXT_WORDS

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = texts.select(F.pmod(F.xxhash64("text"), F.lit(text_blocks)).cast("int").alias("t"), every(label_blocks).alias("l"), "text", "words", "uses")
    right = weights.select(every(text_blocks).alias("t"), F.pmod(F.xxhash64("label"), F.lit(label_blocks)).cast("int").alias("l"),
                           "label", "word", "weight")
    return left.groupBy("t", "l").cogroup(right.groupBy("t", "l")).applyInArrow(
        _multiply(k), f"text {texts.schema['text'].dataType.simpleString()}, label string, score double")
