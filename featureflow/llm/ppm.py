"""Prediction by partial matching over bytes, as array operations.

A text is its UTF-8 bytes and an end mark, read after a run of start marks;
both marks are bytes that UTF-8 never uses. A gram is a context of ``ORDER``
bytes and the byte that follows it, packed into one integer. All grams whose
contexts end in the same two bytes form a branch of the context trie, which
holds everything needed to predict after such contexts but the counts of
single bytes and byte pairs.

A byte is predicted from its longest known context. Where it never followed
that context, the model escapes to the context that is one byte shorter and
leaves out all bytes it has already ruled out. The chance of an escape is the
number of distinct bytes seen there over that number plus all occurrences.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
START, END = 0xFE, 0xFF
#: Bits of a packed gram.
WIDTH = 8 * (ORDER + 1)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Packed grams of several texts in order, and where each text begins
    among them. A text of n bytes has n + 1 grams."""
    head, end = bytes([START]) * ORDER, bytes([END])
    data = np.frombuffer(b"".join([part for t in texts for part in (head, t, end)]), np.uint8)
    codes = np.zeros(max(0, len(data) - ORDER), np.int64)
    for k in range(ORDER + 1):
        codes <<= 8
        codes |= data[k:k + len(codes)]
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return codes[data[ORDER:] != START], starts


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``values`` at ``wanted`` in sorted ``keys``; 0 where absent."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _totals(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct sorted keys and the sums of ``values`` per key."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, *[np.bincount(inverse, v, len(distinct)) for v in values]


def log_chances(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the chance of each gram of a branch, given its context.

    ``codes`` are distinct and sorted and hold every gram of their branch with
    its training count, which may be 0. ``pairs`` has the training counts of
    all byte pairs (256 x 256) and supplies the two shortest contexts.
    """
    seen = counts > 0
    levels = []
    for order in range(ORDER, 1, -1):
        mask = (1 << 8 * (order + 1)) - 1
        levels.append(_totals(codes[seen] & mask, counts[seen].astype(np.float64)))
    flat = np.flatnonzero(pairs)
    levels.append((flat, pairs.ravel()[flat].astype(np.float64)))
    single = pairs.sum(axis=0)
    flat = np.flatnonzero(single)
    levels.append((flat, single[flat].astype(np.float64)))

    result = np.zeros(len(codes))
    open_ = np.ones(len(codes), bool)
    ruled_out = None  # contexts of the longer level: keys, occurrences here, distinct bytes
    for k, (keys, values) in enumerate(levels):
        order = ORDER - k
        wanted = codes & ((1 << 8 * (order + 1)) - 1)
        contexts, total, distinct = _totals(keys >> 8, values, np.ones(len(keys)))
        t, u = _lookup(contexts, total, wanted >> 8), _lookup(contexts, distinct, wanted >> 8)
        if ruled_out is not None:
            longer = (codes & ((1 << 8 * (order + 2)) - 1)) >> 8
            upper, _ = ruled_out
            owners, gone, n_gone = _totals(upper >> 8, _lookup(keys, values, upper & ((1 << 8 * (order + 1)) - 1)),
                                           np.ones(len(upper)))
            t, u = t - _lookup(owners, gone, longer), u - _lookup(owners, n_gone, longer)
        here = _lookup(keys, values, wanted)
        usable = open_ & (t > 0)
        found = usable & (here > 0)
        escaped = usable & ~found
        result[found] += np.log10(here[found] / (t[found] + u[found]))
        result[escaped] += np.log10(u[escaped] / (t[escaped] + u[escaped]))
        open_ &= ~found
        ruled_out = (keys, values)
    result[open_] -= np.log10(max(1, 256 - len(levels[-1][0])))
    return result
