"""Numeric column expressions: defaults, logarithms, buckets and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_blank(col: Column | str, default: float = 0.0) -> Column:
    """A missing number becomes ``default``; other values are unchanged."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(default).cast("double"))


def log10_rounded(col: Column | str, places: int = 5) -> Column:
    """Base-10 logarithm rounded half up to ``places``; NULL for values <= 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c > 0, F.round(F.log10(c), places))


def bucket(col: Column | str, splits: Sequence[float], clamp: bool = False) -> Column:
    """Index of the band ``splits[i] <= x < splits[i+1]`` as a double.

    The last band is closed on both sides. Values outside the splits are NULL,
    or the first or last band when ``clamp`` is true. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    last = len(splits) - 2
    below = F.lit(0.0) if clamp else F.lit(None).cast("double")
    above = F.lit(float(last)) if clamp else F.lit(None).cast("double")
    expr = F.when(c.isNull(), F.lit(None).cast("double")).when(c < splits[0], below).when(c > splits[-1], above)
    for i, upper in enumerate(splits[1:-1]):
        expr = expr.when(c < upper, F.lit(float(i)))
    return expr.otherwise(F.lit(float(last)))


def rate(positives: Column, total: Column, places: int = 2) -> Column:
    """``positives / total`` rounded half up to ``places``; NULL when
    ``total`` is 0.

    Rounded on the exact fraction, floor((2 * 10^p * positives + total) /
    (2 * total)) / 10^p, so 57/200 gives 0.29 although the nearest double to
    0.285 lies below it.
    """
    scale = 10 ** places
    num = positives.cast("double") * (2 * scale) + total
    return F.when(total > 0, F.floor(num / (total.cast("double") * 2)) / float(scale))
