"""Statistics: exact ROC area, correlations, principal components, folds,
approximate distinct counts and quantiles, log-scale histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.operators.ordered import prefix_sums


def area_under_roc(df: DataFrame, score: str | Column, label: str, positive=1,
                   by: Sequence[str] = ()) -> DataFrame:
    """One row ``auc, n_pos, n_neg`` (per group of ``by``): the probability
    that a random positive row outscores a random negative row, ties
    counting one half.

    Exact: rows are reduced to (group, score, positives, negatives), then the
    negatives below each score come from a range-partitioned prefix scan
    instead of a single-task window, so the cost is a sort of the distinct
    scores spread over all tasks.
    """
    s = F.col(score) if isinstance(score, str) else score
    groups = list(by)
    per_score = df.groupBy(*groups, s.cast("double").alias("score")).agg(
        F.count_if(F.col(label) == F.lit(positive)).alias("pos"),
        F.count_if(F.col(label).isNotNull() & (F.col(label) != F.lit(positive))).alias("neg"),
    )
    scanned = prefix_sums(per_score, [F.col("score").asc_nulls_first()], ["neg"], partition_by=groups)
    totals = scanned.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return totals.select(
        *groups,
        (F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def _corr_or_null(a: Column, b: Column) -> Column:
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a.cast("double")), F.when(both, b.cast("double"))
    # F.corr divides by zero where a side is constant.
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson(df: DataFrame, a: str | Column, b: str | Column) -> DataFrame:
    """One row ``n, corr`` over rows where both are non-NULL; corr is NULL
    when n < 2 or either side has no variance."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    both = x.isNotNull() & y.isNotNull()
    return df.agg(F.count_if(both).alias("n"), _corr_or_null(x, y).alias("corr"))


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_a, col_b, n, corr`` for every pair a < b, each over the rows
    where both are non-NULL.

    Each row emits one (pair, x, y) entry per pair through a generator that
    feeds the partial aggregation directly, so all pairs cost one scan and a
    shuffle of one small buffer per pair and task.
    """
    entries = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(cols) for b in cols[i + 1:]
    ]
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("col_a", "col_b").agg(
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n"),
        _corr_or_null(F.col("x"), F.col("y")).alias("corr"),
    )


def principal_components(df: DataFrame, a: str, b: str, names: tuple[str, str]) -> DataFrame:
    """Eigen-decomposition of the 2x2 sample covariance matrix of (a, b).

    One aggregate gives the matrix [[p, q], [q, r]]; the eigenvalues are
    (p + r)/2 +- sqrt(((p - r)/2)^2 + q^2), computed as column expressions.
    Component 1 has the larger variance; loadings are unit vectors signed so
    the first loading is >= 0 (the second > 0 when the first is 0).
    """
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    m = df.where(x.isNotNull() & y.isNotNull()).agg(
        F.var_samp(x).alias("p"), F.covar_samp(x, y).alias("q"), F.var_samp(y).alias("r")
    )
    p, q, r = F.col("p"), F.col("q"), F.col("r")
    mid = (p + r) / 2.0
    rad = F.sqrt(F.pow((p - r) / 2.0, 2) + F.pow(q, 2))

    def component(i: int, lam: Column) -> Column:
        # (q, lam - p) is an eigenvector when q != 0; otherwise the axes are.
        first_axis = (p >= r) if i == 1 else (p < r)
        u = F.when(q != 0, q).when(first_axis, F.lit(1.0)).otherwise(F.lit(0.0))
        v = F.when(q != 0, lam - p).when(first_axis, F.lit(0.0)).otherwise(F.lit(1.0))
        norm = F.sqrt(u * u + v * v)
        u, v = u / norm, v / norm
        flip = (u < 0) | ((u == 0) & (v < 0))
        sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
        return F.struct(
            F.lit(i).alias("component"), lam.alias("variance"),
            (u * sign + F.lit(0.0)).alias(names[0]), (v * sign + F.lit(0.0)).alias(names[1]),
        )

    return m.select(F.inline(F.array(component(1, mid + rad), component(2, mid - rad))))


def standard_components(df: DataFrame, cols: Sequence[str]) -> list[tuple[int, float, float | None, list[float]]]:
    """``(component, variance, share, loadings)`` of all principal components
    of the standardized columns, by descending variance.

    The columns hold no nulls. Standardized, their covariance matrix is their
    correlation matrix, which one grouped pass sums up; only its entries, one
    per pair of columns, reach the driver. A constant column counts as 0
    throughout. The first loading above 0.000001 in size is positive.
    """
    spread = df.agg(*[F.var_samp(c).alias(c) for c in cols]).first()
    matrix = np.diag([1.0 if (spread[c] or 0) > 0 else 0.0 for c in cols])
    at = {c: i for i, c in enumerate(cols)}
    for r in pairwise_correlation(df, cols).collect():
        a, b = at[r["col_a"]], at[r["col_b"]]
        matrix[a, b] = matrix[b, a] = r["corr"] or 0.0
    variances, vectors = np.linalg.eigh(matrix)
    total = float(matrix.trace())
    found = []
    for number, i in enumerate(np.argsort(-variances, kind="stable"), 1):
        v = vectors[:, i]
        v = v * np.sign(v[np.abs(v) > 1e-6][0])
        variance = max(0.0, float(variances[i]))
        found.append((number, variance, variance / total if total else None, v.tolist()))
    return found


def hash_fold(id_col: Column | str, k: int) -> Column:
    """Fold of an id: first 8 hex digits of MD5 of its decimal text, read as
    an unsigned integer, modulo k. Independent of partitioning and order."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    head = F.substring(F.md5(c.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % k).cast("int")


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``column_name, approx_distinct`` from HyperLogLog++ sketches: values
    are unpivoted and sketched per column by partial aggregation, so only
    one sketch per column and task is shuffled. Order-independent."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``column_name, q, value`` from Greenwald-Khanna sketches; each value
    is a value of the column whose rank is within n/accuracy of q*n."""
    arr = F.array(*[F.lit(float(q)) for q in qs])
    structs = [F.struct(F.lit(c).alias("column_name"), F.percentile_approx(c, arr, accuracy).alias("v")) for c in cols]
    wide = df.agg(F.array(*structs).alias("p")).select(F.inline("p"))
    rows = wide.select("column_name", F.posexplode(F.coalesce(F.col("v"), F.array_repeat(F.lit(None), len(qs)))))
    qmap = F.array(*[F.lit(float(q)) for q in qs])
    return rows.select("column_name", F.element_at(qmap, F.col("pos") + 1).alias("q"),
                       F.col("col").cast("bigint").alias("value"))


def log2_bin(value: Column) -> Column:
    """floor(log2(value + 1)) for value >= 0, exact for every integer (the
    bit length of value + 1, minus one), and -1 for negative values."""
    return F.when(value < 0, F.lit(-1)).otherwise(F.length(F.bin(value + 1)) - 1)
