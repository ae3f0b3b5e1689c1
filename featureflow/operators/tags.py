"""Tag expansion and tag statistics over space-separated tag lists.

Tag use is heavily skewed, so every count is grouped with partial
aggregation (map-side combine) and distinct-id counts are two-phase
aggregations: a hot tag never funnels raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.functions.text import split_tags


def explode_tags(df: DataFrame, id_col: str = "id", tags_col: str = "tags", tag_name: str = "tag") -> DataFrame:
    """One row per piece of the tag list split on each single space; empty
    and repeated pieces are kept, a NULL list gives no row. Runs in place: no
    shuffle, no self-join."""
    return df.select(id_col, F.explode(split_tags(tags_col)).alias(tag_name))


def explode_tags_with(df: DataFrame, keep: list[str], tags_col: str = "tags", tag_name: str = "tag") -> DataFrame:
    """``explode_tags`` carrying extra columns of each row along."""
    return df.select(*keep, F.explode(split_tags(tags_col)).alias(tag_name))


def join_tags(tags: DataFrame, questions: DataFrame, id_col: str = "id") -> DataFrame:
    """Inner equi-join of (id, tag) rows to question rows on id.

    An id on several question rows gets the tags of all of them, as an equi-
    join does. When ids are unique ``explode_tags_with`` gives the same rows
    without the shuffle.
    """
    return tags.join(questions, id_col, "inner")


def tag_pieces(df: DataFrame, id_col: str = "id", tags_col: str = "tags") -> DataFrame:
    """(id, tag) for each non-empty piece."""
    return explode_tags(df, id_col, tags_col).where(F.col("tag") != "")


def tag_counts(df: DataFrame, id_col: str = "id", tags_col: str = "tags") -> DataFrame:
    """``tag, n_questions, n_uses``: distinct ids with the tag and all uses."""
    per_id = tag_pieces(df, id_col, tags_col).groupBy("tag", id_col).agg(F.count(F.lit(1)).alias("uses"))
    return per_id.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"), F.sum("uses").cast("bigint").alias("n_uses")
    )


def tag_pairs(df: DataFrame, id_col: str = "id", tags_col: str = "tags") -> DataFrame:
    """``tag_a, tag_b, n_questions`` for each pair of different tags that
    occur on one row: distinct ids having a row holding both.

    Pairs are formed inside each row from its sorted distinct tags, so the
    work is bounded by the tags of one row; the distinct-id count is a
    two-phase aggregation that tolerates hot pairs.
    """
    distinct = F.array_sort(F.array_distinct(F.filter(split_tags(tags_col), lambda t: t != "")))
    rows = df.select(id_col, distinct.alias("t")).where(F.size("t") >= 2)
    pairs = F.flatten(F.transform(
        F.col("t"),
        lambda a, i: F.transform(F.slice(F.col("t"), i + 2, F.size(F.col("t"))), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
    ))
    exploded = rows.select(id_col, F.inline(pairs))
    per_id = exploded.groupBy("tag_a", "tag_b", id_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_questions"))


def duplicate_ids(df: DataFrame, id_col: str, version_cols: list[str]) -> DataFrame:
    """``id, n_rows, n_versions`` for ids on two or more rows.

    Ids are counted first on the narrow id column; only rows of repeated ids
    (a small share) are then grouped on their full text to count versions
    exactly, NULL equal to NULL.
    """
    repeated = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    rows = df.select(id_col, *version_cols).join(repeated.select(id_col), id_col, "left_semi")
    versions = rows.groupBy(id_col, *version_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy(id_col).agg(F.count(F.lit(1)).alias("n_versions"))
    return repeated.join(per_id, id_col)
