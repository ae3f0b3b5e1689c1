"""Quality rules over documents, all as column expressions.

Two kinds of rule decide whether a document stays. Rules on the text alone
reject very short and very repetitive documents. The cross-document rule finds
boilerplate: lines that many documents of one host share are removed, and a
document that loses most of its words that way is rejected as depleted.

Exact copies of a document do not make its lines boilerplate: documents are
told apart by a hash of their whole text, so a group of copies counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import WORD, documents
from featureflow.session import cut_lineage, run_dir

#: A line found in more documents of a host than this is boilerplate.
MAX_DOCUMENTS = 20
#: A document is depleted when boilerplate makes up more than this share of its words.
MAX_REMOVED = 0.5
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words of an array that lie in a window of three found at least twice.

    Windows are compared by 64-bit hash. Most texts repeat none, which a
    distinct count shows; only the others sort their windows by hash, keep the
    positions whose neighbour has the same hash, and add up the words that
    these windows cover, each word once.
    """
    n = F.size(words)
    windows = F.when(n >= 3, F.transform(
        F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        starts = _let(placed, lambda s: F.array_sort(F.transform(again(s), lambda x: x["i"])))
        return _let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, x: total + x))

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _lines(text: Column) -> Column:
    """The lines of a text that have words."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))


def _line_hash(line: Column) -> Column:
    """Hash of a line in normalised form: lower case, digits as 0, single spaces."""
    normalised = F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x09-\x0D\x20]+", " ")
    return F.xxhash64(F.trim(normalised))


def text_statistics(text: Column) -> Column:
    """Struct of the counts of a text (null: no words). Lines are compared
    exactly for ``n_dup_lines``."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))

    return _let(words, lambda w: _let(_lines(text), lambda x: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(w).cast("bigint").alias("n_repeat_words"),
    )))


def boilerplate_lines(rows: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host, document, boilerplate, removed_words``: hashes of the lines of a
    document that more than ``max_documents`` documents of its host have, if
    there are any, and the words in all of these lines.

    ``rows`` has ``host, document, whole``; rows with the same ``document`` are
    copies. A line counts once per document, and groups are combined before the
    shuffle.
    """
    spark = rows.sparkSession
    lines = F.transform(_lines(F.coalesce("whole", F.lit(""))), lambda x, i: F.struct(
        i.alias("place"), _line_hash(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    # Written once: texts are split into lines a single time.
    per_line = cut_lineage(spark, rows.select("host", "document", lines.alias("lines"))).select("host", "document", F.inline("lines"))
    common = (
        per_line.select("host", "document", "line").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_documents"))
        .where(F.col("n_documents") > max_documents)
    )
    found = per_line.join(common, per_line["host"].eqNullSafe(common["host"]) & (per_line["line"] == common["line"]),
                          "left_semi")
    # Copies of a document give the same places, which count once.
    found = found.groupBy("host", "document").agg(F.collect_set(F.struct("place", "line", "words")).alias("found")).select(
        "host", "document", F.array_distinct("found.line").alias("boilerplate"),
        F.aggregate("found.words", F.lit(0), lambda total, n: total + n).alias("removed_words"))
    # Stored as a table, so that its size is known when documents are joined with it.
    folder = run_dir(spark, "boilerplate-lines")
    found.write.parquet(folder)
    return spark.read.parquet(folder)


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose hash is among ``hashes``; lines without
    words stay."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~(x.rlike(WORD) & F.array_contains(hashes, _line_hash(x)))), "\n")


RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words", "base_failed", "kept")


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with the counts of ``text_statistics``, ``removed_words``,
    ``base_failed``, ``kept``, and last the text without its boilerplate lines.

    The counts are those of the whole text. Null or empty texts have no words and
    fail the base rules. A null host is a host of its own. Repeated rows are
    judged alike. An empty table gives an empty result. Columns of ``docs`` that
    are named like a result give way to it.

    Texts are counted before they meet their boilerplate lines, so they travel
    only if the result's text is used.
    """
    kept_columns = [c for c in docs.columns if c != text and c not in RESULTS]
    own = [F.col(c).alias(f"own_{c}") for c in kept_columns]
    rows = docs.select(*own, F.col(text).alias("whole"), F.col(host).alias("host"), F.xxhash64(text).alias("document"))
    lines = boilerplate_lines(rows)
    counted = rows.select("*", F.inline(F.array(text_statistics(F.col("whole")))))
    judged = counted.join(lines, counted["host"].eqNullSafe(lines["host"]) & (counted["document"] == lines["document"]), "left")
    judged = judged.withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    rest = F.when(F.col("boilerplate").isNotNull(), without_lines(F.col("whole"), F.col("boilerplate"))).otherwise(F.col("whole"))
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEAT_SHARE * n)
    depleted = F.col("removed_words") > MAX_REMOVED * n
    return judged.select(
        *[F.col(f"own_{c}").alias(c) for c in kept_columns],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("removed_words").cast("bigint").alias("removed_words"),
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), rest.alias(text))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document of ``documents``."""
    judged = judge(documents(spark, data_dir).select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "removed_words")
