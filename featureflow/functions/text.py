"""Text-cleaning expressions built from Spark's regex and array functions.

No Python runs per row: HTML stripping, tokenizing, punctuation and stop-word
removal are regex and higher-order array expressions evaluated in the JVM.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Script, style, comment, or any other tag; case-insensitive, across newlines.
HTML_MARKUP = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>"

# Entities decoded after markup removal, in this order; &amp; goes last so
# that "&amp;lt;" decodes once, to "&lt;".
HTML_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
    ("&nbsp;", " "), ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&"),
]

ASCII_SPACE_RUN = r"[\t\n\x0B\f\r ]+"
ASCII_PUNCT = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@lru_cache(maxsize=None)
def english_stop_words() -> tuple[str, ...]:
    """Spark's default English stop-word list (181 lower-case words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def strip_html(col: Column | str) -> Column:
    """Visible text of an HTML fragment: markup becomes a space, common
    entities are decoded, whitespace runs collapse to one space, ends trimmed."""
    text = F.regexp_replace(_c(col), HTML_MARKUP, " ")
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(text, ASCII_SPACE_RUN, " "))


def strip_newlines(col: Column | str, sep: str = " ") -> Column:
    """Every CR LF pair and every lone LF becomes ``sep``; a lone CR stays."""
    return F.regexp_replace(_c(col), r"\r\n|\n", sep)


def tokens(col: Column | str) -> Column:
    """Lower-case, split on runs of ASCII whitespace, drop empty tokens."""
    return F.filter(F.split(F.lower(_c(col)), ASCII_SPACE_RUN), lambda t: t != "")


def strip_punctuation(token_array: Column) -> Column:
    """Delete ASCII punctuation inside each token; drop tokens left empty."""
    stripped = F.transform(token_array, lambda t: F.regexp_replace(t, ASCII_PUNCT, ""))
    return F.filter(stripped, lambda t: t != "")


def remove_stop_words(token_array: Column, words: tuple[str, ...] | None = None) -> Column:
    """Drop tokens equal to a stop word; order and repeats are kept."""
    words = english_stop_words() if words is None else words
    return F.filter(token_array, lambda t: ~t.isin(list(words)))


def clean_words(col: Column | str) -> Column:
    """Tokens without punctuation or stop words."""
    return remove_stop_words(strip_punctuation(tokens(col)))


def clean_text(col: Column | str) -> Column:
    """Cleaned words joined with single spaces; '' for NULL or nothing left."""
    return F.coalesce(F.array_join(clean_words(col), " "), F.lit(""))


def words_of(clean: Column | str) -> Column:
    """Space-separated words of an already cleaned string."""
    return F.filter(F.split(_c(clean), " "), lambda t: t != "")


def normalize_words(col: Column | str) -> Column:
    """Runs of characters other than ASCII letters, digits and '_' become one
    space; ends trimmed; lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_c(col), r"[^A-Za-z0-9_]+", " ")))


def regex_tokens(col: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters and decimal digits; other
    number signs, such as fractions and superscripts, separate."""
    found = F.regexp_extract_all(F.lower(_c(col)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def term_frequencies(word_array: Column | str) -> Column:
    """Array of ``struct(term, tf)``, one per distinct word, by run-length
    counting over the sorted words: O(n log n) per row, no shuffle.

    Every lambda reads only its own arguments, so no outer array is
    re-evaluated per element.
    """
    ordered = F.array_sort(_c(word_array))
    n = F.size(ordered)
    previous = F.concat(F.array(F.lit(None).cast("string")), F.slice(ordered, 1, F.greatest(n - 1, F.lit(0))))
    zipped = F.arrays_zip(ordered.alias("t"), previous.alias("p"), F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("i"))
    starts = F.filter(zipped, lambda e: e["t"].isNotNull() & (e["p"].isNull() | (e["t"] != e["p"])))
    ends = F.concat(
        F.transform(F.slice(starts, 2, F.greatest(F.size(starts) - 1, F.lit(0))), lambda e: e["i"]),
        F.array(n + 1),
    )
    runs = F.zip_with(
        starts, ends,
        lambda s, e: F.struct(s["t"].alias("term"), (e - s["i"]).cast("bigint").alias("tf")),
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<term:string,tf:bigint>>"))


def split_tags(col: Column | str) -> Column:
    """Tag pieces split on each single space; empty pieces kept."""
    return F.split(_c(col), " ")
