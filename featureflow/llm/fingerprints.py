"""Document fingerprints by consistent weighted sampling.

Each text is a bag of words weighted by how often they occur. For each of
``SAMPLES`` positions of a fingerprint every word draws gamma and uniform
numbers from a hash of itself; with its weight they give the word a value,
and the word with the smallest one is taken. Two texts take the same word at
the same weight level with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

All of it is one pass of grouped minima over exploded words, in compiled
column expressions; texts are dealt once, and their words never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLES = 32
#: Gamma draws are picked from this many evenly spread ones (a power of 2).
DRAWS = 4096
#: Hexadecimal digits per sample; unequal samples agree by chance once in 65,536.
DIGITS = 4
SPACE = " \t\n\x0b\f\r"


def _gamma_draws(spark: SparkSession) -> tuple[Column, Column]:
    """Arrays of gamma(2, 1) draws and of their logarithms, as sums of two
    exponential draws over an even set of points in the unit square."""
    bits = DRAWS.bit_length() - 1

    def draw(i: Column) -> Column:
        mirrored = F.conv(F.reverse(F.lpad(F.bin(i), bits, "0")), 2, 10).cast("double")
        return -F.log((i + 0.5) / DRAWS) - F.log((mirrored + 0.5) / DRAWS)

    draws = spark.range(1).select(F.transform(F.sequence(F.lit(0), F.lit(DRAWS - 1)), draw).alias("g"))
    return draws.scalar(), draws.select(F.transform("g", lambda x: F.log(x))).scalar()


def _sample(number: int) -> Column:
    """Value and identity of a word in one sample, packed so that the minimum
    is the sample taken: 33 bits of the value's logarithm, then 31 of a hash
    of the word and its weight level."""
    drawn = F.xxhash64("_word", F.lit(number))
    rate = F.get("_gamma", drawn.bitwiseAND(DRAWS - 1).cast("int"))
    log_c = F.get("_log_gamma", F.shiftright(drawn, 12).bitwiseAND(DRAWS - 1).cast("int"))
    shift = F.shiftrightunsigned(drawn, 24) * 2.0**-40
    level = F.floor(F.col("_log_weight") / rate + shift)
    value = log_c - rate * (level - shift + 1)
    identity = drawn.bitwiseXOR(level * 2654435761).bitwiseAND(2**31 - 1)
    return F.shiftleft((value * 2.0**24).cast("bigint"), 31) + identity


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str = "text", dealt: bool = False) -> DataFrame:
    """``<keys>, fingerprint``: one row per row of ``texts``.

    Words are runs of characters other than ASCII white space, compared
    exactly. Equal texts have equal fingerprints. Null, empty and blank texts
    hold no word; they share one fingerprint. Rows that repeat a key, or have
    null keys, are texts of their own. Other columns may have any names.

    ``dealt`` says that ``texts`` comes out of a join or grouping by some of
    ``keys``, so that it need not shuffle again.
    """
    gamma, log_gamma = _gamma_draws(texts.sparkSession)
    own = [f"_key{i}" for i in range(len(keys))]
    rows = texts.select(*[F.col(k).alias(o) for k, o in zip(keys, own)], F.coalesce(text, F.lit("")).alias("_text"))
    if not dealt:
        own = [*own, "_spread"]  # so that rows with one common key spread too
        rows = rows.withColumn("_spread", F.xxhash64("_text")).repartition(*own)
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    words = rows.select(*own, "_row", F.explode(F.split(F.btrim("_text", F.lit(SPACE)), r"[\x20\x09-\x0D]+")).alias("_word"))
    weighted = words.groupBy(*own, "_row", F.xxhash64("_word").alias("_word")).agg(F.count(F.lit(1)).alias("_n"))
    weighted = weighted.select(*own, "_row", "_word", F.log(F.col("_n").cast("double")).alias("_log_weight"),
                               gamma.alias("_gamma"), log_gamma.alias("_log_gamma"))
    taken = weighted.groupBy(*own, "_row").agg(*[F.min(_sample(i)).alias(f"_s{i}") for i in range(SAMPLES)])
    digits = [F.lpad(F.hex(F.col(f"_s{i}").bitwiseAND(16**DIGITS - 1)), DIGITS, "0") for i in range(SAMPLES)]
    return taken.select(*[F.col(o).alias(k) for k, o in zip(keys, own)], F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal samples in two fingerprints: an estimate of the texts'
    generalised Jaccard similarity with a standard error of at most 0.09."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    same = [(F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)).cast("int") for i in range(SAMPLES)]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / F.lit(float(SAMPLES))
