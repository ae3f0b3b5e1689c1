"""Passenger CSV files, given as their lines: scanning, header removal and
typed ingestion with a quarantine for rejected lines.

Lines are parsed independently with a JVM regex, so the work spreads over
all tasks however large a file is. A file's header is its first line; the
headers are one small aggregate per file, joined back by file name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.csv import csv_fields, strip_trailing_cr
from featureflow.functions.names import extract_title
from featureflow.presets import TRAIN_FILE_SUFFIX
from featureflow.session import cut_lineage

#: Headers that may be sent to every task (some hundred bytes each).
SENT_HEADERS = 50_000
#: How numbers are written; casts alone would also take "7.5d", "0x1p3" and "NaN".
WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Declared types of the passenger fields, by header name.
PASSENGER_FIELDS = [
    ("PassengerId", "passenger_id", T.LongType()),
    ("Survived", "survived", T.IntegerType()),
    ("Pclass", "pclass", T.StringType()),
    ("Name", "name", T.StringType()),
    ("Sex", "sex", T.StringType()),
    ("Age", "age", T.DoubleType()),
    ("SibSp", "sibsp", T.IntegerType()),
    ("Parch", "parch", T.IntegerType()),
    ("Ticket", "ticket", T.StringType()),
    ("Fare", "fare", T.DoubleType()),
    ("Cabin", "cabin", T.StringType()),
    ("Embarked", "embarked", T.StringType()),
]


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, line_no, line`` of passenger CSV files, a large file by
    many tasks. ``line_no`` only puts a file's first line before all others."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    later = F.when(F.col("_metadata.file_block_start") > 0, F.lit(1 << 33)).otherwise(F.lit(0))
    return lines.select(F.col("_metadata.file_path").alias("file_name"), (row + later).alias("line_no"), F.col("value").alias("line"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with a trailing carriage return removed."""
    return lines.select("file_name", "line_no", strip_trailing_cr("line").alias("line"))


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header``: the first line of each file."""
    return clean_lines(lines).groupBy("file_name").agg(F.min_by("line", "line_no").alias("header"))


def with_headers(lines: DataFrame) -> DataFrame:
    """``clean_lines`` with the ``header`` of their file, and the ``places`` (from
    1, 0 if absent) of the passenger fields in it.

    One row per file is stored and counted first. Up to ``SENT_HEADERS`` of
    them go to every task, so the lines stay where they are; only more files
    than that make it a shuffled join."""
    headers = file_headers(lines).withColumn("_fields", F.explode(F.array(csv_fields("header"))))
    places = F.array(*[F.array_position("_fields", name).cast("int") for name, _, _ in PASSENGER_FIELDS])
    headers = cut_lineage(lines.sparkSession, headers.select("file_name", "header", places.alias("places")))
    small = headers.count() <= SENT_HEADERS
    return clean_lines(lines).join(F.broadcast(headers) if small else headers, "file_name")


def scan(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields`` for each non-empty line, headers included."""
    cleaned = clean_lines(lines).where(F.col("line") != "")
    return cleaned.select("file_name", "line_no", csv_fields("line").alias("fields"))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Lines that differ from their file's header; empty lines are kept."""
    return with_headers(lines).where(F.col("line") != F.col("header")).select("file_name", "line_no", "line")


def _typed(field: Column, dtype: T.DataType) -> Column:
    """Value of a field; NULL if it is blank or does not parse as ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.when(field != "", field)
    written = F.trim(field).rlike(DECIMAL if isinstance(dtype, T.DoubleType) else WHOLE)
    return F.when((field != "") & written, F.trim(field).try_cast(dtype.simpleString()))


def parse_passengers(lines: DataFrame, labelled: bool | None = None) -> DataFrame:
    """Typed passenger records with an ``accepted`` flag.

    Header and empty lines are removed. Every field is read from its own
    header position; files with labels need 12 fields, others 11. Unless
    ``labelled`` says so, those named ``*_train.csv`` have them.
    A line with another field count or an unparsable number is not accepted.
    """
    body = with_headers(lines).where((F.col("line") != "") & (F.col("line") != F.col("header")))
    has_label = F.col("file_name").endswith(TRAIN_FILE_SUFFIX) if labelled is None else F.lit(labelled)
    body = body.withColumn("labelled", has_label)
    numbers = [name for _, name, dtype in PASSENGER_FIELDS if not isinstance(dtype, T.StringType)]

    def record(fields: Column) -> Column:
        raw = {name: F.get(fields, F.col("places")[i] - 1) for i, (_, name, _) in enumerate(PASSENGER_FIELDS)}
        raw["survived"] = F.when(F.col("labelled"), raw["survived"])
        filled = [F.coalesce((raw[name] != "").cast("int"), F.lit(0)) for name in numbers]
        return F.struct(*[_typed(raw[name], dtype).alias(name) for _, name, dtype in PASSENGER_FIELDS],
                        F.size(fields).alias("n_fields"), reduce(Column.__add__, filled).alias("n_filled"))

    # A line is split and typed once, inside a generator: filters on plain columns would repeat that for every check.
    body = body.select("file_name", "line_no", "line", "labelled", F.inline(F.transform(F.array(csv_fields("line")), record)))
    parsed = reduce(Column.__add__, [F.col(name).isNotNull().cast("int") for name in numbers])
    accepted = (F.col("n_fields") == F.when(F.col("labelled"), F.lit(12)).otherwise(F.lit(11))) & (F.col("n_filled") == parsed)
    return body.withColumn("accepted", accepted).drop("n_fields", "n_filled")


def ingest(lines: DataFrame, quarantine_path: str | None = None, labelled: bool | None = None) -> DataFrame:
    """Accepted passenger records ``file_name, line_no, <typed fields>``.

    Rejected lines (file name, line number, text) are appended to
    ``quarantine_path`` as Parquet when it is given.
    """
    parsed = parse_passengers(lines, labelled)
    if quarantine_path:
        parsed = cut_lineage(lines.sparkSession, parsed)  # parsed once for both
        rejected = parsed.where(~F.col("accepted")).select("file_name", "line_no", "line")
        rejected.write.mode("append").parquet(quarantine_path)
    names = [name for _, name, _ in PASSENGER_FIELDS]
    return parsed.where(F.col("accepted")).select("file_name", "line_no", *names)


def ingest_records(lines: DataFrame, labelled: bool) -> DataFrame:
    """Training (``labelled``) or scoring records with a title; surname,
    ticket and cabin are discarded."""
    files = lines.where(F.col("file_name").endswith(TRAIN_FILE_SUFFIX) == F.lit(labelled))
    rows = ingest(files)
    cols = ["passenger_id"] + (["survived"] if labelled else []) + ["pclass"]
    return rows.select(*cols, extract_title("name").alias("title"), "sex", "age", "sibsp", "parch", "fare",
                       "embarked")
