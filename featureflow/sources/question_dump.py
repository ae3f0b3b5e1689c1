"""Question dump files: fully quoted CSV whose fields may span lines.

``read_dump_records`` cuts files into raw records, so that one huge dump
spreads over many tasks, and the records are parsed one by one with a JVM
regex. ``read_dump_files`` uses Spark's multi-line CSV reader instead, which
reads each file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.csv import csv_fields
from featureflow.presets import QUESTION_HEADER
from featureflow.session import cut_lineage
from featureflow.sources.quoted_text import read_records

DUMP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()), T.StructField("tags", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])


def read_dump_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Dump files through the multi-line CSV reader with a declared schema.

    Every record is kept; ``_corrupt`` holds the text of a record whose field
    count is not 4. Header records are ordinary rows here and are removed by
    ``without_headers``.
    """
    return (
        spark.read.schema(DUMP_SCHEMA)
        .option("multiLine", True).option("quote", '"').option("escape", '"')
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(paths)
        .withColumn("file_name", F.input_file_name())
    )


def read_dump_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``record_id, file_name, record``: dump files cut into raw records, a
    large file by many tasks at once. Where it is cut for reading never
    changes the records."""
    return read_records(spark, paths).select(F.monotonically_increasing_id().alias("record_id"), "file_name", "record")


def scan_records(records: DataFrame) -> DataFrame:
    """``record_id, file_name, fields``: one parsed field list per raw record."""
    return records.select("record_id", "file_name", csv_fields("record").alias("fields"))


def is_header(fields) -> F.Column:
    return fields == F.array(*[F.lit(h) for h in QUESTION_HEADER])


def four_field_records(records: DataFrame) -> DataFrame:
    """Records with exactly four fields, headers included, as text columns.

    The field count is taken on every record before any projection, so the
    result does not depend on which columns are later selected or counted.
    """
    parsed = scan_records(records).where(F.size("fields") == 4)
    return parsed.select("record_id", *[F.col("fields")[i].alias(n) for i, n in enumerate(QUESTION_HEADER)])


def malformed_per_file(records: DataFrame) -> DataFrame:
    """``file_name, n_removed``: records per file without exactly four fields."""
    parsed = scan_records(records)
    return parsed.groupBy("file_name").agg(F.count_if(F.size("fields") != 4).alias("n_removed"))


def parse_questions(records: DataFrame) -> DataFrame:
    """Parsed records with ``status``: header, accepted or rejected.

    Accepted records have exactly four fields and an integer id.
    """
    parsed = records.select("record_id", "file_name", "record", csv_fields("record").alias("fields"))
    fields = F.col("fields")
    id_value = fields[0].try_cast("bigint")
    status = (
        F.when(is_header(fields), F.lit("header"))
        .when((F.size(fields) == 4) & id_value.isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    return parsed.select("record_id", "file_name", "record", fields, status.alias("status"))


def ingest(records: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``record_id, id, title, content, tags`` for accepted records; text is
    unchanged. Rejected records (file name, record id, text) are appended to
    ``quarantine_path`` when it is given."""
    parsed = parse_questions(records)
    if quarantine_path:
        parsed = cut_lineage(records.sparkSession, parsed)  # parsed once for both
        rejected = parsed.where(F.col("status") == "rejected").select("file_name", "record_id", "record")
        rejected.write.mode("append").parquet(quarantine_path)
    ok = parsed.where(F.col("status") == "accepted")
    return ok.select(
        "record_id", F.col("fields")[0].cast("bigint").alias("id"),
        *[F.col("fields")[i].alias(n) for i, n in enumerate(QUESTION_HEADER) if i > 0],
    )


def without_headers(dump: DataFrame) -> DataFrame:
    """Rows of ``read_dump_files`` that are neither headers nor malformed."""
    header = F.array(*[F.col(c) for c in QUESTION_HEADER]) == F.array(*[F.lit(h) for h in QUESTION_HEADER])
    return dump.where(F.col("_corrupt").isNull() & ~header).drop("_corrupt")
