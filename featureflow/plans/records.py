"""Jobs over raw file content: passenger CSV lines and question dump
records, up to the cleaned (question, tag) corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import text
from featureflow.plans.questions import RECORDS_SCHEMA
from featureflow.session import read_parquet, run_dir
from featureflow.sources import manifest, question_dump


LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/manifest_lines.parquet", LINES_SCHEMA)


def read_question_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/question_records.parquet", RECORDS_SCHEMA)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.scan(read_manifest_lines(spark, data_dir))


def csv_drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.drop_headers(read_manifest_lines(spark, data_dir))


def manifest_ingest(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed passenger records; rejected lines go to the folder ``quarantine``
    (default: a new one in the shared folder)."""
    return manifest.ingest(read_manifest_lines(spark, data_dir), quarantine or run_dir(spark, "manifest-quarantine"))


def ingest_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.ingest_records(read_manifest_lines(spark, data_dir), labelled=True)


def ingest_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.ingest_records(read_manifest_lines(spark, data_dir), labelled=False)


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_dump.scan_records(read_question_records(spark, data_dir)).select("record_id", "fields")


def csv_drop_malformed(spark: SparkSession, data_dir: str, removed: str | None = None) -> DataFrame:
    """Four-field records; the removed count per file is written to the folder
    ``removed`` (default: a new one in the shared folder)."""
    records = read_question_records(spark, data_dir)
    question_dump.malformed_per_file(records).write.parquet(removed or run_dir(spark, "dump-malformed-report"))
    return question_dump.four_field_records(records)


def question_dump_ingest(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed questions; rejected records go to the folder ``quarantine``
    (default: a new one in the shared folder)."""
    return question_dump.ingest(read_question_records(spark, data_dir), quarantine or run_dir(spark, "dump-quarantine"))


def tagged_corpus_from(records: DataFrame) -> DataFrame:
    """``id, tag, title_clean, content_clean``: one row per tag piece of each
    four-field, non-header record. Text is cleaned once per record, then the
    tags are exploded in place (no join, no shuffle)."""
    parsed = question_dump.scan_records(records)
    fields = F.col("fields")
    kept = parsed.where((F.size(fields) == 4) & ~question_dump.is_header(fields))
    cleaned = kept.select(
        fields[0].try_cast("bigint").alias("id"),
        text.clean_text(fields[1]).alias("title_clean"),
        text.clean_text(text.strip_html(fields[2])).alias("content_clean"),
        fields[3].alias("tags"),
    )
    return cleaned.select("id", F.explode(text.split_tags("tags")).alias("tag"), "title_clean", "content_clean")


def tagged_corpus_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The cleaned (question, tag) rows of question dump files. Records
    without an integer id are dropped."""
    return tagged_corpus_from(question_dump.read_dump_records(spark, paths)).where("id is not null")


def tagged_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagged_corpus_from(read_question_records(spark, data_dir))
