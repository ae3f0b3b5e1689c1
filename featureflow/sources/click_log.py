"""Tab-separated click logs: one file per day, label, 13 integer and 26
categorical fields, an empty field meaning missing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.presets import CLICK_CAT_COLS, CLICK_INT_COLS

CLICK_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in CLICK_INT_COLS]
    + [T.StructField(c, T.StringType()) for c in CLICK_CAT_COLS]
)
CLICK_SCHEMA_WITH_DAY = T.StructType(CLICK_SCHEMA.fields + [T.StructField("day", T.IntegerType())])


def scan(spark: SparkSession, path: str) -> DataFrame:
    """Read day folders ``<path>/day=<d>/`` with the declared schema; the day
    comes from the folder. Categories stay text, leading zeros included."""
    return (
        spark.read.schema(CLICK_SCHEMA_WITH_DAY)
        .option("sep", "\t").option("header", False).option("mode", "PERMISSIVE")
        .option("nullValue", "").option("quote", "\u0000")
        .csv(path)
    )


#: What a day's partition holds besides its rows: the text and file of rejected
#: lines, and one mark that the day was loaded, so that a reload without any
#: line still replaces the partition.
LOAD_FIELDS = [T.StructField("rejected_line", T.StringType()), T.StructField("file_name", T.StringType()),
               T.StructField("load_mark", T.BooleanType())]
STORED_SCHEMA = T.StructType(CLICK_SCHEMA.fields + LOAD_FIELDS + [T.StructField("day", T.IntegerType())])


def _line_pattern(digits: str) -> str:
    """Anchored regex of a line of 40 tab-separated fields whose integer
    fields are blank or have a number of digits."""
    parts = ["[^\\t]*" if isinstance(f.dataType, T.StringType) else f"(?:-?[0-9]{digits})?" for f in CLICK_SCHEMA.fields]
    return "^" + "\\t".join(parts) + "\\z"


def parse_lines(spark: SparkSession, path: str, days: list[int] | None = None) -> DataFrame:
    """Lines of the day folders typed by the declared schema (null for blank
    fields), or with their text in ``rejected_line`` and no fields.

    A line is valid when it has exactly 40 fields and every integer field is
    blank or fits its type. Short integers always fit, which one regex sees;
    only lines with long ones are cast to find out.
    """
    lines = spark.read.text(path)
    if days is not None:
        # Partition pruning: only the folders of these days are listed and read.
        lines = lines.where(F.col("day").isin(list(days)))
    parts = F.split("value", "\t", -1)
    whole = [(F.get(parts, F.lit(i)), f.dataType.simpleString()) for i, f in enumerate(CLICK_SCHEMA.fields)
             if not isinstance(f.dataType, T.StringType)]
    fits = F.lit(True)
    for raw, kind in whole:
        fits = fits & ((raw == "") | raw.try_cast(kind).isNotNull())
    line = F.col("value")
    valid = line.rlike(_line_pattern("{1,9}")) | (line.rlike(_line_pattern("+")) & fits)
    lines = lines.select(valid.alias("valid"), line.alias("line"), parts.alias("_f"),
                         F.input_file_name().alias("_file"), F.col("day").cast("int").alias("day"))
    typed = [F.when(F.col("valid") & (F.col("_f")[i] != ""), F.col("_f")[i].try_cast(f.dataType.simpleString())).alias(f.name)
             for i, f in enumerate(CLICK_SCHEMA.fields)]
    return lines.select(*typed, F.when(~F.col("valid"), F.col("line")).alias("rejected_line"),
                        F.when(~F.col("valid"), F.col("_file")).alias("file_name"),
                        F.lit(None).cast("boolean").alias("load_mark"), "day")


def loaded_days(spark: SparkSession, source: str, days: list[int] | None = None) -> list[int]:
    """Days with a folder under ``source``, from the listing of its files."""
    found = {int(m[1]) for f in spark.read.text(source).inputFiles() if (m := re.search(r"/day=(\d+)/", f))}
    return sorted(found if days is None else found & set(days))


def ingest(spark: SparkSession, source: str, table: str, days: list[int] | None = None) -> None:
    """Load the day folders under ``source`` into the Parquet table ``table``,
    partitioned by day, in one pass over the lines.

    Exactly the loaded days are replaced, with their rows and their rejected
    lines, also when a day has no valid line left. ``days`` restricts the load
    to those day folders. Read the result with ``read_table`` and
    ``read_rejected``.
    """
    marks = spark.createDataFrame([(d,) for d in loaded_days(spark, source, days)], "day int").withColumn("load_mark", F.lit(True))
    rows = parse_lines(spark, source, days).unionByName(marks, allowMissingColumns=True)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested rows with the declared column order."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return stored.where("rejected_line is null and load_mark is null").select(CLICK_SCHEMA_WITH_DAY.fieldNames())


def read_rejected(spark: SparkSession, table: str) -> DataFrame:
    """``file_name, day, line`` of the lines rejected by the latest load of each day."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return stored.where("rejected_line is not null").select("file_name", "day", F.col("rejected_line").alias("line"))


def to_lines(clicks: DataFrame) -> DataFrame:
    """Click rows as tab-separated text lines (NULL written as empty)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CLICK_SCHEMA.fieldNames()]
    return clicks.select(F.concat_ws("\t", *fields).alias("value"), "day")
