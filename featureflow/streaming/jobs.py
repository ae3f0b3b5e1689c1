"""Streaming ingestion and running counts."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from featureflow.functions.text import split_tags


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_append(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every row to the Parquet table ``table``; the file sink's log
    makes each micro-batch visible exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(table)


def _write_updates(updates_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Rewriting the same batch id replaces its folder, so a replayed
        # micro-batch leaves one copy of its updates.
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(updates_path))
    return write


def start_running_counts(counts: DataFrame, updates: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit changed groups of a streaming aggregation in update mode; each
    micro-batch's changes land in ``updates/batch_id=<n>``."""
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_updates(updates)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _latest_snapshot(spark: SparkSession, work: str) -> tuple[int, str] | None:
    """(last batch id, path) of the newest completed snapshot, if any. A
    snapshot is listed in ``snapshot_index`` only after it was written."""
    try:
        upto = spark.read.parquet(f"{work}/snapshot_index").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    return None if upto is None else (int(upto), f"{work}/snapshots/upto={upto}")


def latest_counts(spark: SparkSession, work: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that
    changed it. Starts from the newest compacted snapshot and reads only the
    update partitions after it."""
    rows = spark.read.parquet(f"{work}/updates")
    snapshot = _latest_snapshot(spark, work)
    if snapshot is not None:
        upto, path = snapshot
        rows = rows.where(F.col("batch_id") > upto).unionByName(
            spark.read.parquet(path).withColumn("batch_id", F.lit(upto).cast(rows.schema["batch_id"].dataType)))
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v")[v].alias(v) for v in values])


def compact_counts(spark: SparkSession, work: str, keys: list[str], values: list[str]) -> int:
    """Write the current counts as a snapshot up to the last committed batch,
    so later reads skip every older update partition. Returns that batch id."""
    upto = spark.read.parquet(f"{work}/updates").agg(F.max("batch_id")).first()[0]
    latest_counts(spark, work, keys, values).write.mode("overwrite").parquet(f"{work}/snapshots/upto={upto}")
    spark.createDataFrame([(int(upto),)], "upto long").write.mode("append").parquet(f"{work}/snapshot_index")
    return int(upto)


def click_counts(stream: DataFrame) -> DataFrame:
    """Running impressions and clicks per (day, c2); late rows count toward
    their own day, so nothing is dropped and no watermark applies."""
    return stream.groupBy("day", "c2").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1).alias("clicks")
    )


def tag_occurrences(stream: DataFrame) -> DataFrame:
    """Running count of each non-empty tag piece."""
    pieces = stream.select(F.explode(split_tags("tags")).alias("tag")).where(F.col("tag") != "")
    return pieces.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def await_batches(query: StreamingQuery, n: int, timeout_s: float = 120.0) -> None:
    """Block until ``n`` micro-batches have completed (or the query ends). The
    time-out is for streams without data: a batch may take as long as it needs."""
    deadline = time.time() + timeout_s
    while query.isActive:
        if sum(p.get("numInputRows", 0) > 0 for p in query.recentProgress) >= n:
            return
        if query.status["isDataAvailable"]:
            deadline = time.time() + timeout_s
        if time.time() > deadline:
            raise TimeoutError(f"fewer than {n} micro-batches within {timeout_s:g} s")
        time.sleep(0.2)


def run_tag_counts(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running tag count over Parquet question files in ``source``;
    progress, state and updates live under ``work``."""
    from featureflow.plans.questions import QUESTIONS_SCHEMA

    stream = read_stream(spark, source, QUESTIONS_SCHEMA, max_files_per_trigger)
    return start_running_counts(tag_occurrences(stream), f"{work}/updates", f"{work}/checkpoint", trigger)


TAG_KEYS, TAG_VALUES = ["tag"], ["occurrences"]
CLICK_KEYS, CLICK_VALUES = ["day", "c2"], ["impressions", "clicks"]


def final_tag_counts(spark: SparkSession, work: str) -> DataFrame:
    return latest_counts(spark, work, TAG_KEYS, TAG_VALUES)


def run_click_counts(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running (day, c2) click counts over click-log Parquet files."""
    from featureflow.sources.click_log import CLICK_SCHEMA_WITH_DAY

    stream = read_stream(spark, source, CLICK_SCHEMA_WITH_DAY, max_files_per_trigger)
    return start_running_counts(click_counts(stream), f"{work}/updates", f"{work}/checkpoint", trigger)


def final_click_counts(spark: SparkSession, work: str) -> DataFrame:
    return latest_counts(spark, work, CLICK_KEYS, CLICK_VALUES)


def run_click_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending click-log Parquet files from ``source`` to ``table``."""
    from featureflow.sources.click_log import CLICK_SCHEMA_WITH_DAY

    stream = read_stream(spark, source, CLICK_SCHEMA_WITH_DAY, max_files_per_trigger)
    return start_append(stream, table, checkpoint, trigger)


def run_click_scoring(spark: SparkSession, source: str, model: str, table: str, checkpoint: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring click-log Parquet files from ``source`` with the model
    saved at ``model``; each row goes to ``table`` once, with its
    ``click_probability``."""
    from pyspark.ml.classification import LogisticRegressionModel

    from featureflow.plans.click_training import with_click_probability
    from featureflow.sources.click_log import CLICK_SCHEMA_WITH_DAY

    stream = read_stream(spark, source, CLICK_SCHEMA_WITH_DAY, max_files_per_trigger)
    return start_append(with_click_probability(stream, LogisticRegressionModel.load(model)), table, checkpoint, trigger)
