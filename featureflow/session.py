"""Session helpers: table loading and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is never replaced.
    Only a local-mode session without the setting gets a fresh private
    folder, so that tests and notebooks work out of the box.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage that every "
            "executor can reach before running jobs that write state."
        )
    folder = tempfile.mkdtemp(prefix="featureflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``.

    Every run gets its own path, so reruns never collide and nothing has to
    be cleared first.
    """
    root = shared_dir(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder, so a lost executor costs a
    re-read of the checkpoint rather than a recompute of the whole plan."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that run inside hand Python functions at most ``rows`` rows at a
    time. A batch takes room in the executor and in its Python worker, which
    is much for whole texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), rows) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Parquet table with an optional declared schema."""
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def fixed_layout(df: DataFrame, key: str, partitions: int = 32) -> DataFrame:
    """``df`` in a set number of partitions by ``key``, sorted by all columns,
    for training that draws random numbers per partition and row: the same
    rows then give the same model under any session settings. Larger tables
    take more ``partitions``."""
    return df.repartition(partitions, key).sortWithinPartitions(key, *[c for c in df.columns if c != key])
