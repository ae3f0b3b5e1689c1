"""Streaming jobs survive a stop and restart without loss or repeats."""

import time
from collections import Counter

import pytest

from featureflow.plans import questions
from featureflow.sources import click_log
from featureflow.streaming import jobs

CONTINUOUS = {"processingTime": "0 seconds"}


def _files(spark, folder, table, out, n=4):
    spark.read.parquet(f"{folder}/{table}.parquet").repartition(n).write.parquet(out)
    return out


def test_click_ingest_stream_restart(spark, sf001, tmp_path):
    source = _files(spark, sf001, "click_log", str(tmp_path / "src"))
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    first = jobs.run_click_ingest(spark, source, table, ckpt, CONTINUOUS, 1)
    jobs.await_batches(first, 1)
    first.stop()
    jobs.run_click_ingest(spark, source, table, ckpt, None, 1).awaitTermination()
    got = Counter(tuple(r) for r in click_log.read_table(spark, table).collect())
    want = Counter(tuple(r) for r in spark.read.schema(click_log.CLICK_SCHEMA_WITH_DAY)
                   .parquet(f"{sf001}/click_log.parquet").collect())
    assert got == want


def test_streaming_click_counts_equal_batch(spark, sf001, tmp_path):
    source = _files(spark, sf001, "click_log", str(tmp_path / "src"))
    work = str(tmp_path / "work")
    first = jobs.run_click_counts(spark, source, work, CONTINUOUS, 1)
    jobs.await_batches(first, 1)
    first.stop()
    jobs.run_click_counts(spark, source, work, None, 1).awaitTermination()
    got = {(r["day"], r["c2"]): (r["impressions"], r["clicks"]) for r in jobs.final_click_counts(spark, work).collect()}
    batch = spark.read.parquet(f"{sf001}/click_log.parquet").groupBy("day", "c2").agg(
        {"*": "count", "label": "sum"}).collect()
    assert got == {(r["day"], r["c2"]): (r["count(1)"], r["sum(label)"]) for r in batch}


def test_streaming_tag_counts_equal_batch(spark, sf001, tmp_path):
    source = _files(spark, sf001, "questions", str(tmp_path / "src"))
    work = str(tmp_path / "work")
    jobs.run_tag_counts(spark, source, work, None, 1).awaitTermination()
    got = {r["tag"]: r["occurrences"] for r in jobs.final_tag_counts(spark, work).collect()}
    want = {r["tag"]: r["n_uses"] for r in questions.tag_counts(spark, sf001).collect()}
    assert got == want


def test_compacted_counts_equal_full_read(spark, sf001, tmp_path):
    source = str(tmp_path / "src")
    spark.read.parquet(f"{sf001}/click_log.parquet").repartition(4).write.parquet(source)
    work = str(tmp_path / "work")
    first = jobs.run_click_counts(spark, source, work, CONTINUOUS, 1)
    jobs.await_batches(first, 2)
    first.stop()
    before = sorted(jobs.final_click_counts(spark, work).collect())
    upto = jobs.compact_counts(spark, work, jobs.CLICK_KEYS, jobs.CLICK_VALUES)
    assert upto >= 0 and sorted(jobs.final_click_counts(spark, work).collect()) == before
    jobs.run_click_counts(spark, source, work, None, 1).awaitTermination()
    got = {(r["day"], r["c2"]): (r["impressions"], r["clicks"]) for r in jobs.final_click_counts(spark, work).collect()}
    batch = spark.read.parquet(f"{sf001}/click_log.parquet").groupBy("day", "c2").agg(
        {"*": "count", "label": "sum"}).collect()
    assert got == {(r["day"], r["c2"]): (r["count(1)"], r["sum(label)"]) for r in batch}


def test_waits_for_a_batch_longer_than_the_time_out(spark, tmp_path):
    source = str(tmp_path / "src")
    spark.range(10).write.parquet(source)
    stream = jobs.read_stream(spark, source, spark.range(1).schema)

    def slow(batch, batch_id):
        batch.collect()
        time.sleep(10)

    query = stream.writeStream.foreachBatch(slow).option("checkpointLocation", str(tmp_path / "ckpt")).start()
    try:
        jobs.await_batches(query, 1, timeout_s=8)
        assert query.recentProgress[0]["numInputRows"] == 10
        with pytest.raises(TimeoutError):  # no second batch comes
            jobs.await_batches(query, 2, timeout_s=1)
    finally:
        query.stop()
