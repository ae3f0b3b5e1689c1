"""Records of quoted text files, cut by many tasks at once.

A record ends at a newline outside quotes, which a task that starts in the
middle of a file cannot tell from one inside. So the quotes of every file
split are counted first; their running parity says for each split whether it
begins inside quotes. A second pass puts the lines together. Texts stay in the
task that reads them; only the pieces of records that cross a border between
splits are sent to meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.session import cut_lineage

#: Splits whose parity may be sent to every task, some 100 bytes each. More
#: splits than that are joined by shuffling the lines.
SENT_SPLITS = 200_000

PIECES = "file_name string, block long, record string, begins boolean, ends boolean"


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of whole splits, in order, to records and the pieces at borders."""
    split, inside, begins, pending = None, False, True, []

    def piece(records, ends: bool) -> pa.RecordBatch:
        n = len(records)
        starts = [begins] + [True] * (n - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array(records, pa.string()),
             pa.array(starts), pa.array([ends] * n)], names=["file_name", "block", "record", "begins", "ends"])

    for batch in batches:
        names, blocks, odd = (batch[c].to_pylist() for c in ("file_name", "block", "odd"))
        borders = [i for i in range(1, len(names)) if blocks[i] != blocks[i - 1] or names[i] != names[i - 1]]
        for start, end in zip([0, *borders], [*borders, len(names)]):
            if start == end:
                continue
            if split != (names[start], blocks[start]):
                if pending:
                    yield piece(["\n".join(pending)], False)
                split, inside, begins, pending = (names[start], blocks[start]), odd[start], not odd[start], []
            lines = batch["value"].slice(start, end - start)
            quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside
            last = np.flatnonzero(quotes % 2 == 0) + 1
            inside = bool(quotes[-1] % 2)
            lines = lines.to_pylist()
            if len(last):
                cuts = [0, *last.tolist()]
                records = ["\n".join(lines[a:b]) for a, b in zip(cuts, cuts[1:])]
                records[0] = "\n".join([*pending, records[0]])
                yield piece(records, True)
                begins, pending, lines = True, [], lines[cuts[-1]:]
            pending += lines
    if pending:
        yield piece(["\n".join(pending)], False)


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file_name, record``: text files cut at newlines outside double quotes.

    However the files are split for reading, the records are the same. A
    carriage return at the end of a record and empty lines between records are
    dropped. A file whose last quote is never closed ends in one record that
    holds the rest.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parity = lines.groupBy("file_name", "block").agg(F.sum(quotes).alias("_n"))
    parity = parity.select("file_name", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) % 2 == 1).alias("odd"))
    parity = cut_lineage(spark, parity)
    if parity.count() <= SENT_SPLITS:
        placed = lines.join(F.broadcast(parity), ["file_name", "block"])  # keeps the order of the lines
    else:
        placed = lines.withColumn("_at", F.monotonically_increasing_id()).join(parity, ["file_name", "block"])
        placed = placed.repartition("file_name", "block").sortWithinPartitions("file_name", "block", "_at")
    pieces = placed.select("value", "file_name", "block", "odd").mapInArrow(_put_together, PIECES)

    whole = pieces.where("begins and ends").select("file_name", "record")
    # At most two pieces a split remain. Counting beginnings numbers their records.
    order = Window.partitionBy("file_name").orderBy("block", "begins")
    crossing = pieces.where("not (begins and ends)").withColumn("_number", F.sum(F.col("begins").cast("int")).over(order))
    met = crossing.groupBy("file_name", "_number").agg(F.array_sort(F.collect_list(F.struct("block", "begins", "record"))).alias("p"))
    met = met.select("file_name", F.array_join(F.col("p.record"), "\n").alias("record"))
    record = F.regexp_replace("record", r"\r\z", "")
    return whole.unionByName(met).select("file_name", record.alias("record")).where("record != ''")
