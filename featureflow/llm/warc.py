"""Web archives with an index: write WARC files, read chosen records back.

Writing produces gzip members, one per record, and an index row per record
with its file, offset, length, URL and payload digest. Reading starts from the
index alone: the chosen rows are sorted by file and offset, neighbouring byte
ranges are merged into one read, and only those bytes are fetched.

Pages with equal payloads are stored once. The page with the largest id keeps
the payload as a ``response`` record; the others become ``revisit`` records
that refer to it.

Archive files go through the file system of the target path (a shared local
folder, HDFS or an object store). A task that is run again writes a new file
under a new name and returns the index rows of that file, so the index only
ever names complete files; files of lost attempts are left unreferenced.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.session import load_table, run_dir

#: Payloads below this size are never replaced by a revisit record.
MIN_REVISIT_BYTES = 1000
#: Reads closer together than GAP bytes become one, up to SPAN bytes.
GAP, SPAN = 64 << 10, 8 << 20

INDEX_SCHEMA = "file string, offset bigint, length bigint, url string, digest string, page_id bigint, record_type string"
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
                 "refers_to bigint, payload string")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, digest, keeper``: the page that keeps each
    payload, null where a page keeps its own.

    Only payloads found on several pages are joined back, so the join is by a
    short table; a payload on very many pages is counted before the shuffle.
    Null html is an empty payload. Rows that repeat the largest page id all
    keep their payload; pages without an id never become the keeper of others.
    """
    base = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    base = base.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = (
        base.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    keeper = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return base.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", keeper.alias("keeper"))


def _storage(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder; Spark writes S3 addresses as s3a://."""
    return pafs.FileSystem.from_uri("s3://" + folder[6:] if folder.startswith("s3a://") else folder)


def _record(page_id, url: str | None, payload: bytes, digest: str, keeper) -> tuple[str, bytes]:
    kind = "response" if keeper is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if keeper is None else http
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if keeper is not None:
        head += [f"WARC-Refers-To: <urn:page:{keeper}>", f"WARC-Profile: {PROFILE}"]
    return kind, "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``plan_records`` as archives in ``folder``, one file
    per task, and return their index (as written to ``folder``/index)."""
    spark = records.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _storage(folder)
        store.create_dir(f"{base}/archive")
        name, offset, out = f"archive/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for page_id, url, html, digest, keeper in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                kind, record = _record(page_id, url, html.encode(), digest, keeper)
                member = gzip.compress(record, 1, mtime=0)
                out.write(member)
                index.append((name, offset, len(member), url, digest, page_id, kind))
                offset += len(member)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index, strict=True), (
                        pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()),
                        strict=True)], names=["file", "offset", "length", "url", "digest", "page_id", "record_type"])
        if out:
            out.close()

    ordered = records.select("page_id", "url", "html", "digest", "keeper")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _parse(member: bytes) -> tuple:
    record = gzip.decompress(member)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda value: None if value is None or value == "<urn:page:None>" else int(value[10:-1])
    block = rest[: int(fields["Content-Length"])]
    size, digest, payload = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its header")
        payload = payload.decode()
    return page(fields["WARC-Record-ID"]), fields["WARC-Type"], size, digest, page(fields.get("WARC-Refers-To")), payload


def coalesce_ranges(ranges: Iterator[tuple[str, int, int]], gap: int = GAP, span: int = SPAN):
    """Merge sorted ``(file, offset, length)`` into reads: yields the file,
    the start and end of one read, and the ranges inside it."""
    group: list[tuple[int, int]] = []
    file, start, end = "", 0, 0
    for name, offset, length in ranges:
        if group and (name != file or offset > end + gap or offset + length > start + span):
            yield file, start, end, group
            group = []
        if not group:
            file, start, end = name, offset, offset
        group.append((offset, length))
        end = max(end, offset + length)
    if group:
        yield file, start, end, group


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to, as ``RECORD_SCHEMA``;
    ``payload`` is null for revisits and when ``with_payload`` is false."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _storage(folder)
        rows = ((f, o, n, u) for b in batches for f, o, n, u in zip(*[c.to_pylist() for c in b.columns], strict=True))
        urls: dict[tuple[str, int], str | None] = {}

        def ranges():
            for f, o, n, u in rows:
                urls[f, o] = u
                yield f, o, n

        for file, start, end, group in coalesce_ranges(ranges()):
            with store.open_input_file(f"{base}/{file}") as source:
                data = memoryview(source.read_at(end - start, start))
            out = []
            for offset, length in group:
                page_id, kind, size, digest, refers_to, payload = _parse(data[offset - start: offset - start + length])
                out.append((page_id, urls.pop((file, offset)), kind, size, digest, refers_to,
                            payload if with_payload else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()),
                    strict=True)],
                names=["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"])

    chosen = index.select("file", "offset", "length", "url")
    chosen = chosen.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return chosen.mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as archives and read every record back."""
    folder = run_dir(spark, "warc")
    index = write_archives(plan_records(load_table(spark, data_dir, "pages")), folder)
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
