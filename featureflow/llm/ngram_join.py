"""Jaccard join of documents on their word n-grams.

Documents times n-grams is a sparse 0/1 matrix, and its product with its own
transpose holds the overlap of every two documents. The product is taken in
blocks of columns, over as few columns as the sizes allow:

* Every document orders its n-grams in one common order, those of many
  documents last. Two documents that link share one of their first few columns:
  as many as the smaller overlap allows to miss.
* Blocks of columns emit partial overlaps per pair, and these add up over all
  blocks. What lies behind the first columns bounds the rest of the overlap,
  so pairs whose sum stays below what their sizes ask for are discarded.
* Columns of many documents never form all their pairs. Each document that
  depends on them meets one central document of its columns; after that, only
  documents that are not yet in one group and have enough columns left meet.

The pairs that are left have their overlaps counted over all columns: first
one pair per document, then those that would join different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.common import documents, free_name, make_room
from featureflow.llm.components import components
from featureflow.session import cut_lineage, run_dir, small_batches

WORDS = 5
#: N-grams of many documents are looked for in one of this many texts, chosen by
#: hash, and are those that occur this often there.
SHARE, FREQUENT = 8, 3
#: The most n-grams that are treated as frequent, 8 bytes each in every task;
#: beyond it those of the most documents are.
LISTED = 2_000_000
#: Column entries in one block; blocks are as many as the corpus needs.
BLOCK_ENTRIES = 500_000
#: Texts whose n-grams can be asked for by sending their list to every task.
SENT_TEXTS = 1_000_000
#: Bits of a hash that follow the leading ones by which frequent n-grams are looked up first.
LEADING = 42
#: Documents read at a time; their place in the list fits two bytes.
STEP = 2_000


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base % (1 << 64), np.uint64)))


#: A word's hash is the sum of its bytes' codes times rising powers of an odd number, modulo 2**64.
CODES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes that the tables of powers cover; longer texts go on from there.
PART = 1 << 14
POWERS, INVERSES = _powers(BASE, PART), _powers(INVERSE, PART)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in turn.

    Running sums over the text give that of any word as a difference, and an
    inverse power makes it the same wherever the word stands."""
    text = np.frombuffer(data, np.uint8)
    parts = len(text) // PART + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    for k, power in enumerate(_powers(pow(BASE, PART, 1 << 64), parts)):
        part = CODES[text[k * PART:(k + 1) * PART]]
        sums[k * PART + 1:(k + 1) * PART + 1] = part * POWERS[:len(part)] * power
    np.cumsum(sums, out=sums)
    edges = np.flatnonzero(np.diff(~SPACE[text], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    back = INVERSES[starts % PART] * _powers(pow(INVERSE, PART, 1 << 64), parts)[starts // PART]
    return (sums[ends] - sums[starts]) * back


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word n-grams of a text,
    letters A-Z in lower case; of all its words if there are fewer."""
    w = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    n = len(w)
    if not n:
        return np.zeros(0, np.int64)
    w ^= w >> np.uint64(32)
    length = min(n, size)
    found = np.full(n - length + 1, length, np.uint64)
    for k in range(length):
        found = (found ^ w[k:k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    found = np.sort((found * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64))
    return found[np.append(True, found[1:] != found[:-1])]


def needed_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of sets of sizes n and m with that Jaccard index."""
    return -(-percent * (n + m) // (100 + percent))


def _frequent(texts: DataFrame) -> np.ndarray:
    """Sorted n-grams of many different texts. Any list gives right results; a
    good one keeps common passages from bringing unrelated documents together."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text.as_py()))], names=["gram"])

    chosen = texts.where(F.pmod(F.xxhash64("t"), F.lit(SHARE)) == 0).select("t", "text").dropDuplicates(["t"])
    counted = chosen.mapInArrow(grams, "gram bigint").groupBy("gram").agg(F.least(F.count(F.lit(1)), F.lit(10_000)).alias("n"))
    counted = cut_lineage(texts.sparkSession, counted.where(F.col("n") >= FREQUENT))
    least, total = FREQUENT, 0
    for n, grams_of_n in counted.groupBy("n").count().orderBy(F.desc("n")).collect():  # 10,000 rows at most
        total += grams_of_n
        if total > LISTED:
            least = n + 1
            break
    return np.sort(counted.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy())


def _columns(frequent: np.ndarray, blocks: int, percent: int):
    """Per step of documents: a row with their ids, texts and sizes (block -1),
    one with their first columns that are frequent (block -2), and one per
    block of the other first columns. ``who`` holds hash, size and number of
    first columns that are not frequent per text; copies of a text share one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        leading = np.zeros(1 << 64 - LEADING, bool)  # most n-grams share their leading bits with no frequent one
        leading[(frequent >> LEADING) + len(leading) // 2] = True
        for whole in batches:
            for at in range(0, whole.num_rows, STEP):
                batch = whole.slice(at, STEP)
                texts, where, copy_of = np.unique(batch["t"].to_numpy(), return_index=True, return_inverse=True)
                who = np.column_stack([texts, np.zeros((len(texts), 2), np.int64)])
                rare, common, left = [], [], []
                for k, row in enumerate(where.tolist()):
                    grams = shingles(batch["text"][row].as_py())
                    n = len(grams)
                    first = n - -(-percent * n // 100) + 1 if n else 0
                    known = np.zeros(n, bool)
                    if len(frequent):
                        maybe = np.flatnonzero(leading[(grams >> LEADING) + len(leading) // 2])
                        near = frequent[np.minimum(np.searchsorted(frequent, grams[maybe]), len(frequent) - 1)]
                        known[maybe] = near == grams[maybe]
                    rare.append(grams[~known][:first])
                    own = len(rare[-1])
                    common.append(grams[known][:first - own])
                    left.append(n - own - np.arange(len(common[-1])))
                    who[k, 1:] = n, own
                rows = [(-1, who[copy_of].tobytes(), None, None, None)]

                def add(block: int, keys: np.ndarray, owners: np.ndarray, rest: bytes | None) -> None:
                    mine, place = np.unique(owners, return_inverse=True)
                    rows.append((block, who[mine].tobytes(), keys.tobytes(), place.astype(np.uint16).tobytes(), rest))

                owners = np.repeat(np.arange(len(texts)), [len(c) for c in common])
                if len(owners):
                    add(-2, np.concatenate(common), owners, np.concatenate(left).astype(np.int32).tobytes())
                keys, owners = np.concatenate(rare), np.repeat(np.arange(len(texts)), who[:, 2])
                block = (keys.view(np.uint64) >> np.uint64(20)) % np.uint64(blocks)
                order = np.argsort(block, kind="stable")
                ends = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
                for b in np.flatnonzero(np.diff(ends)).tolist():
                    mine = order[ends[b]:ends[b + 1]]
                    add(b, keys[mine], owners[mine], None)
                ids = [batch["doc_id"].to_pylist()] + [None] * (len(rows) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array(ids, pa.list_(batch["doc_id"].type)),
                     *[pa.array([r[k] for r in rows], pa.binary()) for k in range(1, 5)]],
                    names=["block", "ids", "who", "keys", "place", "remaining"])

    return read


def _multiply(percent: int):
    """One block of the product: per pair of texts the columns they share in it
    (``shared``), and how many they must share over all blocks (``least``)."""

    def multiply(table: pa.Table) -> pa.Table:
        make_room()
        keys, texts = [], []
        for who, key, place in zip(*[table[c].to_pylist() for c in ("who", "keys", "place")], strict=True):
            keys.append(np.frombuffer(key, np.int64))
            texts.append(np.frombuffer(who, np.int64).reshape(-1, 3)[np.frombuffer(place, np.uint16)])
        keys, texts = np.concatenate(keys), np.concatenate(texts)
        names, place, text = np.unique(texts[:, 0], return_index=True, return_inverse=True)
        sizes, behind = texts[place, 1], texts[place, 1] - texts[place, 2]
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))  # copies of a text count once
        keys, text = keys[new], text[new]
        pairs, step = [np.zeros(0, np.int64)], 1
        i = np.flatnonzero(keys[1:] == keys[:-1])
        while len(i):
            x, y = text[i], text[i + step]
            possible = np.minimum(sizes[x], sizes[y]) >= needed_overlap(sizes[x], sizes[y], percent)
            pairs.append(x[possible] * len(names) + y[possible])
            step += 1
            i = i[i + step < len(keys)]
            i = i[keys[i] == keys[i + step]]
        pairs, shared = np.unique(np.concatenate(pairs), return_counts=True)
        x, y = np.divmod(pairs, len(names))
        least = needed_overlap(sizes[x], sizes[y], percent) - np.maximum(behind[x], behind[y])
        return pa.table({"a": names[x], "b": names[y], "shared": shared.astype(np.int64), "least": least})

    return multiply


def _common_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram, t, size, remaining`` per entry of a frequent column."""
    make_room()
    for batch in batches:
        for who, keys, place, left in zip(*[batch[c] for c in ("who", "keys", "place", "remaining")], strict=True):
            who = np.frombuffer(who.as_buffer(), np.int64).reshape(-1, 3)[np.frombuffer(place.as_buffer(), np.uint16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(keys.as_buffer(), np.int64)), pa.array(who[:, 0].copy()), pa.array(who[:, 1].copy()),
                 pa.array(np.frombuffer(left.as_buffer(), np.int32).astype(np.int64))], names=["gram", "t", "size", "remaining"])


def _overlaps(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that link, by overlap counts over all columns."""
    spark = texts.sparkSession
    pairs = cut_lineage(spark, pairs.distinct())
    asked = pairs.select(F.explode(F.array("a", "b")).alias("_t")).distinct()
    few = asked.count() <= SENT_TEXTS
    rows = texts.join(F.broadcast(asked) if few else asked, F.col("t") == F.col("_t"), "left_semi").select("t", "text")
    rows = rows.dropDuplicates(["t"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        last = y = None
        for batch in batches:
            linked = []
            for row, text in enumerate(batch["b"].to_pylist()):
                if text != last:  # rows of one text mostly follow each other
                    last, y = text, shingles(batch["y"][row].as_py())
                x = shingles(batch["x"][row].as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # Texts travel, not their n-grams: hashes take twice the room and don't compress.
    both = pairs.join(rows.select(F.col("t").alias("a"), F.col("text").alias("x")), "a").join(
        rows.select(F.col("t").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y")
    return cut_lineage(spark, both.mapInArrow(count, "a bigint, b bigint"))


def _with_group(rows: DataFrame, groups: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the component of a text; texts without links are their own."""
    found = groups.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    return rows.join(found, F.col(text) == F.col("_node"), "left").withColumn(
        name, F.coalesce("_component", text)).drop("_node", "_component")


def _linked_texts(texts: DataFrame, columns: DataFrame, percent: int) -> DataFrame:
    """Components of the texts that link."""
    spark = texts.sparkSession

    def need(n: str, m: str) -> Column:
        return F.ceil(F.lit(percent) * (F.col(n) + F.col(m)) / F.lit(100 + percent))

    partial = columns.where("block >= 0").select("block", "who", "keys", "place").groupBy("block").applyInArrow(
        _multiply(percent), "a bigint, b bigint, shared bigint, least bigint")
    near = cut_lineage(spark, partial.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("least").alias("least"))
                       .where("shared >= least").select("a", "b"))

    entries = columns.where("block = -2").select("who", "keys", "place", "remaining").mapInArrow(
        _common_columns, "gram bigint, t bigint, size bigint, remaining bigint")
    # The central text of a column has the least of its own before it, such as the original of altered copies.
    central = entries.groupBy("gram").agg(F.min(F.struct(
        (-F.col("remaining") / F.col("size")).alias("own"), F.col("t").alias("c"), F.col("size").alias("m"),
        F.col("remaining").alias("r"))).alias("_c")).select("gram", "_c.*")
    met = entries.join(central, "gram").where(
        (F.col("t") != F.col("c")) & (F.least("remaining", "r") >= need("size", "m"))).groupBy("t").agg(
        F.min(F.struct("own", "c")).alias("_c")).select(F.least("t", "_c.c").alias("a"), F.greatest("t", "_c.c").alias("b"))
    one_each = near.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = _overlaps(texts, one_each.unionByName(met), percent)

    # What is left: pairs between texts that are in different groups so far.
    groups = components(links)
    apart = _with_group(_with_group(near, groups, "a", "_g"), groups, "b", "_h").where("_g != _h").select("a", "b")
    entries = _with_group(entries, groups, "t", "component")
    open_ = entries.groupBy("gram").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    entries = cut_lineage(spark, entries.join(open_.select("gram"), "gram", "left_semi"))
    other = entries.select("gram", *[F.col(c).alias(f"_{c}") for c in ("t", "size", "remaining", "component")])
    rest = entries.join(other, "gram").where(
        (F.col("component") < F.col("_component")) & (F.least("remaining", "_remaining") >= need("size", "_size"))).select(
        F.least("t", "_t").alias("a"), F.greatest("t", "_t").alias("b"))
    return components(links.unionByName(_overlaps(texts, apart.unionByName(rest), percent)))


def group_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, component_text`` per row
    of ``docs`` (``doc_id, text``): documents whose sets of five-word n-grams have a Jaccard index of
    at least ``percent`` are linked, and a component is the smallest id
    reachable by links. ``component_text`` is the hash of that document's text.

    Texts without words have no n-grams and link with nothing. Repeated rows
    are documents of their own with the same id. A null id never names a
    component that has another; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("t"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(max(16, size // 30 // BLOCK_ENTRIES))  # about one entry per 30 bytes of text
    folder = run_dir(spark, "ngram-columns")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block int, ids array<{kind}>, who binary, keys binary, place binary, remaining binary"
    with small_batches(spark, STEP):
        texts.mapInArrow(_columns(_frequent(texts), blocks, percent), schema).write.parquet(folder)
        columns = spark.read.schema(schema).parquet(folder)
        groups = _linked_texts(texts, columns, percent)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, who in zip(batch["ids"], batch["who"], strict=True):
                who = np.frombuffer(who.as_buffer(), np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(who[:, 0].copy()), pa.array(who[:, 1].copy())],
                                                 names=["doc_id", "t", "n_shingles"])

    rows = columns.where("block = -1").select("ids", "who").mapInArrow(unpack, f"doc_id {kind}, t bigint, n_shingles bigint")
    rows = rows.join(groups, F.col("t") == F.col("node"), "left").select(
        "doc_id", "t", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "t")).alias("_group"))
    names = rows.where("_group is not null").groupBy("_group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "t")).alias("_first"))
    return rows.join(names, "_group", "left").select(
        "doc_id", F.col("t").alias("text_hash"), "n_shingles", F.coalesce("_first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("_first.t", "t").alias("component_text"))


def keep_one(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document
    with the smallest id stays, once. Texts without words stay, but rows that
    repeat both id and text are one document. An empty table gives an empty
    result."""
    groups = group_documents(docs.select("doc_id", "text"), percent)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")) | (F.col("text_hash") != F.col("component_text")))
    row = free_name(docs, "row")
    gone = gone.select(F.xxhash64("doc_id", "text_hash").alias(row)).distinct()
    rows = docs.withColumn(row, F.xxhash64("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))))
    return rows.join(gone, row, "left_anti").dropDuplicates([row]).select(docs.columns)


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``documents``."""
    return group_documents(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
