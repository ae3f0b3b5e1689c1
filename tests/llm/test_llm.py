"""Each operator against a brute-force version, a round trip or held-out rows."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featureflow.llm import (embedding_dedup, line_rules, lm_scoring, mixing, ngram_join, packing, ppm, quality,
                             suffix_dedup, token_counts, warc)
from featureflow.llm.common import remembered, tokenizer_path, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def key(value):
    return (value is None, value if value is not None else 0)


def roots(ids, links):
    """Smallest id reachable over links between positions; equal ids are one."""
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    links = [*links, *((k, first.setdefault(i, k)) for k, i in enumerate(ids))]
    for a, b in links:
        a, b = sorted((find(a), find(b)), key=lambda x: key(ids[x]))
        parent[b] = a
    return [ids[find(k)] for k in range(len(ids))]


def test_scores_equal_a_model_held_in_one_place(odd_docs, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", 20_000)
    got = sorted((key(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6))
                 for r in lm_scoring.score_documents(odd_docs).collect())
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in odd_docs.collect()]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    learnt = [t for (_, t), out in zip(rows, held) if not out]
    words = collections.Counter(w for t in learnt for w in t.lower().split())
    total, distinct = sum(words.values()) + len(learnt), len(words) + 1
    follows = [collections.defaultdict(collections.Counter) for _ in range(ppm.ORDER + 1)]
    for t in learnt:
        data = bytes([ppm.START]) * ppm.ORDER + t + bytes([ppm.END])
        for at in range(ppm.ORDER, len(data)):
            for k in range(ppm.ORDER + 1):
                follows[k][data[at - k:at]][data[at]] += 1

    def chance(context, symbol):
        result, out = 0.0, set()
        for k in range(ppm.ORDER, -1, -1):
            seen = {s: n for s, n in follows[k][context[len(context) - k:]].items() if s not in out}
            if not seen:
                continue
            n = sum(seen.values()) + len(seen)
            if symbol in seen:
                return result + math.log10(seen[symbol] / n)
            result += math.log10(len(seen) / n)
            out |= set(seen)
        return result - math.log10(256 - len(out))

    want = []
    for (i, t), out in zip(rows, held):
        found = [words[w] for w in t.lower().split()] + [len(learnt)]
        data = bytes([ppm.START]) * ppm.ORDER + t + bytes([ppm.END])
        score = sum(chance(data[at - ppm.ORDER:at], data[at]) for at in range(ppm.ORDER, len(data)))
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in found)
        want.append((key(i), out, len(found), sum(c > 0 for c in found), round(base, 6), round(score, 6)))
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], abs=1e-4)


def test_archives_round_trip_and_revisits(spark, tmp_path):
    big = "é<p>" * 400
    pages = [(1, "http://a/x y\r\n", big), (2, None, big), (3, "http://b", "small"), (4, "http://c", "small"), (5, "d", None),
             (None, "e", big), (6, "f", "other\r\n\r\n" * 300)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(warc.plan_records(df), f"file://{tmp_path}/w")
    got = {r["page_id"]: r for r in warc.read_records(index, f"file://{tmp_path}/w").collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i]["payload"] == (None if got[i]["record_type"] == "revisit" else html or "")
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, None: 2, 6: None}
    some = warc.read_records(index.where("page_id in (3, 6)"), f"file://{tmp_path}/w").collect()
    assert {r["page_id"] for r in some} == {3, 6}


def test_damaged_payloads_are_noticed():
    import gzip

    _, record = warc._record(7, None, b"<p>one</p>", hashlib.sha1(b"<p>one</p>").hexdigest(), None)
    assert warc._parse(gzip.compress(record))[:2] == (7, "response")
    with pytest.raises(ValueError, match="page:7"):  # damage made up for this test
        warc._parse(gzip.compress(record.replace(b"one", b"two")))


def test_ranges_are_merged_in_order():
    reads = list(warc.coalesce_ranges(iter([("a", 0, 10), ("a", 15, 5), ("a", 100, 5), ("b", 100, 5)]), gap=10, span=50))
    assert reads == [("a", 0, 20, [(0, 10), (15, 5)]), ("a", 100, 105, [(100, 5)]), ("b", 100, 105, [(100, 5)])]


def test_text_statistics_equal_plain_python(odd_docs):
    def plain(text):
        text = text or ""
        w = WORD.findall(text)
        windows = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    extra = odd_docs.sparkSession.createDataFrame(
        [(90, "a b c a b c a b\na b c\na b c\n#x <y>", "a", 1), (91, "x x x x x", "a", 1)], odd_docs.schema)
    docs = odd_docs.unionByName(extra)
    got = sorted((key(r["doc_id"]), *r[3:8]) for r in line_rules.judge(docs).collect())
    assert got == sorted((key(r["doc_id"]), *plain(r["text"])) for r in docs.collect())


def test_boilerplate_goes_and_copies_stay(spark, text):
    line = text(50, 60)
    rows = [(k, text(k, 80) + "\n" + line, "h") for k in range(30)]  # a line that 30 documents share
    rows += [(100 + k, line + "\n" + text(200 + k, 10), "h") for k in range(3)]  # little else
    rows += [(200 + k, text(999, 70) + "\n" + text(998, 70), "h") for k in range(40)]  # copies of one document
    got = {r["doc_id"]: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k]["removed_words"] == 60 and got[k]["kept"] for k in range(30))
    assert not any(got[100 + k]["kept"] for k in range(3))
    assert all(got[200 + k]["removed_words"] == 0 and got[200 + k]["kept"] for k in range(40))


def test_pages_that_share_several_lines_are_counted_each(spark, text):
    template = "\n".join(text(500 + k, 8) for k in range(10))
    rows = [(k, template + "\n" + text(600 + k, 20), "h") for k in range(60)]
    rows += [(100 + k, text(700, 40) + "\n" + text(701, 40), "h") for k in range(30)]  # copies of one document
    rows += [(200 + k, text(800, 60), "few") for k in range(20)]
    got = {r["doc_id"]: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k]["removed_words"] == 80 and not got[k]["kept"] for k in range(60))
    assert all(r["removed_words"] == 0 for k, r in got.items() if k >= 100)


def test_boilerplate_lines_are_cut_from_texts(spark, text):
    shared = "Page 7 of  the  archive"
    rows = [(k, f"{text(k, 60)}\n\n{shared.replace('7', str(k))}\n{text(100 + k, 9)}", "h") for k in range(25)]
    rows += [(50, f"{text(50, 60)}\n{shared}", "other"), (51, None, "h")]
    got = {r["doc_id"]: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[k]["text"] == f"{text(k, 60)}\n\n{text(100 + k, 9)}" and got[k]["removed_words"] == 5 for k in range(25))
    assert got[50]["text"] == rows[25][1] and got[51]["text"] is None


def test_only_used_texts_meet_their_boilerplate_lines(spark, text, capsys):
    rows = [(k, f"{text(k, 60)}\nthe same line\nthe same  line", "h") for k in range(30)]
    rows += [(30 + k, *rows[0][1:]) for k in range(3)]  # copies of one document
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        judged.drop("text").explain("formatted")
        moved = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]
        assert moved and not any("whole" in part for part in moved)
        assert all(r["removed_words"] == 6 and r["text"] == text(r["doc_id"] if r["doc_id"] < 30 else 0, 60) for r in judged.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_embedding_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    rows = [(k, [float(x) for x in centres[k % 30] + rng.standard_normal(16) * 0.1], k % 2) for k in range(400)]
    rows += [(400, rows[0][1], 0), (401, [2 * x for x in rows[0][1]], 0), (402, None, 0), (403, [], 0), (404, [0.0] * 16, 0),
             (405, [float("nan")] * 16, 0), (406, [None] * 16, 0), (407, rows[0][1], None), (None, rows[2][1], 0), (5, rows[5][1], 1)]
    got = sorted((key(r["vec_id"]), r["n_links"], key(r["component_id"]))
                 for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect())
    usable = [k for k, (_, v, l) in enumerate(rows) if l is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {k: np.array(rows[k][1]) / np.linalg.norm(rows[k][1]) for k in usable}
    links = [(a, b) for a in usable for b in usable if a != b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    n = collections.Counter(a for a, _ in links)
    want = sorted((key(r[0]), n[k], key(c)) for k, (r, c) in enumerate(zip(rows, roots([r[0] for r in rows], links))))
    assert sum(a == b for a, b in zip(got, want)) >= 0.98 * len(want)  # recall is calibrated, not complete
    assert all(a[1] <= b[1] for a, b in zip(got, want))


def test_mix_meets_targets(spark, odd_docs):
    rows = [(k, "w " * (k % 40), None if k % 5 == 4 else "abcd"[k % 5 and 1 + k % 3]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.asDict() for r in mixing.mix(docs, word_count(F.col("text"))).collect()]
    assert sorted(r["doc_id"] for r in mixed) == list(range(3000))
    total = sum(r["size"] for r in mixed)
    by = collections.defaultdict(list)
    for r in mixed:
        by[r["source"]].append(r)
    targets = {s: x[0]["target"] for s, x in by.items()}
    assert math.isclose(sum(targets.values()), 1.5 * total)
    weights = dict(zip(sorted(by, key=key), (3, 1, 2, 3, 1)))
    free = {s for s, x in by.items() if targets[s] < 2 * x[0]["source_size"] - 1e-6}
    assert len({round(targets[s] / weights[s], 6) for s in free}) <= 1
    for s, x in by.items():
        assert abs(sum(r["copies"] * r["size"] for r in x) - targets[s]) <= 80
        assert max(r["copies"] for r in x) <= 2
    odd = mixing.mix(odd_docs, word_count(F.col("text")), least_repeat=1.0)
    assert min(r["copies"] for r in odd.collect()) >= 1
    assert mixing.mix(odd_docs.limit(0), word_count(F.col("text"))).count() == 0


def test_corpus_has_the_target_share_of_a_large_source(spark):
    rows = [(k, "w " * 20, "large" if k % 3 == 0 else f"s{k % 19:02}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = mixing.mix(docs, word_count(F.col("text"))).where("source = 'large'").first()["target"]
    assert target < 0.7 * 1000 * 20
    taken = corpus_pipeline.mixed_sources(spark, docs, "").where("source = 'large'").count() * 20
    assert abs(taken - target) <= 20


@pytest.mark.parametrize("frequent,listed", [(3, 2_000_000), (3, 60), (1_000, 2_000_000)])
def test_ngram_groups_equal_all_pairs(spark, odd_docs, text, monkeypatch, frequent, listed):
    monkeypatch.setattr(ngram_join, "SHARE", 1)
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "LISTED", listed)
    copies = []
    for k in range(40):  # near copies that form one group, and texts that share a passage
        words = text(7, 100).split()
        words[2 * k] = f"new{k}"
        copies += [(100 + k, " ".join(words), "a", 1), (200 + k, text(8, 60) + " " + text(300 + k, 40), "a", 1)]
    docs = odd_docs.unionByName(spark.createDataFrame(copies, odd_docs.schema))
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, t in rows:
        w = WORD.findall(t.translate(lower))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    want = sorted((key(i), len(s), key(c)) for (i, _), s, c in zip(rows, sets, roots([i for i, _ in rows], links)))
    assert sorted((key(r["doc_id"]), r["n_shingles"], key(r["component_id"])) for r in ngram_join.group_documents(docs).collect()) == want
    kept = ngram_join.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(key(r["doc_id"]) for r in kept.collect()) == sorted(map(key, [0, 3, 4, 5, 6, 8, None, 10, 11, 12, 13]))


def test_ngram_join_reads_few_texts_at_a_time(spark, text, tmp_path, monkeypatch):
    columns = ngram_join._columns

    def noted(*args):
        read = columns(*args)

        def note(batches):
            def each():
                for batch in batches:
                    with open(f"{tmp_path}/rows", "a") as file:
                        file.write(f"{batch.num_rows}\n")
                    yield batch

            return read(each())

        return note

    monkeypatch.setattr(ngram_join, "_columns", noted)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.createDataFrame([(k, text(k, 9)) for k in range(5000)], "doc_id long, text string").coalesce(1)
    assert ngram_join.group_documents(docs).count() == 5000
    rows = [int(line) for line in (tmp_path / "rows").read_text().split()]
    assert sum(rows) == 5000 and max(rows) <= ngram_join.STEP
    assert spark.conf.get(setting) == before


def test_word_hashes_tell_words_apart_wherever_they_stand():
    part, rng = ngram_join.PART, np.random.default_rng(5)
    texts = [b"", b" \n", b"a", b"x" * (2 * part + 3), b" " * part + b"a"]
    texts += [bytes(rng.choice(list(b"abc \n\x0b\x1c\x00\xc3"), n)) for n in (5, 300, part - 1, part, part + 1, 3 * part + 7)]
    known = {}
    for text in texts:
        words, found = text.split(), ngram_join.word_hashes(text).tolist()
        assert len(found) == len(words)
        assert all(known.setdefault(w, h) == h for w, h in zip(words, found))
    assert len(set(known.values())) == len(known) > 1000


def test_piece_counts_equal_a_unigram_tokenizer(odd_docs, text):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("▁", -3.0), ("▁ka", -4.0), ("na", -4.0), ("▁kana", -8.0), ("k", -6.0), ("a", -5.0), ("n", -6.0), ("lo", -4.0),
              ("so", -4.0), ("o", -6.0), ("s", -5.0), ("los", -9.0), ("l", -5.0), ("▁l", -8.0), ("vi", -3.0), ("r", -4.0)]
    low = min(s for _, s in pieces)
    own = Tokenizer(models.Unigram([("<unk>", low), *pieces], unk_id=0, byte_fallback=False))
    own.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace("▁", "always")])
    counts = token_counts.PieceCounts(pieces)
    known = set("▁kanlosvir")
    for word in {w for k in range(5) for w in text(k, 200).split()} | {"kana", "los", "lolos", "sos"}:
        if set(word) <= known and "v" not in word.replace("vi", "") and "i" not in word.replace("vi", ""):
            assert counts[word] == len(own.encode(word).ids), word
    rows = {r["doc_id"]: r for r in token_counts.count_pieces(odd_docs, pieces).collect()}
    assert rows[3]["n_tokens"] == rows[4]["n_tokens"] == 0 and len(rows) == 15
    assert token_counts.PieceCounts(pieces)["漢"] == 4  # the mark, and three bytes


def test_piece_counts_of_whole_documents_equal_a_unigram_tokenizer(sf0001_texts):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    pieces = token_counts.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert abs(sum(math.exp(score) for _, score in pieces) - 1) < 1e-9
    low = min(score for _, score in pieces)
    own = Tokenizer(models.Unigram([("<unk>", low), *[(f"<0x{b:02X}>", low) for b in range(256)], *pieces], unk_id=0, byte_fallback=True))
    own.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace("▁", "always", split=False)])
    counts = token_counts.PieceCounts(pieces)
    for text in [*sf0001_texts, "漢字 \u200b x\u00a0y 🙂🙂"]:
        assert sum(counts[w] for w in re.findall(WORD, text)) == len(own.encode(text, add_special_tokens=False).ids)


def test_packing_keeps_every_id_once(odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    by = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in packing.pack(odd_docs, BPE).collect():
        by[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert sum(n for s in sequences.values() for _, n in s) > 0.8 * packing.SEQUENCE * len(sequences)
    for r in odd_docs.where("doc_id is null or doc_id != 12").collect():
        tokenizer.encode_special_tokens = False
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by[r["doc_id"]], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            assert p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)


def test_neighbours_are_ranked_by_all_shared_ids():
    rng = np.random.default_rng(4)
    docs = [collections.Counter(int(i) for i in rng.zipf(1.3, 150) if i < 2000) for _ in range(80)]
    terms = [np.array(sorted(d), np.uint16).tobytes() + np.array([min(d[i], 255) for i in sorted(d)], np.uint8).tobytes() for d in docs]
    lengths = np.array([sum(d.values()) for d in docs], np.float64)
    index, n = packing.Neighbours(terms, lengths), len(docs)
    df = collections.Counter(i for d in docs for i in d)

    def score(a, b):
        k = packing.K1 * (1 - packing.B + packing.B * lengths[b] / lengths.mean())
        return sum(math.log(1 + (n - df[i] + 0.5) / (df[i] + 0.5)) * docs[b][i] * (packing.K1 + 1) / (docs[b][i] + k)
                   for i in docs[a] if i in docs[b])

    for seed in range(10):
        found = [score(seed, b) for b in index.near(seed, np.arange(n) != seed)]
        assert len(found) == n - 1
        assert all(a > b - 1e-4 for a, b in zip(found, found[1:]))


def test_related_documents_meet_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 64)
    rows = []
    for k in range(900):  # 30 subjects with made-up words of their own
        own = random.Random(k % 30)
        words = ["".join(own.choices("abcdefghijklmnoprstuvw", k=6)) for _ in range(40)]
        rows.append((k, " ".join(random.Random(1000 + k).choices(words, k=100))))
    rows += [(1000 + k, rows[0][1]) for k in range(200)]  # copies, more than a shard holds
    sequences, shards = collections.defaultdict(set), collections.defaultdict(set)
    for r in packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), BPE).collect():
        shards[r["sequence_id"] >> 32].add(r["doc_id"])
        if r["doc_id"] < 1000:
            sequences[r["sequence_id"]].add(r["doc_id"])
    pairs = [a % 30 == b % 30 for s in sequences.values() for a in s for b in s if a < b]
    assert sum(pairs) > 0.7 * len(pairs) > 0
    assert max(map(len, shards.values())) < 2 * 64


def test_removed_passages_equal_a_count_of_all_strings(odd_docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 20_000)
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in odd_docs.collect()]
    rows.append((50, b"ab" * 300))  # overlaps itself
    docs = odd_docs.unionByName(odd_docs.sparkSession.createDataFrame([(50, "ab" * 300, "a", 1)], odd_docs.schema))
    seen = collections.Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    want = []
    for i, t in rows:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(t, gone) if not g)
        want.append((key(i), len(t), sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), hashlib.sha256(kept).hexdigest()))
    assert sorted((key(r[0]), *r[1:]) for r in suffix_dedup.removed_passages(docs).collect()) == sorted(want)
    assert suffix_dedup.cut_documents(docs).columns == docs.columns


def test_indexing_passages_takes_a_few_times_the_room_of_the_texts():
    pick = random.Random(5)
    texts = [pick.randbytes(2_000).hex() for _ in range(3_000)]
    table = pa.table({"text": texts})
    suffix_dedup._powers(20)  # kept from task to task
    tracemalloc.start()
    try:
        suffix_dedup._index_runs(32)((pa.scalar(0),), table)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 5 * sum(map(len, texts))


def test_other_jobs_free_the_words_that_packing_remembers():
    assert len(packing.word_ids(tokenizer_path("word_bpe_49k.json"))[b"word"]) >= 4
    assert remembered
    assert not list(ngram_join._common_columns(iter([])))
    assert not remembered


def test_batches_are_counted_where_levels_have_them():
    rng, family, seen = np.random.default_rng(1), suffix_dedup.IndexFamily(), collections.Counter()
    first = {}
    for batch in range(40):
        keys, counts = np.unique(rng.integers(0, 3000, rng.integers(0, 200)), return_counts=True)
        family.add(keys, counts, batch, keys * 2)
        seen.update(dict(zip(keys.tolist(), counts.tolist())))
        first = {k: batch for k in keys.tolist()} | first
        sizes = [len(level[0]) for level in family.levels]
        assert sum(sizes) == len(seen) and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
    keys, counts, batches, tags = family.closed()
    assert dict(zip(keys.tolist(), counts.tolist())) == seen and (tags == keys * 2).all() and (np.diff(keys) > 0).all()
    assert dict(zip(keys.tolist(), batches.tolist())) == first


def test_columns_of_any_name_pass_through(odd_docs):
    names = ["batch", "row", "copy", "_start", "_row", "_shard", "n_words", "_batch"]
    docs = odd_docs.select("*", *[F.lit(k).alias(n) for k, n in enumerate(names)])
    mixed = mixing.repeat_rows(mixing.mix(docs, word_count(F.col("text"))), docs.columns)
    for found in (suffix_dedup.cut_documents(docs), ngram_join.keep_one(docs), mixed):
        assert found.columns == docs.columns
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(range(len(names)))}
    judged = line_rules.judge(docs)
    assert judged.columns.count("n_words") == 1
    assert {r["_row"] for r in judged.select("_row", "n_words").collect()} == {4}


def test_label_model_finds_the_reliable_labellers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    votes = np.column_stack([rng.random(20_000) < np.where(truth, hit, miss) for hit, miss in ((0.9, 0.01), (0.8, 0.02), (0.7, 0.05), (0.3, 0.1))])
    combinations, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    rates, chance = quality.label_model(combinations, counts)
    assert np.abs(rates[1] - (0.9, 0.8, 0.7, 0.3)).max() < 0.05
    assert ((chance[inverse.ravel()] > 0.5) == truth).mean() > 0.95


def test_classifier_on_held_out_documents(spark, text, odd_docs):
    rows, labels = [], []
    for k in range(1200):  # a made-up insult marks the bad ones
        bad = k % 5 == 0
        words = text(k, 80).split() + (["grumkopf", "grumig"] if bad else [])
        rows.append((k, " ".join(words)))
        labels.append((k, 1, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").where("doc_id % 2 = 0")
    got = {r["doc_id"]: r["rejected"] for r in quality.classify(docs, known).collect() if r["doc_id"] % 2}
    assert sum(v == (k % 5 == 0) for k, v in got.items()) > 0.97 * len(got)
    assert quality.classify(odd_docs).count() == odd_docs.count()


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert lm_scoring.score_documents(none).count() == 0
    assert line_rules.judge(none).count() == 0
    assert ngram_join.keep_one(none).count() == 0
    assert token_counts.count_pieces(none, [("▁", -1.0)]).count() == 0
    assert ngram_join.group_documents(none).count() == 0
    assert packing.pack(none, BPE).count() == 0
    assert suffix_dedup.removed_passages(none).count() == 0
    assert quality.classify(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(vectors).count() == 0
