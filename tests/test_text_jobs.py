"""Text and record jobs compared with plain-Python models of their rules."""

import csv
import io
import math
import os
import re
from collections import Counter

import pytest

from featureflow.functions.text import english_stop_words
from featureflow.plans import questions, records

PUNCT = set('!"#$%&\'()*+,-./:;<=>?@[\\]^_`{|}~')
MARKUP = re.compile(r"<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>", re.I | re.S)
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
            ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&")]


def py_strip_html(s):
    if s is None:
        return None
    s = MARKUP.sub(" ", s)
    for a, b in ENTITIES:
        s = s.replace(a, b)
    return re.sub(r"[\t\n\x0b\f\r ]+", " ", s).strip(" ")


def py_clean(s, stop):
    if s is None:
        return ""
    words = [w for w in re.split(r"[\t\n\x0b\f\r ]+", s.lower()) if w]
    words = ["".join(ch for ch in w if ch not in PUNCT) for w in words]
    return " ".join(w for w in words if w and w not in stop)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_clean_text_matches_model(spark, folder):
    stop = set(english_stop_words())
    rows = questions.read_questions(spark, folder).collect()
    got = sorted((r["id"], r["title_clean"], r["content_clean"]) for r in questions.clean_text(spark, folder).collect())
    want = sorted((r["id"], py_clean(r["title"], stop), py_clean(py_strip_html(r["content"]), stop)) for r in rows)
    assert got == want
    for _, t, c in got:
        assert "  " not in t and "  " not in c and not (set(t) & PUNCT) and t == t.lower()


def test_word_counts_and_tf_idf_match_model(spark, folder):
    stop = set(english_stop_words())
    rows = questions.read_questions(spark, folder).collect()
    docs = [(r["id"], py_clean(py_strip_html(r["content"]), stop).split()) for r in rows]
    uses, in_rows = Counter(), Counter()
    for _, words in docs:
        uses.update(words)
        in_rows.update(set(words))
    got = {r["word"]: (r["n_uses"], r["n_rows"]) for r in questions.word_counts(spark, folder).collect()}
    assert got == {w: (uses[w], in_rows[w]) for w in uses}
    n = len(docs)
    want = Counter()
    for i, words in docs:
        for t, tf in Counter(words).items():
            want[(i, t, tf, round(math.log((n + 1) / (in_rows[t] + 1)), 9))] += 1
    got_tfidf = Counter((r["id"], r["term"], r["tf"], round(r["idf"], 9)) for r in questions.tf_idf(spark, folder).collect())
    assert got_tfidf == want


def test_hashing_tf_counts_sum_to_word_count(spark, sf001):
    stop = set(english_stop_words())
    per_id = Counter()
    for r in questions.read_questions(spark, sf001).collect():
        per_id[r["id"]] += len(py_clean(py_strip_html(r["content"]), stop).split())
    got = Counter()
    for r in questions.hashing_tf(spark, sf001).collect():
        assert 0 <= r["term_index"] < 262144
        got[r["id"]] += r["count"]
    assert got == +per_id


def _py_fields(record):
    return next(csv.reader(io.StringIO(record), quotechar='"', doublequote=True, strict=False))


def test_record_scan_matches_python_csv(spark, folder):
    raw = {r["record_id"]: r["record"] for r in records.read_question_records(spark, folder).collect()}
    got = {r["record_id"]: r["fields"] for r in records.csv_multiline_scan(spark, folder).collect()}
    assert got.keys() == raw.keys()
    for rid, text in raw.items():
        assert got[rid] == _py_fields(text), rid


def test_line_scan_matches_python_csv(spark, folder):
    lines = records.read_manifest_lines(spark, folder).collect()
    got = {(r["file_name"], r["line_no"]): r["fields"] for r in records.csv_scan(spark, folder).collect()}
    want = {}
    for r in lines:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line:
            want[(r["file_name"], r["line_no"])] = _py_fields(line)
    assert got == want


def test_tagged_corpus_laws(spark, folder):
    stop = set(english_stop_words())
    raw = records.read_question_records(spark, folder).collect()
    want = Counter()
    for r in raw:
        f = _py_fields(r["record"])
        if len(f) != 4 or f == ["id", "title", "content", "tags"]:
            continue
        ident = int(f[0]) if re.fullmatch(r"\s*[+-]?\d+\s*", f[0]) else None
        for tag in f[3].split(" "):
            want[(ident, tag, py_clean(f[1], stop), py_clean(py_strip_html(f[2]), stop))] += 1
    got = Counter(tuple(r) for r in records.tagged_corpus(spark, folder).collect())
    assert got == want


def test_question_ingest_accounts_for_every_record(spark, folder):
    raw = records.read_question_records(spark, folder).collect()
    accepted = records.question_dump_ingest(spark, folder).collect()
    headers = sum(1 for r in raw if _py_fields(r["record"]) == ["id", "title", "content", "tags"])
    rejected = 0
    for r in raw:
        f = _py_fields(r["record"])
        if f != ["id", "title", "content", "tags"] and not (len(f) == 4 and re.fullmatch(r"\s*[+-]?\d+\s*", f[0])):
            rejected += 1
    assert len(accepted) + headers + rejected == len(raw)
    assert len({r["record_id"] for r in accepted}) == len(accepted)


def test_question_length_profile_matches_model(spark, folder):
    stop = set(english_stop_words())
    groups = {}
    for r in questions.read_questions(spark, folder).collect():
        first = r["tags"].split(" ")[0] if r["tags"] is not None else None
        if not first:
            continue
        t = len(py_clean(r["title"], stop).split())
        c = len(py_clean(py_strip_html(r["content"]), stop).split())
        groups.setdefault(first, []).append((t, c))
    got = {r["first_tag"]: r for r in questions.question_length_profile(spark, folder).collect()}
    assert set(got) == set(groups)
    for tag, vals in groups.items():
        r = got[tag]
        assert r["n_rows"] == len(vals) and r["content_words_max"] == max(c for _, c in vals)
        assert abs(r["title_words_avg"] - sum(t for t, _ in vals) / len(vals)) < 1e-9
        assert abs(r["content_words_avg"] - sum(c for _, c in vals) / len(vals)) < 1e-9
