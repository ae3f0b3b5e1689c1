"""Readers and writers: invented lines and records, file round trips."""

import csv
import io
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featureflow.plans import records
from featureflow.sources import click_log, manifest, question_dump, quoted_text, sinks

TRAIN_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
TEST_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_manifest_ingest_edge_lines(spark, tmp_path):
    # Made-up passenger lines for the test.
    files = {
        "a_train.csv": [
            TRAIN_HEADER + "\r",
            '1,1,2,"Doe, Mrs. Ann (Nan"")""",female,47,1,0,T1,7.25,,S\r',
            "",
            TRAIN_HEADER,
            '2,0,3,Roe, Mr. X,male,20,0,0,T2,8.05,,S',
            '3,0,3,"Poe, Mr. Y",male,abc,0,0,T3,8.05,,S',
            '4,1,1,"Moe, Miss. Z",female,,0,0,T4,,C12 C14,',
        ],
        "b_test.csv": [
            TEST_HEADER,
            '10,3,"Kay, Mr. Q",male,47,1,0,T9,9.5,,Q',
            '11,3,"Kay, Mr. R",male,47,1,0,T9,9.5,,Q,',
        ],
    }
    quarantine = str(tmp_path / "q")
    got = {(r["file_name"], r["line_no"]): r for r in manifest.ingest(lines_df(spark, files), quarantine).collect()}
    assert set(got) == {("a_train.csv", 2), ("a_train.csv", 7), ("b_test.csv", 2)}
    first = got[("a_train.csv", 2)]
    assert first["name"] == 'Doe, Mrs. Ann (Nan")"' and first["age"] == 47.0 and first["sibsp"] == 1
    blanks = got[("a_train.csv", 7)]
    assert blanks["age"] is None and blanks["fare"] is None and blanks["embarked"] is None
    assert blanks["cabin"] == "C12 C14"
    scored = got[("b_test.csv", 2)]
    assert scored["survived"] is None and scored["age"] == 47.0 and scored["sibsp"] == 1
    rejected = {(r["file_name"], r["line_no"]) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {("a_train.csv", 5), ("a_train.csv", 6), ("b_test.csv", 3)}


def test_drop_headers_keeps_empty_lines(spark):
    files = {"x_train.csv": [TRAIN_HEADER, "", "1,2", TRAIN_HEADER + "\r"]}
    got = [(r["line_no"], r["line"]) for r in manifest.drop_headers(lines_df(spark, files)).collect()]
    assert sorted(got) == [(2, ""), (3, "1,2")]


def _py_fields(line):
    return next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=False))


INT = re.compile(r"\s*[+-]?\d+\s*")


def _num_ok(v, kind):
    if v == "":
        return True
    if kind == "int":
        return bool(INT.fullmatch(v))
    try:
        float(v)
        return True
    except ValueError:
        return False


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_manifest_ingest_accounts_for_every_line(spark, folder):
    lines = records.read_manifest_lines(spark, folder).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"].removesuffix("\r")))
    want = set()
    counts = Counter()
    for name, items in by_file.items():
        items.sort()
        header = items[0][1]
        cols = _py_fields(header)
        need = 12 if name.endswith("_train.csv") else 11
        for no, line in items:
            if line == "" or line == header:
                counts["skipped"] += 1
                continue
            f = _py_fields(line)
            kinds = {"PassengerId": "int", "Survived": "int", "Age": "float", "SibSp": "int", "Parch": "int",
                     "Fare": "float"}
            ok = len(f) == need and all(
                _num_ok(f[cols.index(c)], k) for c, k in kinds.items() if c in cols and cols.index(c) < len(f))
            if ok:
                want.add((name, no))
            else:
                counts["rejected"] += 1
    got = {(r["file_name"], r["line_no"]) for r in records.manifest_ingest(spark, folder).collect()}
    assert got == want
    assert len(got) + counts["skipped"] + counts["rejected"] == len(lines)


def test_dump_files_read_with_multiline_reader(spark, tmp_path):
    # Made-up question records for the test.
    recs = [
        '"id","title","content","tags"',
        '"1","A ""quoted"" title","<p>line one\nline two</p>","a b"',
        '"2","x","y"',
        '"id","title","content","tags"',
        '"3","Comma, inside","text "","" here","c"',
    ]
    path = tmp_path / "dump.csv"
    path.write_text("\n".join(recs) + "\n", encoding="utf-8")
    rows = question_dump.without_headers(question_dump.read_dump_files(spark, str(path))).collect()
    got = {(r["id"], r["title"], r["content"], r["tags"]) for r in rows}
    assert ("1", 'A "quoted" title', "<p>line one\nline two</p>", "a b") in got
    assert ("3", "Comma, inside", 'text "," here', "c") in got
    table = spark.createDataFrame([(i + 1, "dump.csv", r) for i, r in enumerate(recs)],
                                  "record_id long, file_name string, record string")
    parsed = {r["id"]: (r["title"], r["content"], r["tags"]) for r in question_dump.ingest(table).collect()}
    assert parsed == {int(r[0]): r[1:] for r in got}
    assert [r["n_removed"] for r in question_dump.malformed_per_file(table).collect()] == [1]


def test_one_dump_file_is_read_by_many_tasks(spark, sf001, tmp_path):
    rows = records.read_question_records(spark, sf001).orderBy("record_id").collect()
    path = tmp_path / "dump.csv"
    path.write_text("\n".join(r["record"] for r in rows) + "\n", encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = question_dump.read_dump_records(spark, str(path))
        assert read.rdd.getNumPartitions() > 4
        assert Counter(r["record"] for r in read.collect()) == Counter(r["record"] for r in rows)
        got = Counter(map(tuple, records.tagged_corpus_from_files(spark, str(path)).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == Counter(map(tuple, records.tagged_corpus(spark, sf001).collect()))


@pytest.mark.parametrize("split_bytes", [7, 40, 333, 100_000])
def test_records_do_not_depend_on_file_splits(spark, tmp_path, split_bytes, monkeypatch):
    # Made-up records whose fields hold quotes, newlines and separators in every order.
    records = ['"id","title","content","tags"', '"1","""yes""\n""no""","a\n\n\nb","x"', '"2","","",""', '"3","\n","\n"",""\n","c d"',
               '"4","' + "long\n" * 60 + '","","e"', '"5","é\r\n漢字","""","f"', 'plain,line,without,quotes', '"6","a"",""b\n""",",","g"'] * 3
    for name, sep, end in (("a.csv", "\n", ""), ("b.csv", "\r\n", "\r\n\r\n")):
        (tmp_path / name).write_text(sep.join(records) + end, encoding="utf-8", newline="")
    options = {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        for sent in (quoted_text.SENT_SPLITS, 0):
            monkeypatch.setattr(quoted_text, "SENT_SPLITS", sent)
            got = quoted_text.read_records(spark, str(tmp_path)).collect()
            assert Counter(r["record"] for r in got) == Counter(records * 2)
            if split_bytes < 300:
                break  # many tiny tasks; the shuffled join is tried with larger splits
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_click_log_ingest_reload_is_idempotent(spark, tmp_path):
    # Made-up click rows: a repeat, a null category, a late row.
    base = [1] + [None] * 13 + ["0000abcd"] + [None] * 25
    rows = [tuple(base) + (0,), tuple(base) + (0,), tuple([0] + [5] * 13 + [None] * 26) + (1,),
            tuple([1] + [-2] * 13 + ["ffffffff"] * 26) + (0,)]
    clicks = spark.createDataFrame(rows, click_log.CLICK_SCHEMA_WITH_DAY)
    source = str(tmp_path / "src")
    click_log.to_lines(clicks).write.partitionBy("day").text(source)
    bad = tmp_path / "src" / "day=1" / "extra.txt"
    bad.write_text("1\tnot-a-number" + "\t" * 38 + "\n" + "1\t2\n", encoding="utf-8")
    table = str(tmp_path / "table")
    click_log.ingest(spark, source, table)
    first = Counter(tuple(r) for r in click_log.read_table(spark, table).collect())
    click_log.ingest(spark, source, table, days=[0])
    again = Counter(tuple(r) for r in click_log.read_table(spark, table).collect())
    assert first == again == Counter(tuple(r) for r in clicks.collect())
    assert click_log.read_rejected(spark, table).count() == 2
    scanned = click_log.scan(spark, source).where(F.col("label").isNotNull() & F.col("c1").isNotNull())
    assert {r["c1"] for r in scanned.collect()} >= {"0000abcd", "ffffffff"}


def test_prediction_sink_refuses_existing_target(spark, tmp_path):
    preds = spark.createDataFrame([(1, 0), (2, 1), (2, 1)], "passenger_id long, survived int")
    path = str(tmp_path / "out")
    sinks.write_predictions(preds, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        sinks.write_predictions(preds, path)
    assert sorted(os.listdir(path)) == before
    assert Counter(tuple(r) for r in sinks.read_predictions(spark, path).collect()) == Counter([(1, 0), (2, 1), (2, 1)])
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part-"))
    assert "passenger_id" not in text


def test_passenger_files_through_csv_reader(spark, tmp_path):
    # Made-up passenger file for the test.
    text = "\n".join([
        TRAIN_HEADER,
        '1,1,2,"Doe, Mrs. Ann (Nan"")""",female,47,1,0,T1,7.25,,S',
        '2,0,3,Roe, Mr. X,male,20,0,0,T2,8.05,,S',
        TRAIN_HEADER,
        '4,1,1,"Moe, Miss. Z",female,,0,0,T4,,C12 C14,',
    ]) + "\n"
    path = tmp_path / "m_train.csv"
    path.write_text(text, encoding="utf-8")
    rows = manifest.ingest(manifest.read_lines(spark, str(path)), labelled=True)
    got = {r["passenger_id"]: r for r in rows.collect()}
    assert set(got) == {1, 4}
    assert got[1]["name"] == 'Doe, Mrs. Ann (Nan")"' and got[1]["age"] == 47.0
    assert got[4]["age"] is None and got[4]["embarked"] is None and got[4]["cabin"] == "C12 C14"
    assert rows.select("passenger_id").count() == 2


def test_unlabelled_records_read_fields_by_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = records.read_manifest_lines(spark, folder).collect()
    want = Counter()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"].removesuffix("\r")))
    for name, items in by_file.items():
        if name.endswith("_train.csv"):
            continue
        items.sort()
        header = _py_fields(items[0][1])
        for _, line in items[1:]:
            f = _py_fields(line) if line else []
            if len(f) != 11 or line == items[0][1]:
                continue
            rec = dict(zip(header, f))
            ok = all(_num_ok(rec[c], k) for c, k in
                     [("PassengerId", "int"), ("Age", "float"), ("SibSp", "int"), ("Parch", "int"), ("Fare", "float")])
            if ok:
                want[(int(rec["PassengerId"]), float(rec["Age"]) if rec["Age"] else None,
                      int(rec["SibSp"]))] += 1
    got = Counter((r["passenger_id"], r["age"], r["sibsp"]) for r in records.ingest_unlabelled(spark, folder).collect())
    assert got == want and sum(got.values()) > 0
