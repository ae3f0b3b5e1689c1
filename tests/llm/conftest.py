import random

import pyarrow.parquet as pq
import pytest

#: Invented words; all texts of these tests are made up from them.
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "vi", "du") for c in ("", "r", "s", "l", "n")]


@pytest.fixture
def text():
    """``text(seed, n)``: n made-up words."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def odd_docs(spark, text):
    """Documents with nulls, empty and long texts, copies, near copies,
    repeated rows, a shared passage, and columns with unusual names."""
    passage, long = text(900, 70), text(901, 12_000)
    near = text(1, 120).split()
    near[60] = "changed"
    rows = [
        (0, text(1, 120), "a", 1), (1, " ".join(near), "a", 2), (2, text(1, 120), None, 3), (3, None, "b", 4), (4, "", "b", 5),
        (5, " \t\n", "b", None), (6, "one", "b", 7), (7, "one", "c", 8), (8, long, "c", 9), (None, text(2, 60), "c", 10),
        (10, text(3, 80) + "\n" + passage, "a", 11), (11, passage + "\n" + text(4, 90), None, 12), (12, text(5, 300), "a", 13),
        (12, text(5, 300), "a", 13), (13, "É ç 漢字 🙂 İ ß It's 12,5 <|endoftext|> x.,", "b", 14), (14, text(1, 120).upper(), "a", 15),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture
def sf0001_texts(sf0001):
    """300 whole documents of the smallest test tables."""
    return [t or "" for t in pq.read_table(f"{sf0001}/documents.parquet", columns=["text"])["text"].slice(0, 300).to_pylist()]
