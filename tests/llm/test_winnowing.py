"""Fingerprints against a plain loop over windows."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from txnrisk.llm.winnowing import add_marks, document_fingerprints, mark_hash, mark_place

RUN, WINDOW = 3, 6


def brute(text):
    """Hash and place of the rightmost least run in every window."""
    words = re.split(r"[ \t\n\x0b\x0c\r]", text or "")
    runs = []
    for i in range(max(1, len(words) - RUN + 1)):
        value = 42
        for word in words[i:i + RUN]:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        runs.append(((value - (1 << 64) if value >> 63 else value) >> 25, -i))
    windows = [min(runs[i:i + WINDOW]) for i in range(max(1, len(runs) - WINDOW + 1))]
    return [(value, -place) for value, place in dict.fromkeys(windows)]


def example():
    rng = random.Random(4)
    texts = [None, "", " ", "one", "one two three", "é  日本\n\nx", "same " * 40, "long " * 30000]
    return texts + [" ".join(rng.choices("abcd", k=rng.randint(1, 60))) for _ in range(40)]


def test_marks_equal_plain_windows(spark):
    rows = [("old", i, text, "x") for i, text in enumerate(example())]
    table = spark.createDataFrame(rows, "marks string, doc_id long, text string, words string")
    found = add_marks(table, run_words=RUN, window=WINDOW).select(
        "doc_id", "words", F.transform("marks", lambda m: F.struct(mark_hash(m), mark_place(m))).alias("marks"))
    for row in found.collect():
        assert [tuple(m) for m in row.marks] == brute(rows[row.doc_id][2])
    assert add_marks(table.limit(0)).collect() == []


def test_edited_and_next_texts(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, "", "abc", "été 日本 " * 9, "x" * 50]
    texts += [" ".join(str(rng.randrange(99)) for _ in range(rng.randint(80, 300))) for _ in range(30)]
    texts.append(texts[-1])
    rows = [(5 * i - 20, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        own, after, row = text or "", rows[(i + 1) % len(rows)][1] or "", found[doc_id]
        cut = len(own) // 4
        edited = own[:len(own) - cut] + after[:cut]
        assert (row.n_chars, row.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (own == edited) or own == after
        assert (row.near_next == 1) == (own == after)
        if i >= 5 and own != after:
            assert row.near_next < 0.1 < 0.3 < row.near_edited
    assert found[rows[-1][0]].fingerprint == found[rows[-2][0]].fingerprint
