"""Repeated passages against a search of every byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from txnrisk.llm.repeats import document_repeats, remove_repeats

SCHEMA = "key string, doc_id long, text string, low int"


def brute(texts, size):
    """Remaining bytes and number of removed runs of every text."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    result = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return result


def example(size, seed):
    """Made-up texts with passages of about the size of a repeat, copies and periodic parts."""
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choices("abcdefgh é\n日", k=n))
    shared = [make(int(size * f)) for f in (0.5, 0.8, 0.9, 1, 1.1, 1.5, 4)]
    texts = [None, "", "x", make(size), "z" * (size - 1), "y" * size, "a" * (size + 1), "ab" * size, make(9) * 80]
    for _ in range(60):
        parts = [make(rng.randint(0, size)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(4)]
        texts.append("".join(parts))
    base = make(size * 9)
    for _ in range(9):
        at = rng.randrange(len(base))
        texts.append(base[:at] + "X" + base[at + 1:])
    return texts + texts[20:26] + [texts[-1]] * 3


def test_every_repeated_byte_goes(spark):
    for size, seed in ((400, 1), (120, 2)):
        texts = example(size, seed)
        table = spark.createDataFrame([("k", i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
        found = remove_repeats(table, size)
        assert found.columns == table.columns
        found = {r.doc_id: r.text for r in found.collect()}
        assert len(found) == len(texts)
        for i, (kept, _) in enumerate(brute(texts, size)):
            assert (found[i] or "") == kept.decode(errors="ignore")
        assert found[0] is None


def test_report_and_empty_table(spark, tmp_path):
    texts = example(400, 3)
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(
        3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_repeats(spark, str(tmp_path)).collect()}
    for i, (kept, spans) in enumerate(brute(texts, 400)):
        size, row = len((texts[i] or "").encode()), found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (size, size - len(kept), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        data, limits = (texts[i] or "").encode(), [0, *(x for r in row.removed for x in r), size]
        assert b"".join(data[a:b] for a, b in zip(limits[::2], limits[1::2])) == kept and len(row.removed) == spans
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
