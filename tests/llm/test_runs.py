"""Repetitive stretches against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
import re

from txnrisk.llm.runs import add_runs, run_report


def brute(text):
    """All runs of a text and the words that they leave."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in runs.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def example():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "b " + "é 日本 x\n" * 4 + "c", "ab " * 5000,
             "x y x y x y x y x y x x y x y x y x y x y x"]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(150)]
    for period in [*range(1, 40), 63, 64, 65, 127, 128, 200]:
        unit = rng.choices(["p", "q", "r", "s"], k=period)
        length = rng.randint(4 * period - 2, 5 * period)
        middle = (unit * 6)[:length]
        texts.append(" ".join([*rng.choices("pqrs", k=rng.randint(0, 30)), *middle, *rng.choices("pqrs", k=rng.randint(0, 30))]))
        inner = ("u v w".split() * 5 + unit) * 4
        texts.append("  ".join(inner))
    return texts


def test_runs_equal_plain_search(spark):
    texts = example()
    rows = [("old", i, text, "kept") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "runs string, doc_id long, text string, length string")
    found = add_runs(table).collect()
    assert len(found) == len(rows)
    for row in found:
        runs, left = brute(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs, row.doc_id
        assert row.collapsed == left and row.text == texts[row.doc_id] and row.length == "kept"
    assert add_runs(table.limit(0)).collect() == []


def test_report_names_the_strongest_run(spark):
    texts = example()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in run_report(table).collect():
        runs, left = brute(texts[row.doc_id])
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
