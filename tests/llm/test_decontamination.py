"""Benchmark search against a comparison of word lists."""

from __future__ import annotations

import hashlib
import random
import re

from txnrisk.llm.decontamination import contamination_summary, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items):
    """Hit words and items by comparing every pair of word runs."""
    found, hit, ids = WORD.findall(lower(text)), set(), set()
    for item, body in items:
        parts = WORD.findall(lower(body))
        size = min(13, len(parts))
        runs = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i:i + size]) in runs:
                hit |= set(range(i, i + size))
                ids.add(str(item))
    return len(found), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def example():
    rng = random.Random(5)
    word = lambda: rng.choice(["to", "Éa", "b2", "the", "x", "ÉA", "日本"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 3, 12, 13, 14, 30, 40])]
    items += [(20, None), (21, "!!"), (2, items[6][1]), (10, "answer: forty-two")]
    texts = [None, "", "...", "FORTY,two answer forty\n\ntwo", "answerforty two"]
    for _ in range(60):
        parts = [word() for _ in range(rng.randint(0, 60))]
        body = items[rng.randrange(3, 8)][1].upper().replace("É", "É").split()
        at = rng.randint(0, len(body))
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts + body[at:at + rng.randint(1, 30)] + parts[:9]))
    return items, texts


def test_hits_equal_brute_force_in_one_or_many_passes(spark):
    items, texts = example()
    docs = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)],
                                 "doc_id int, text string, spans string, n_hit string")
    benchmark = spark.createDataFrame([*items, (None, "the x")], "item_id int, text string")
    for block in (1 << 20, 100):
        rows = contamination_summary(find_contamination(docs, benchmark, block_bytes=block)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            expected = brute(texts[r.doc_id], items)
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == expected
            assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)


def test_spans_cut_the_passage_out_of_the_original(spark):
    docs = spark.createDataFrame([("é — Is, the ANSWER 42? yes",)], "text string")
    benchmark = spark.createDataFrame([(7, "the answer: 42")], "item_id int, text string")
    (span,) = find_contamination(docs, benchmark).first().spans
    assert docs.first().text[span.start:span.end] == "the ANSWER 42"
    assert (span.first, span.last, span["items"]) == (3, 5, ["7"])


def test_no_documents_and_no_benchmark(spark):
    docs = spark.createDataFrame([("some words",)], "text string")
    benchmark = spark.createDataFrame([(7, "words")], "item_id int, text string")
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    row = find_contamination(docs, benchmark.limit(0)).first()
    assert (row.n_words, row.spans) == (2, [])
