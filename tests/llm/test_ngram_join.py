"""Similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from txnrisk.llm.ngram_join import similar_documents

SCHEMA = "source string, doc_id long, text string, key long, block string"


def brute(rows):
    """Set size, smallest reachable id and links by comparing every pair of texts."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    similar = {i: {b if a == i else a for a, b in links if i in (a, b)} for i in sets}
    first = {i: min([i, *(j for j in similar[i] if sets[j] == sets[i])]) for i in sets}
    return {(i, len(sets[i]), root[i], len(similar[i]), first[i], None if first[i] != i else tuple(
        sorted({first[j] for j in similar[i]} - {i}))) for i in sets}


def plain(rows):
    """Result rows with their links as sorted tuples, repeated ones too."""
    return {(*row[:5], row.links if row.links is None else tuple(sorted(row.links))) for row in rows}


def example():
    """Made-up texts: chains of edits, copies, shared lines and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=5))
    line = " ".join(word() for _ in range(14))
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "one two three", "日本 語", "a " * 500, "a " * 7]
    for size in (9, 10, 20, 47, 50, 60, 74, 120, 400, 3000):
        base = [word() for _ in range(size)]
        for _ in range(12):
            if rng.random() < 0.8:
                base[rng.randrange(size)] = word()
            if size > 50 and rng.random() < 0.5:
                base.append(word())
            texts.append(" ".join(base))
        texts += [texts[-1].upper(), line + " " + texts[-1], line + " " + word()]
    rng.shuffle(texts)
    return [(3 * i - 40, text) for i, text in enumerate(texts)]


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = example()
    table = spark.createDataFrame([("s", i, text, 1, "x") for i, text in rows], SCHEMA).repartition(3)
    for block_size in (1 << 20, 5000):
        found = similar_documents(table, block_size=block_size).collect()
        assert plain(found) == brute(rows)
        assert len(found) == len(rows)


def test_links_of_a_chain_of_edits(spark):
    words = [f"w{i}" for i in range(100)]
    edit = lambda *at: " ".join("new" if i in at else word for i, word in enumerate(words))
    rows = [(1, edit()), (2, edit(20)), (3, edit(20, 50)), *((i, edit(20, 50, 80)) for i in (4, 5, 5))]
    table = spark.createDataFrame([("s", i, text, 1, "x") for i, text in rows], SCHEMA)
    for block_size in (1 << 20, 1000):
        found = plain(similar_documents(table, block_size=block_size).collect())
        assert found == brute(rows[:5])
        assert {row[0]: row[3] for row in found} == {1: 1, 2: 2, 3: 3, 4: 2, 5: 2}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
