"""The tree of conversation openings against a plain dictionary of prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from txnrisk.llm import prefix_trie as trie
from txnrisk.llm.prefix_trie import count_min_sketch, prefix_trie


def brute(conversations):
    """Rows of the tree for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    rows = set()
    for node, ids in members.items():
        children = [n for n in below[node] if len(n) == len(node) + 1]
        leaves = sum(len(below[n]) == 1 for n in below[node])
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below[node] if n)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def example(rng):
    texts = ["", "a", "bb", "日本𝄞"]
    found = {i * 7 - 50: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for i in range(150)}
    found |= {5000 + i: [("user", "same"), ("bot", "x" * 300)] * 2 for i in range(1500)}  # a large group of copies
    found |= {9000 + i: [("user", "same"), ("bot", f"own {i}"), ("user", "bye")] for i in range(40)}
    return found


def check(spark, conversations):
    rows = [(c, i if i else None, role or None, text or None, 1)
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256").collect()]
    assert len(found) == len(set(found)) and set(found) == brute(conversations)


def test_tree_equals_plain_prefixes(spark):
    check(spark, example(random.Random(8)))
    check(spark, {4: [], 2: []})
    check(spark, {3: [("user", "alone"), ("bot", "yes")]})


def test_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(trie, "MOST_CELLS_BITS", 5)
    check(spark, example(random.Random(9)))


def test_empty_table_gives_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(turns).collect() == []


def test_sketch_never_counts_too_low(spark):
    values = [i % 700 for i in range(1000)]
    table = spark.createDataFrame([(v,) for v in values], "v long").repartition(40)
    sketch = count_min_sketch(table, "v", 11)
    cells = trie._cells(pa.array(range(700)), 11)
    least = np.min([row[c] for row, c in zip(sketch, cells)], axis=0)
    assert all(least[:300] == 2) and all(least >= 1) and np.mean(least[300:] == 1) > 0.9
