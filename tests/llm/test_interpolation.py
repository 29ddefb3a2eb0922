"""Language-model scores against plain counting, and on held-out text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from txnrisk.llm.interpolation import score_texts

SCHEMA = "source string, doc_id long, text string, fold int, shard string"


def example():
    """Made-up sentences in which each word mostly fixes the next one."""
    rng = random.Random(1)
    follow = {i: [rng.randrange(200) for _ in range(3)] for i in range(200)}
    rows = [(None, 0), ("", 1), (" \n", 2), ("Unseen-word", 0), ("One one ONE", 5)]
    for i in range(300):
        word, words = rng.randrange(200), []
        for _ in range(rng.randint(1, 60)):
            words.append(f"W{word}é")
            word = rng.choice(follow[word])
        rows.append((" ".join(words), i % 10))
    rows += rows[-3:]
    return [("s", i, text, fold, "x") for i, (text, fold) in enumerate(rows)]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_counts_and_held_out_gain(spark):
    rows = example()
    seen = Counter(t for _, _, text, fold, _ in rows if fold for t in tokens(text))
    total, size = sum(seen.values()), len(seen)
    for shard_bytes in (1 << 20, 4000):
        found = {r.doc_id: r for r in score_texts(
            spark.createDataFrame(rows, SCHEMA).repartition(3), shard_bytes).collect()}
        assert len(found) == len(rows)
        for _, i, text, fold, _ in rows:
            row, words = found[i], tokens(text)
            assert (row.n_tokens, row.train_tokens) == (len(words), total)
            assert row.n_known == sum(seen[w] > 0 for w in words)
            assert row.base_score == pytest.approx(
                sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words))
            assert -math.inf < row.score < 0
        held = [r for r in found.values() if r.fold == 0]
        assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)


def test_unseen_word_is_less_likely(spark):
    words = ["a", "b", "c"]
    train = [("s", i, text, fold, "x") for i, (text, fold) in enumerate(
        [("a b a c", 2), ("b a", 3), ("c a b", 1), ("a", 4)])]
    asked = [("s", 100 + i, text, 0, "x") for i, text in enumerate(["", *words, "unseen"])]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(train + asked, SCHEMA)).collect()}
    assert 10 ** score[100] < 1
    assert score[101] > score[104]


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
