"""Line labels against all label sequences, and scores on unseen documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from txnrisk.llm.line_quality import LineField, learn_quality, line_features, quality_score


def test_marginals_equal_sum_over_all_labelings():
    rng = np.random.default_rng(0)
    features, first = rng.normal(size=(9, 2)), np.array([0, 1, 6, 9])
    field = LineField(np.zeros(2), np.ones(2), rng.normal(size=3), rng.normal(size=(2, 2)))
    good, pairs = field.marginals(features, first)
    score = features @ field.weights[:-1] + field.weights[-1]
    expected = np.zeros((2, 2))
    for low, high in itertools.pairwise(first):
        total, chance, both = 0, np.zeros(high - low), np.zeros((2, 2))
        for labels in itertools.product([0, 1], repeat=high - low):
            steps = list(itertools.pairwise(labels))
            value = np.exp(np.dot(labels, score[low:high]) + sum(field.steps[a, b] for a, b in steps))
            total += value
            chance += value * np.array(labels)
            for a, b in steps:
                both[a, b] += value
        assert good[low:high] == pytest.approx(chance / total)
        expected += both / total
    assert pairs == pytest.approx(expected)


def test_features_do_not_depend_on_neighbouring_texts():
    texts = [b"", b"One two\n\nTHREE!! 4 4", b"\n", "é é".encode(), b""]
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.append(0, np.cumsum([len(t) for t in texts]))
    features, _, first = line_features(data, starts)
    assert np.diff(first).tolist() == [1, 3, 2, 1, 1]
    for i, text in enumerate(texts):
        alone, _, _ = line_features(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert features[first[i]:first[i + 1]] == pytest.approx(alone)


def document(rng, good):
    """A made-up document: sentences, or the same with shouting and signs."""
    words = ["the", "Line", "of", "plain", "words", "ends", "here."]
    lines = [" ".join(rng.choices(words, k=rng.randint(3, 12))) for _ in range(rng.randint(1, 9))]
    return "\n".join(lines if good else [line.upper().replace(" ", "## ") for line in lines])


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(2)
    rows = [("s", i, document(rng, i % 3 > 0), "x") for i in range(400)]
    odd = [("s", 1000, None, "x"), ("s", 1001, "", "x"), ("s", None, "\n" * 3000, "x"), ("s", 3, "word " * 9000, "x")]
    table = spark.createDataFrame(rows + odd, "source string, doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)],
                                   "doc_id long, quality int")
    field = learn_quality(table, labels)
    found = table.withColumn("score", quality_score(field)).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if r.doc_id and 200 <= r.doc_id < 1000]
    assert np.mean(unseen) > 0.97
    assert table.limit(0).withColumn("score", quality_score(field)).collect() == []
    blind = learn_quality(table.limit(0), labels)
    assert {r.score for r in table.withColumn("score", quality_score(blind)).collect()} == {0.5}
