"""Shuffling into shards: a true permutation, even shards, places that can be computed."""

from __future__ import annotations

import numpy as np
import pytest

from txnrisk.llm.shards import FeistelPermutation, shuffle_into_shards


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65537])
def test_permutation_has_an_inverse(size):
    rows = np.arange(size)
    walk = FeistelPermutation(size, seed=7)
    placed = walk.position(rows)
    assert sorted(placed) == list(rows)
    assert (walk.row(placed) == rows).all()


def test_seed_changes_the_order():
    rows = np.arange(1000)
    first, second = (FeistelPermutation(1000, seed).position(rows) for seed in (1, 2))
    assert (first != second).mean() > 0.9
    assert abs(np.corrcoef(rows, first)[0, 1]) < 0.15


def test_shards_are_even_gapless_and_repeatable(spark):
    df = spark.range(1003).selectExpr("id as doc_id", "id % 7 as shard", "'x' as slot_name")
    once = shuffle_into_shards(df.repartition(5), "doc_id", shards=24).collect()
    again = shuffle_into_shards(df.repartition(2), "doc_id", shards=24).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in once} == {(r.doc_id, r.shard, r.slot) for r in again}
    slots = {}
    for r in once:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {41, 42}
    walk = FeistelPermutation(1003)
    place = {(r.shard, r.slot): r.doc_id for r in once}
    assert place[5, 10] == walk.row(np.array([10 * 24 + 5]))[0]


def test_repeated_null_and_no_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "a")], "doc_id long, text string")
    assert sorted((r.shard, r.slot) for r in shuffle_into_shards(df, "doc_id", shards=3).collect()) \
        == [(0, 0), (1, 0), (2, 0)]
    assert shuffle_into_shards(df.limit(0), "doc_id").count() == 0
