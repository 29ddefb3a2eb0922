"""Snapshots of the past on hand-made days, and the models judged on them."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from txnrisk.config import DEFAULT_CONFIG
from txnrisk.operators.dataset import thin_negatives
from txnrisk.plans import features
from txnrisk.sources.io import TRANSFER_COLUMNS

SMALL = replace(DEFAULT_CONFIG, forest=replace(DEFAULT_CONFIG.forest, num_trees=10, max_depth=5))
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TRANSFER_COLUMNS)


def transfers(spark, rows):
    """Transfers from ``(from, to, amount, day)``, all within the home bank."""
    return spark.createDataFrame([(a, 1, b, 1, "N", amt, day, "TWD", "1") for a, b, amt, day in rows], SCHEMA)


def test_negatives_are_thinned_and_positives_stay(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) acct", "int(id < 40) label")
    kept = thin_negatives(rows, 1000)
    assert kept.where("label = 1").count() == 40
    assert 850 < kept.where("label = 0").count() < 1150
    assert thin_negatives(rows, 4960).count() == 5000
