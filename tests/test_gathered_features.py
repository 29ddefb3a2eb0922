"""The feature table shuffles each leg once, and spreads accounts that are too busy for one task."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG
from txnrisk.operators.legs import busy_accounts, packed_id, to_legs, unpacked_id
from txnrisk.plans.features import account_features
from txnrisk.sources.io import TRANSFER_COLUMNS

SCHEMA = ", ".join(f"{n} {t}" for n, t in TRANSFER_COLUMNS)


@pytest.fixture(scope="module")
def txn(spark):
    """Made up for the test: HUB is in most transfers, and some values are missing."""
    rows = [("HUB" if i % 3 else f"p{i % 11}", 1 + i % 2, None if i % 17 == 5 else f"q{i % 13}" if i % 5 else "HUB",
             None if i % 7 == 3 else 1, "Y" if i % 4 == 0 else "N", None if i % 19 == 2 else float(i * 37 % 101), i % 50,
             "USD" if i % 6 == 0 else "TWD", None if i % 23 == 1 else f"0{i % 3}") for i in range(300)]
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def alerts(spark):
    return spark.createDataFrame([("p1",), ("q2",), ("elsewhere",)], "acct string")


def numbers(table):
    return {(r.acct, r.acct_type): [v for v in r if isinstance(v, (int, float))] for r in table.collect()}


def test_legs_are_shuffled_once(txn):
    plan = account_features(txn)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("method", ["exact", "approx"])
def test_busy_accounts_get_the_same_features(txn, alerts, method):
    expected = numbers(account_features(txn, alerts, quantile_method=method))
    for most in (100, 0):  # HUB alone is spread, then every account
        found = numbers(account_features(txn, alerts, quantile_method=method,
                                         config=replace(DEFAULT_CONFIG, gathered_legs=most)))
        assert found.keys() == expected.keys()
        for key, values in expected.items():
            assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_busy_accounts_are_those_over_the_limit(txn):
    legs = to_legs(txn)
    most = legs.groupBy("acct").count().agg(F.max("count")).first()[0]
    assert [r.acct for r in busy_accounts(legs, most - 1).collect()] == ["HUB"]
    assert busy_accounts(legs, most).isEmpty()


def test_packed_ids_come_back_as_written(spark):
    ids = ["0a1f", "0A1F", "a1f", "", " ", "00", "\x01", "x" * 70, "é", "ab" * 32, None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id("id").alias("packed"))
    assert [r[0] for r in rows.select(unpacked_id("packed")).collect()] == ids
    assert rows.where("id IS NOT NULL").select("packed").distinct().count() == len(ids) - 1
