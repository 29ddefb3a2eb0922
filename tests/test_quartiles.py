"""Exact quartiles equal Spark's ``percentile``, also for an account that dominates.

The hand-built rows are made up for the test: repeated amounts, a null amount, a
single-leg side, and one account with nearly all distinct amounts.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.operators.legs import to_legs
from txnrisk.operators.quantiles import exact_quartiles_by_side, ranked_amounts
from txnrisk.sources.io import TRANSFER_COLUMNS, TableSet

from tests.compare import assert_same_rows

SCHEMA = ", ".join(f"{n} {t}" for n, t in TRANSFER_COLUMNS)


def transfer(src, dst, amt):
    return (src, 1, dst, 1, "N", amt, 1, "TWD", "01")


ROWS = (
    [transfer("A", f"p{i}", float(v)) for i, v in enumerate([5, 1, 3, 3, 3, 9, 2, 8, 8, 7])]
    + [transfer("A", "p0", None), transfer("B", "A", 4.0), transfer("C", "A", 4.0)]
    + [transfer("HUB", f"p{v % 7}", float(v * 37 % 5000)) for v in range(5000)]
)


def flat(df):
    return [(r.acct, r.is_send, *r.qs) for r in df.collect()]


def plain(legs):
    return flat(legs.where("amt is not null").groupBy("acct", "is_send").agg(
        F.percentile("amt", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("qs")))


def test_quartiles_of_small_rows(spark):
    found = flat(exact_quartiles_by_side(to_legs(spark.createDataFrame(ROWS, SCHEMA))))
    assert_same_rows(found, plain(to_legs(spark.createDataFrame(ROWS, SCHEMA))), "quartiles")
    a_send = next(r for r in found if r[0] == "A" and r[1])
    assert a_send[2:] == pytest.approx((3.0, 4.0, 7.75))     # sorted 1 2 3 3 3 5 7 8 8 9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_tables(spark, data_root, folder):
    legs = to_legs(TableSet(spark, f"{data_root}/{folder}").transfers())
    assert_same_rows(flat(exact_quartiles_by_side(legs)), plain(legs), f"quartiles of {folder}")


def test_dominant_account_spreads_over_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        ranked = ranked_amounts(to_legs(spark.createDataFrame(ROWS, SCHEMA)))
        tasks = (ranked.where("acct = 'HUB' and is_send").groupBy("part", F.spark_partition_id().alias("task"))
                 .count().collect())
    finally:
        spark.conf.set(coalesce, before)
    assert sum(r["count"] for r in tasks) == 5000
    assert max(r["count"] for r in tasks) < 2000
    assert len({r.task for r in tasks}) > 2
