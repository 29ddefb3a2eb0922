"""Readers, the prediction writer and run comparison on hand-made files.

All ids and labels here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from txnrisk import jobs
from txnrisk.operators import compare
from txnrisk.plans.features import account_features
from txnrisk.sources.io import (
    TableSet, load_predictions, load_transfers, read_written_predictions, write_predictions,
)

NEW_RUN = "acct,label\na,1.0\nb,0.0\nc,1.0\nd,0.0\ne,\nf,1.0\n"
OLD_RUN = "acct,label\na,1\nb,0\nc,0\nd,1\ne,\ng,0\n"


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture(scope="module")
def runs(spark):
    folder = tempfile.mkdtemp(prefix="txnrisk-runs-")
    new = load_predictions(spark, _write(folder, "new.csv", NEW_RUN))
    old = load_predictions(spark, _write(folder, "old", OLD_RUN), fmt="csv")
    return new, old


def test_labels_read_from_decimals_and_integers(runs):
    new, old = runs
    assert dict(map(tuple, new.collect())) == {"a": 1, "b": 0, "c": 1, "d": 0, "e": None, "f": 1}
    assert dict(map(tuple, old.collect()))["d"] == 1


def test_label_distribution(runs):
    new, old = runs
    n = compare.label_distribution(new).first()
    o = compare.label_distribution(old).first()
    assert (n.rows, n.ones, n.zeros) == (6, 3, 2) and n.mean == pytest.approx(0.6)
    assert (o.rows, o.ones, o.zeros) == (6, 2, 3) and o.mean == pytest.approx(0.4)


def test_pairs_agreement_and_flips(runs):
    new, old = runs
    pairs = compare.pair_predictions(new, old).collect()
    assert sorted(r.acct for r in pairs) == ["a", "b", "c", "d", "e"]
    agree = compare.prediction_agreement(new, old).first()
    assert (agree.paired_rows, agree.same_count, agree.diff_count) == (5, 2, 3)
    assert agree.same_share == pytest.approx(0.4) and agree.diff_share == pytest.approx(0.6)
    flips = compare.prediction_flips(new, old).first()
    assert (flips.old0_new1, flips.old1_new0) == (1, 1)


def test_repeated_accounts_multiply_pairs_without_materialising(spark):
    new = spark.createDataFrame([("x", 1)] * 3 + [("y", None)], "acct string, label int")
    old = spark.createDataFrame([("x", 0)] * 4 + [("y", None)], "acct string, label int")
    row = compare.comparison_counts(new, old).first()
    assert (row.paired_rows, row.same_count, row.old0_new1) == (13, 0, 12)
    assert compare.pair_predictions(new, old).count() == 13


def test_nothing_paired_gives_null_shares(spark):
    new = spark.createDataFrame([("x", 1)], "acct string, label int")
    old = spark.createDataFrame([("y", 1)], "acct string, label int")
    row = compare.prediction_agreement(new, old).first()
    assert row.paired_rows == 0 and row.same_share is None and row.diff_share is None


def test_write_round_trip_replaces_earlier_output(spark, runs):
    new, _ = runs
    out = os.path.join(tempfile.mkdtemp(prefix="txnrisk-out-"), "pred")
    write_predictions(new.limit(2), out)
    write_predictions(new, out)
    back = read_written_predictions(spark, out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "acct,label"


def test_csv_columns_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="txnrisk-csv-")
    plain = _write(folder, "a.csv",
                   "from_acct,from_acct_type,to_acct,to_acct_type,is_self_txn,txn_amt,txn_date,"
                   "currency_type,channel_type\nA,1,B,1,N,10,1,TWD,01\nB,2,A,1,Y,,3,,\n")
    shuffled = _write(folder, "b.csv",
                      "txn_time,channel_type,txn_date,to_acct,txn_amt,from_acct,currency_type,"
                      "is_self_txn,to_acct_type,from_acct_type\n"
                      "10:00:00,01,1,B,10,A,TWD,N,1,1\n11:00:00,,3,A,,B,,Y,1,2\n")
    a = load_transfers(spark, plain)
    b = load_transfers(spark, shuffled)
    assert a.schema == b.schema
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert sorted(account_features(a).collect()) == sorted(account_features(b).collect())


def test_unreadable_values_become_null(spark):
    folder = tempfile.mkdtemp(prefix="txnrisk-csv-")
    path = _write(folder, "t.csv",
                  "from_acct,from_acct_type,to_acct,to_acct_type,is_self_txn,txn_amt,txn_date,"
                  "currency_type,channel_type\nA,x,B,1,N,abc,day,twd,99\n")
    r = load_transfers(spark, path).first()
    assert r.from_acct_type is None and r.txn_amt is None and r.txn_date is None
    assert r.currency_type == "twd" and r.channel_type == "99"


def test_ids_and_labels_survive_writing(spark, tmp_path):
    rows = [(" lead", 1), ("trail ", 0), ("", None), (None, 1), ("a,\"b\"", 0), ("same", 1), ("same", 1)]
    write_predictions(spark.createDataFrame(rows, "acct string, label int"), f"{tmp_path}/run")
    found = [tuple(r) for r in read_written_predictions(spark, f"{tmp_path}/run").collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)


def test_whole_numbers_with_decimals_in_csv(spark, tmp_path):
    header = "txn_date,from_acct,to_acct,from_acct_type,to_acct_type,is_self_txn,txn_amt,currency_type,channel_type"
    days = ["3", "3.0", "3.5", "x", ""]
    (tmp_path / "transfers.csv").write_text(header + "\n" + "".join(f"{d},a,b,1.0,2,N,1.5,TWD,1\n" for d in days))
    found = load_transfers(spark, f"{tmp_path}/transfers.csv").collect()
    assert [r.txn_date for r in found] == [3, 3, None, None, None]
    assert {(r.from_acct_type, r.to_acct_type) for r in found} == {(1, 2)}


def test_clean_transfers_are_written_by_day(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    rows = jobs.clean_transfers(spark, source, f"{tmp_path}/clean")
    assert rows.agg({"copies": "sum"}).first()[0] == TableSet(spark, source).transfers().count()
    usable = spark.read.parquet(f"{tmp_path}/clean/transfers")
    quarantine = spark.read.parquet(f"{tmp_path}/clean/quarantine")
    assert usable.where("to_acct is null or txn_amt is null").count() == 0
    assert {r.reason for r in quarantine.collect()} == {"no receiver", "no amount"}
    assert usable.count() + quarantine.count() == rows.count()
    days = {r.txn_date for r in usable.select("txn_date").distinct().collect()}
    assert {f.name for f in (tmp_path / "clean/transfers").glob("txn_date=*")} == {f"txn_date={d}" for d in days}
