"""Hand-sized transfers with known answers for the tricky semantics.

The rows are made up for the test: ten transfers among accounts A-F, S and T
with a repeated transfer, a self-payment, a null currency, a null amount and
an account seen with two type codes.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from txnrisk.functions.columns import unbiased_skew
from txnrisk.operators import aggregates as agg
from txnrisk.operators import dataset
from txnrisk.operators.graph import alert_peers, first_hop_accounts, peer_kinds
from txnrisk.operators.legs import date_bounds, to_legs
from txnrisk.plans.detect import prepare_training
from txnrisk.plans.features import account_features, model_inputs
from txnrisk.sources.io import TRANSFER_COLUMNS, TableSet

SCHEMA = ", ".join(f"{n} {t}" for n, t in TRANSFER_COLUMNS)
ROWS = [
    ("A", 1, "B", 1, "N", 10.0, 1, "TWD", "01"),
    ("A", 1, "B", 1, "N", 20.0, 51, "TWD", "02"),
    ("A", 1, "C", 2, "N", 90.0, 101, "USD", "01"),
    ("B", 1, "S", 1, "N", 50.0, 71, "TWD", "01"),
    ("B", 1, "A", 1, "UNK", 30.0, 72, None, None),
    ("S", 1, "D", 1, "N", 5.0, 80, "TWD", "03"),
    ("S", 1, "D", 1, "N", 5.0, 80, "TWD", "03"),
    ("S", 1, "T", 1, "N", 5.0, 80, "TWD", "03"),
    ("E", 1, "E", 1, "Y", 7.0, 52, "TWD", "UNK"),
    ("F", 1, "C", 1, "N", None, 10, "TWD", "01"),
]


@pytest.fixture(scope="module")
def txn(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def alerts(spark):
    return spark.createDataFrame([("S",), ("S",), ("T",), ("Y",)], "acct string")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([("Z",), ("C",), ("A",)], "acct string")


@pytest.fixture(scope="module")
def features(txn, alerts):
    return {(r.acct, r.acct_type): r for r in account_features(txn, alerts).collect()}


def row(features, acct):
    return next(r for (a, _), r in features.items() if a == acct)


def test_amount_distribution_of_a(features):
    a = row(features, "A")
    assert a.avg_send_amt == pytest.approx(40.0)
    assert a.std_send_amt == pytest.approx(43.588989, abs=1e-6)
    assert (a.q25_send_amt, a.median_send_amt, a.q75_send_amt) == (15.0, 20.0, 55.0)
    assert a.skew_send_amt == pytest.approx(1.630059, abs=1e-6)
    assert a.cv_send_amt == pytest.approx(1.063146, abs=1e-6)


def test_skew_is_zero_below_three_values_or_when_constant(features):
    assert row(features, "B").skew_send_amt == 0.0
    assert row(features, "S").skew_send_amt == 0.0


def test_null_currency_is_foreign_but_not_a_currency(features):
    b = row(features, "B")
    assert b.foreign_curr_send_count == 1
    assert b.currency_diversity_send == 1


def test_missing_side_is_zero(features):
    d = row(features, "D")
    assert d.send_count == 0 and d.total_send_amt == 0.0 and d.min_send_amt == 0.0
    assert d.first_date_send == 0 and d.avg_daily_send_freq == 0.0


def test_null_amount_counts_but_is_skipped_by_statistics(features):
    c = row(features, "C")
    assert c.recv_count == 2
    assert c.avg_recv_amt == 90.0 and c.std_recv_amt == 0.0


def test_time_cuts_use_whole_table_bounds(features):
    a, b = row(features, "A"), row(features, "B")
    assert (a.early_send_count, a.late_send_count) == (2, 1)
    assert b.recent_send_count == 1


def test_repeated_alert_counts_once(features):
    assert row(features, "D").alert_recv_count == 2


def test_first_hop_set(txn, alerts):
    hop = {r.acct for r in first_hop_accounts(to_legs(txn), alerts).collect()}
    assert hop == {"B", "D"}


def test_indirect_exposure_of_alert_and_plain_accounts(features):
    assert row(features, "A").indirect_alert_send_count == 2
    s = row(features, "S")
    assert s.indirect_alert_send_count == 2
    direct = s.alert_send_count + s.alert_recv_count
    indirect = s.indirect_alert_send_count + s.indirect_alert_recv_count
    assert (direct, indirect, s.total_txn_count) == (1, 3, 4)


def test_two_type_codes_give_two_rows(features):
    assert len(features) == 9
    assert {t for (a, t) in features if a == "C"} == {1, 2}


def test_self_payment_counts_on_both_sides(features):
    e = row(features, "E")
    assert e.self_txn_count == 1 and e.total_txn_count == 2
    assert e.unique_counterparties == 2
    assert e.avg_txn_amt == pytest.approx(4.666667, abs=1e-6)


def test_feature_table_shapes(txn, alerts, spark):
    assert len(account_features(txn, alerts).columns) == 87
    assert len(account_features(txn).columns) == 66
    assert len(model_inputs()) == 85


def test_split_labels_and_weights(txn, alerts, targets):
    types = dataset.account_types(to_legs(txn))
    train = prepare_training(types, alerts, targets).collect()
    got = {(r.acct, r.label, r.weight) for r in train}
    assert got == {("B", 0, 0.75), ("D", 0, 0.75), ("E", 0, 0.75), ("F", 0, 0.75),
                   ("S", 1, 1.5), ("T", 1, 1.5)}
    score = sorted(r.acct for r in dataset.scoring_set(types, targets).collect())
    assert score == ["A", "C", "C"]


def test_negative_amount_gives_zero_ratio_not_error(spark):
    one = spark.createDataFrame([("P", 1, "Q", 1, "N", -1.0, 5, "TWD", "01")], SCHEMA)
    p = account_features(one).where("acct = 'P'").first()
    assert p.send_recv_ratio == -1.0
    q = account_features(one).where("acct = 'Q'").first()
    assert q.recv_send_ratio == -1.0 and q.avg_txn_amt == -0.5
    assert p.recv_send_ratio == 0.0


def test_standalone_operators_agree_with_feature_table(txn, alerts, features):
    legs = to_legs(txn)
    kinds = peer_kinds(legs, alerts)
    parts = [agg.amount_stats(legs), agg.amount_quantiles(legs), agg.distinct_counterparties(legs),
             agg.recent_activity(legs, date_bounds(txn)), agg.indirect_exposure(legs, kinds),
             agg.alert_counterparties(legs, alert_peers(alerts))]
    for part in parts:
        for r in part.collect():
            full = row(features, r.acct)
            for name in part.columns[1:]:
                assert r[name] == pytest.approx(full[name]), (r.acct, name)


def test_equal_amounts_in_several_partitions_have_no_skew(spark):
    rows = [(f"acct{i % 50}", 0.1 * (i % 50) + 0.7) for i in range(550)]
    table = spark.createDataFrame(rows, "acct string, amt double").repartition(7)
    found = table.groupBy("acct").agg(unbiased_skew(F.col("amt")).alias("skew")).collect()
    assert {r["skew"] for r in found} == {0.0}


def test_feature_plan_aggregates_without_objects(spark, data_root):
    """Object aggregation falls back to sorting once a task holds more than a few accounts."""
    t = TableSet(spark, f"{data_root}/sf0.001")
    df = account_features(t.transfers(), t.alerts())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan
    day = t.transfers().where("txn_date > 3")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(txn_date,3)" in day


def test_feature_table_sums_up_gathered_legs(spark, data_root):
    t = TableSet(spark, f"{data_root}/sf0.001")
    files = account_features(t.transfers(), t.alerts()).inputFiles()
    assert any("/legs-" in path for path in files)
