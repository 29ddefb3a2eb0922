"""Searches through the transfer network against plain loops over small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from txnrisk.plans.money_flow import spread_alert_risk, trace_flagged_money

SCHEMA = "from_acct string, from_acct_type int, to_acct string, to_acct_type int, is_self_txn string, " \
         "txn_amt double, txn_date int, currency_type string, channel_type string"


def transfers(spark, rows):
    return spark.createDataFrame([(a, 1, b, 1, "N", amt, day, "TWD", "1") for a, b, amt, day in rows], SCHEMA)


def plain_trace(rows, alerts, days=3):
    """Follow single transfers until no more can be reached."""
    hops = {i: 1 for i, (a, b, _, _) in enumerate(rows) if a in alerts and b not in (None, a)}
    queue = list(hops)
    for i in queue:
        for j, (a, b, _, day) in enumerate(rows):
            if j not in hops and b not in (None, a) and a == rows[i][1] and 0 <= day - rows[i][3] <= days:
                hops[j] = hops[i] + 1
                queue.append(j)
    found = defaultdict(list)
    for i, n in hops.items():
        found[rows[i][1]].append((n, rows[i][3], rows[i][2] or 0))
    return {acct: (min(n for n, *_ in x), min(day for _, day, _ in x), len(x), pytest.approx(sum(a for *_, a in x)))
            for acct, x in found.items() if acct not in alerts}


@pytest.mark.parametrize("seed", [1, 2])
def test_traced_money_equals_plain_search(spark, seed):
    rng = random.Random(seed)
    rows = [(f"n{rng.randrange(40)}", rng.choice([None, *[f"n{i}" for i in range(40)]]), rng.choice([None, 5.0, -2.0]),
             rng.randrange(30)) for _ in range(120)]
    rows += [(f"c{i}", f"c{i + 1}", 1.0, 2 * i) for i in range(12)] + [("c3", "c1", 1.0, 6)]  # a long chain with a loop
    rows += rows[:9]
    alerts = {"n1", "n2", "c0", "absent"}
    table = spark.createDataFrame([(a,) for a in [*alerts, "n1"]], "acct string")
    found = {r.acct: (r.hops, r.first_day, r.traced_count, r.traced_amt)
             for r in trace_flagged_money(transfers(spark, rows), table).collect()}
    assert found == plain_trace(rows, alerts)
    assert found["c12"][0] == 12
    assert trace_flagged_money(transfers(spark, rows), table.where("acct = 'absent'")).collect() == []


@pytest.mark.parametrize("slice_peers", [50_000, 3])
def test_spread_risk_equals_matrix(spark, slice_peers):
    rng = random.Random(7)
    rows = [("hub", f"n{i}", 1.0, 1) for i in range(25)]
    rows += [(f"n{rng.randrange(25)}", rng.choice([None, "hub", f"n{rng.randrange(25)}"]), 1.0, 1) for _ in range(80)]
    alerts = ["n3", "n4", "n3", "absent"]
    names = sorted({x for a, b, *_ in rows if b for x in (a, b)})
    counts = np.zeros((len(names), len(names)))
    for a, b, *_ in rows:
        if b:
            counts[names.index(a), names.index(b)] += 1
            counts[names.index(b), names.index(a)] += 1
    legs = counts.sum(axis=1)
    start = np.isin(names, alerts) / 2
    score = start
    for _ in range(20):
        score = 0.15 * start + 0.85 * counts @ (score / legs)
    table = spark.createDataFrame([(a,) for a in alerts], "acct string")
    found = {r.acct: r for r in spread_alert_risk(transfers(spark, rows), table, slice_peers=slice_peers).collect()}
    assert sorted(found) == names
    assert sum(r.score for r in found.values()) == pytest.approx(1)
    for i, name in enumerate(names):
        assert (found[name].legs, found[name].score) == (legs[i], pytest.approx(score[i]))
        assert found[name].lift == pytest.approx(score[i] / (legs[i] / legs.sum()))
    none = spread_alert_risk(transfers(spark, rows), table.where("acct = 'absent'")).collect()
    assert len(none) == len(names) and all(r.score == r.lift == 0 for r in none)
