"""Hub accounts and pass-through bursts on hand-built transfers.

The rows are made up for the test. Account M collects small amounts from
five senders (one of them twice) and passes the money on in one large
transfer in the next window; N collects the same way but spreads the money
over five transfers; P collects but sends only two windows later; Q hears
from four senders only; R sends some money before any arrives. H is a hub: it takes part in most transfers.
"""

from __future__ import annotations

import dataclasses

import pytest

from txnrisk.config import DEFAULT_CONFIG
from txnrisk.plans.patterns import hub_accounts, mule_burst_accounts
from txnrisk.sources.io import TRANSFER_COLUMNS

SCHEMA = ", ".join(f"{n} {t}" for n, t in TRANSFER_COLUMNS)


def transfer(src, dst, amt, day):
    return (src, 1, dst, 1, "N", amt, day, "TWD", "01")


def collect(acct, senders, day, amt=10.0):
    return [transfer(s, acct, amt, day + i % 3) for i, s in enumerate(senders)]


BURST_ROWS = (
    collect("M", ["a", "b", "c", "d", "e", "a"], 3)           # window 3: 5 senders, 60 in
    + [transfer("M", "X", 55.0, 7)]                            # window 6: one 55 out
    + collect("N", ["a", "b", "c", "d", "e"], 3)
    + [transfer("N", "X", 11.0, 4) for _ in range(5)]          # five outflows
    + collect("P", ["a", "b", "c", "d", "e"], 3)
    + [transfer("P", "X", 50.0, 9)]                            # two windows later
    + collect("Q", ["a", "b", "c", "d"], 3)
    + [transfer("Q", "X", 40.0, 4)]                            # four senders only
    + collect("R", ["a", "b", "c", "d", "e"], 13)              # over a multiple of three days
    + [transfer("R", "X", 45.0, 12), transfer("R", "X", 48.0, 17)]   # one sent before any came
    + [transfer("M", None, 1.0, 30)]                           # null receiver, far away
)


@pytest.fixture(scope="module")
def bursts(spark):
    txn = spark.createDataFrame(BURST_ROWS, SCHEMA)
    alerts = spark.createDataFrame([("M",), ("M",), ("Q",)], "acct string")
    return {(r.acct, r.window_start): r for r in mule_burst_accounts(txn, alerts).collect()}


def test_only_the_pass_through_account_is_reported(bursts):
    assert set(bursts) == {("M", 3), ("R", 13)}           # a day earlier or later misses a sender


def test_burst_columns(bursts):
    r = bursts[("M", 3)]
    assert (r.senders, r.in_count, r.in_amt) == (5, 6, 60.0)
    assert (r.out_count, r.out_amt) == (1, 55.0)
    assert r.pass_through == pytest.approx(55.0 / 60.0)
    assert r.is_alert is True


def brute_force_bursts(rows, cfg):
    """Every (account, window) checked by looping over the transfers."""
    width, days = cfg.burst_days, [r[6] for r in rows]
    found = set()
    accounts = {r[2] for r in rows if r[2] is not None}
    for acct in accounts:
        for start in range(min(days) - width, max(days) + 1):
            ins = [r for r in rows if r[2] == acct and start <= r[6] < start + width]
            first = min((r[6] for r in ins), default=start)
            outs = [r for r in rows if r[0] == acct and first <= r[6] < start + 2 * width]
            senders = {r[0] for r in ins}
            in_amt = sum(r[5] for r in ins)
            if (len(senders) >= cfg.burst_min_senders and in_amt > 0
                    and 1 <= len(outs) <= cfg.burst_max_outflows
                    and sum(r[5] for r in outs) >= cfg.burst_pass_share * in_amt
                    and sum(r[5] for r in outs) / len(outs) > in_amt / len(ins)):
                found.add((acct, start))
    return found


@pytest.mark.parametrize("min_senders", [3, 4, 5, 6])
def test_bursts_equal_brute_force(spark, min_senders):
    cfg = dataclasses.replace(DEFAULT_CONFIG, burst_min_senders=min_senders)
    txn = spark.createDataFrame(BURST_ROWS, SCHEMA)
    alerts = spark.createDataFrame([], "acct string")
    got = {(r.acct, r.window_start) for r in mule_burst_accounts(txn, alerts, cfg).collect()}
    assert got == brute_force_bursts(BURST_ROWS, cfg)


HUB_ROWS = (
    [transfer("H", f"p{i}", 1.0, 1) for i in range(6)]
    + [transfer(f"p{i}", "H", 2.0, 2) for i in range(3)]
    + [transfer("H", "p0", 1.0, 3), transfer("H", None, 5.0, 3)]   # repeat and null peer
    + [transfer("u", "v", 9.0, 4)]
)


def test_hub_accounts(spark):
    cfg = dataclasses.replace(DEFAULT_CONFIG, hub_share=0.3)
    txn = spark.createDataFrame(HUB_ROWS, SCHEMA)
    rows = hub_accounts(txn, cfg).collect()
    assert [r.acct for r in rows] == ["H"]
    h = rows[0]
    all_legs = 2 * len(HUB_ROWS) - 1                 # the null receiver has no leg
    assert (h.legs, h.send_count, h.recv_count) == (11, 8, 3)
    assert h.leg_share == pytest.approx(11 / all_legs)
    assert (h.total_send_amt, h.total_recv_amt) == (12.0, 6.0)
    assert (h.unique_to_accts, h.unique_from_accts) == (6, 3)


def test_no_hub_below_the_share(spark):
    cfg = dataclasses.replace(DEFAULT_CONFIG, hub_share=0.9)
    txn = spark.createDataFrame(HUB_ROWS, SCHEMA)
    assert hub_accounts(txn, cfg).count() == 0
