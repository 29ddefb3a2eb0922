"""Approximate jobs against brute-force exact answers on the whole table."""

from __future__ import annotations

import bisect

from txnrisk import jobs
from txnrisk.operators.legs import to_legs
from txnrisk.sources.io import load_transfers


def test_approx_distinct_counterparties_within_bounds(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = {r.acct: r for r in jobs.distinct_counterparties(spark, data).collect()}
    approx = {r.acct: r for r in jobs.distinct_counterparties_approx(spark, data).collect()}
    assert exact.keys() == approx.keys()
    within = total = 0
    for acct, e in exact.items():
        a = approx[acct]
        for col in ("unique_to_accts", "unique_from_accts"):
            total += 1
            if e[col] < 100:
                assert abs(a[col] - e[col]) <= 1, (acct, col, e[col], a[col])
            within += abs(a[col] - e[col]) <= 0.05 * max(e[col], 1)
    assert within >= 0.95 * total


def test_approx_quartiles_are_occurring_amounts_of_close_rank(spark, data_root):
    data = f"{data_root}/sf0.01"
    legs = to_legs(load_transfers(spark, f"{data}/transfers.parquet"))
    amounts: dict[tuple[str, bool], list[float]] = {}
    for r in legs.where("amt IS NOT NULL").select("acct", "is_send", "amt").collect():
        amounts.setdefault((r.acct, r.is_send), []).append(r.amt)
    for v in amounts.values():
        v.sort()
    for r in jobs.amount_quantiles_approx(spark, data).collect():
        for side, is_send in (("send", True), ("recv", False)):
            values = amounts.get((r.acct, is_send))
            qs = [r[f"{q}_{side}_amt"] for q in ("q25", "median", "q75")]
            if not values:
                assert qs == [0.0, 0.0, 0.0]
                continue
            assert qs == sorted(qs)
            n = len(values)
            for p, q in zip((0.25, 0.5, 0.75), qs):
                lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
                assert lo < hi, "quartile is not an occurring amount"
                assert lo - 1 <= p * n + 0.01 * n and hi + 1 >= p * n - 0.01 * n
