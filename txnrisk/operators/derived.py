"""Ratios and differences computed row by row from the filled feature table.

Every ratio adds one to its denominator (so ``avg_txn_amt`` is a smoothed mean,
not a true one); a denominator that is still 0 - possible with negative
amounts - gives 0 instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import smoothed_ratio

c = F.col


def flow_ratios(f: DataFrame) -> DataFrame:
    """Money and counts sent relative to received, and the reverse."""
    return f.withColumns({
        "send_recv_ratio": smoothed_ratio(c("total_send_amt"), c("total_recv_amt")),
        "recv_send_ratio": smoothed_ratio(c("total_recv_amt"), c("total_send_amt")),
        "send_recv_count_ratio": smoothed_ratio(c("send_count"), c("recv_count")),
    })


def flow_totals(f: DataFrame) -> DataFrame:
    """Transfers and money over both sides, smoothed mean amount, net inflow."""
    count = c("send_count") + c("recv_count")
    amount = c("total_send_amt") + c("total_recv_amt")
    return f.withColumns({
        "avg_txn_amt": smoothed_ratio(amount, count),
        "total_txn_count": count,
        "total_txn_amt": amount,
        "net_flow": c("total_recv_amt") - c("total_send_amt"),
    })


def counterparty_concentration(f: DataFrame) -> DataFrame:
    """Distinct peers over both sides (a two-way peer counts twice) and legs per peer."""
    peers = c("unique_to_accts") + c("unique_from_accts")
    return f.withColumns({
        "unique_counterparties": peers,
        "counterparty_concentration": smoothed_ratio(c("send_count") + c("recv_count"), peers),
    })


def activity_trend(f: DataFrame) -> DataFrame:
    """Late-half legs relative to early-half legs, both sides together."""
    return f.withColumn("activity_trend", smoothed_ratio(
        c("late_send_count") + c("late_recv_count"),
        c("early_send_count") + c("early_recv_count")))


def amount_spread(f: DataFrame) -> DataFrame:
    """Interquartile range and full range of amounts per side."""
    return f.withColumns({
        "iqr_send": c("q75_send_amt") - c("q25_send_amt"),
        "iqr_recv": c("q75_recv_amt") - c("q25_recv_amt"),
        "range_send": c("max_send_amt") - c("min_send_amt"),
        "range_recv": c("max_recv_amt") - c("min_recv_amt"),
    })


def alert_ratios(f: DataFrame) -> DataFrame:
    """Shares of legs and money that touch alert accounts, directly or one hop away."""
    count = c("send_count") + c("recv_count")
    amount = c("total_send_amt") + c("total_recv_amt")
    return f.withColumns({
        "alert_send_ratio": smoothed_ratio(c("alert_send_count"), c("send_count")),
        "alert_recv_ratio": smoothed_ratio(c("alert_recv_count"), c("recv_count")),
        "alert_total_ratio": smoothed_ratio(c("alert_send_count") + c("alert_recv_count"), count),
        "alert_amt_ratio": smoothed_ratio(c("alert_send_amt") + c("alert_recv_amt"), amount),
        "indirect_alert_ratio": smoothed_ratio(
            c("indirect_alert_send_count") + c("indirect_alert_recv_count"), count),
    })


def alert_intensity(f: DataFrame) -> DataFrame:
    """Alert legs per distinct alert peer, and the smoothed mean alert amount."""
    legs = c("alert_send_count") + c("alert_recv_count")
    return f.withColumns({
        "alert_concentration": smoothed_ratio(legs, c("unique_alert_to") + c("unique_alert_from")),
        "alert_avg_amt": smoothed_ratio(c("alert_send_amt") + c("alert_recv_amt"), legs),
    })
