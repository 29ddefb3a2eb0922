"""Exposure to known alert accounts through the transfer graph.

Accounts are vertices and transfers are edges; exposure looks at most one hop
beyond the alert accounts and ignores time. Membership is always a join
(semi, anti or a flag join) and never a list collected to the driver, so the
alert and first-hop sets may be as large as the account table. Spark measures
each side at run time and broadcasts only sides under its size threshold.

Note on labels: every peer of an alert account is, by construction, an alert
or first-hop account. For an alert account used as a training positive, the
direct plus indirect alert counts therefore equal its total count: the
alert-derived features partly encode the label. Keep the feature seeds and the
training labels as separate lists when measuring accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Peer kinds attached to legs by ``flag_peers``.
ALERT = 1
FIRST_HOP = 2


def alert_set(alerts: DataFrame) -> DataFrame:
    """Distinct non-null alert account ids, matched exactly as written."""
    return alerts.select("acct").where(F.col("acct").isNotNull()).distinct()


def first_hop_accounts(edges: DataFrame, alerts: DataFrame) -> DataFrame:
    """Accounts one transfer away from an alert account, alert accounts excluded.

    ``edges`` holds ``(acct, peer)`` pairs from both ends of each transfer
    (legs, or their distinct pairs). The result has one row per account.
    """
    flagged = alert_set(alerts)
    return (edges.select("acct", "peer")
            .where(F.col("peer").isNotNull())
            .join(flagged, "acct", "left_semi")
            .select(F.col("peer").alias("acct"))
            .distinct()
            .join(flagged, "acct", "left_anti"))


def peer_kinds(edges: DataFrame, alerts: DataFrame) -> DataFrame:
    """``(peer, peer_kind)``: 1 for alert accounts, 2 for first-hop accounts.

    The two sets are disjoint, so one flag join marks both kinds of leg.
    """
    flagged = alert_set(alerts)
    hop = first_hop_accounts(edges, alerts)
    return (flagged.select(F.col("acct").alias("peer"), F.lit(ALERT).alias("peer_kind"))
            .unionByName(hop.select(F.col("acct").alias("peer"),
                                    F.lit(FIRST_HOP).alias("peer_kind"))))


def alert_peers(alerts: DataFrame) -> DataFrame:
    """``(peer, peer_kind)`` for alert accounts only (no first-hop search)."""
    return alert_set(alerts).select(F.col("acct").alias("peer"), F.lit(ALERT).alias("peer_kind"))


def flag_peers(legs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Add ``peer_kind`` (null when the peer is neither alert nor first-hop)."""
    return legs.join(kinds, "peer", "left")


def kind_days(edges: DataFrame, flags: DataFrame) -> DataFrame:
    """``(peer, flag_day, hop_day)``: from which days on an account is of either kind.

    ``edges`` holds ``(acct, peer, day)``, ``flags`` one ``(acct, flag_day)`` per
    account. An account is one hop away from the first day on which it has had a
    transfer with an account that was flagged by then.
    """
    hops = (edges.select("acct", "peer", "day").where(F.col("peer").isNotNull()).join(flags, "acct")
            .groupBy("peer").agg(F.min(F.greatest("day", "flag_day")).alias("hop_day")))
    return flags.select(F.col("acct").alias("peer"), "flag_day").join(hops, "peer", "full")


def with_kind_on(rows: DataFrame, day: int) -> DataFrame:
    """Put ``peer_kind`` as of the end of ``day`` in place of the columns of :func:`kind_days`."""
    kind = F.when(F.col("flag_day") <= day, F.lit(ALERT)).when(F.col("hop_day") <= day, F.lit(FIRST_HOP))
    return rows.withColumn("peer_kind", kind).drop("flag_day", "hop_day")
