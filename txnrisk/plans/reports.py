"""Reports around the scoring job: data-quality checks and exposure profiles.

* ``unscored_targets`` / ``unmatched_alert_accounts`` / ``multi_type_accounts``
  explain rows that get a null label, add nothing, or appear twice.
* ``leakage_check`` measures how far alert-derived features give the label away.
* ``target_exposure_report`` and ``flagged_neighbourhood`` profile accounts
  against the alert graph; ``alert_money_leaders`` ranks accounts by the share
  of their money that moves to and from alert accounts.

All membership tests are joins against distinct account tables, which are
pre-aggregated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.columns import smoothed_ratio
from txnrisk.operators.aggregates import account_aggregates
from txnrisk.operators.graph import (
    ALERT, FIRST_HOP, alert_peers, alert_set, first_hop_accounts, flag_peers, peer_kinds,
)
from txnrisk.operators.legs import to_legs

c = F.col


def transfer_accounts(txn: DataFrame) -> DataFrame:
    """Distinct non-null account ids seen at either end of a transfer."""
    return to_legs(txn).select("acct").distinct()


def unscored_targets(txn: DataFrame, targets: DataFrame) -> DataFrame:
    """Target rows (repeats kept) whose account appears in no transfer."""
    return targets.select("acct").join(transfer_accounts(txn), "acct", "left_anti")


def unmatched_alert_accounts(txn: DataFrame, alerts: DataFrame) -> DataFrame:
    """Distinct alert ids that match no transfer account exactly.

    ``case_match`` tells whether some transfer account equals the id once
    both are lower-cased (an id written in another case).
    """
    seen = transfer_accounts(txn)
    lowered = seen.select(F.lower("acct").alias("_low")).distinct().withColumn("_hit", F.lit(True))
    return (alert_set(alerts).join(seen, "acct", "left_anti")
            .withColumn("_low", F.lower("acct"))
            .join(lowered, "_low", "left")
            .select("acct", F.coalesce(c("_hit"), F.lit(False)).alias("case_match")))


def multi_type_accounts(txn: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts seen with two or more type codes (null is a code of its own)."""
    per_code = to_legs(txn).groupBy("acct", "acct_type").agg(F.count(F.lit(1)).alias("legs"))
    home = c("acct_type").eqNullSafe(F.lit(config.home_type))
    return (per_code.groupBy("acct")
            .agg(F.count(F.lit(1)).alias("type_codes"),
                 F.coalesce(F.sum(F.when(home, c("legs"))), F.lit(0)).cast("bigint")
                 .alias("home_legs"),
                 F.coalesce(F.sum(F.when(~home, c("legs"))), F.lit(0)).cast("bigint")
                 .alias("other_legs"))
            .where(c("type_codes") >= 2))


def leakage_check(txn: DataFrame, alerts: DataFrame, targets: DataFrame,
                  config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per training label: accounts, and how many have every leg touching the
    alert neighbourhood (an alert or first-hop peer).

    A share near 1 for positives and near 0 for negatives means the
    alert-derived features alone separate the classes on the training data.
    """
    legs = to_legs(txn)
    kinds = peer_kinds(legs, alerts)
    per_acct = (flag_peers(legs, kinds).groupBy("acct")
                .agg(F.count(F.lit(1)).alias("legs"),
                     F.count_if(c("peer_kind").isNotNull()).alias("exposed"),
                     F.max((c("acct_type") == config.home_type)).alias("home")))
    flagged = alert_set(alerts).withColumn("_alert", F.lit(1))
    training = (per_acct.where(c("home"))
                .join(targets.select("acct"), "acct", "left_anti")
                .join(flagged, "acct", "left")
                .withColumn("label", F.coalesce(c("_alert"), F.lit(0)).cast("int")))
    return (training.groupBy("label")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(c("exposed") == c("legs")).alias("covered"))
            .withColumn("covered_share",
                        F.try_divide(c("covered").cast("double"), c("accounts").cast("double"))))


def target_exposure_report(txn: DataFrame, alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """Per distinct target: all legs, alert legs, first-hop legs and its own membership."""
    legs = to_legs(txn)
    kinds = peer_kinds(legs, alerts)
    wanted = targets.select("acct").distinct()
    counts = (flag_peers(legs.join(wanted, "acct", "left_semi"), kinds)
              .groupBy("acct")
              .agg(F.count(F.lit(1)).alias("total_legs"),
                   F.count_if(c("peer_kind") == ALERT).alias("alert_legs"),
                   F.count_if(c("peer_kind") == FIRST_HOP).alias("indirect_legs")))
    own = kinds.select(c("peer").alias("acct"), c("peer_kind").alias("own_kind"))
    return (wanted.join(counts, "acct", "left").join(own, "acct", "left")
            .select("acct",
                    *[F.coalesce(c(x), F.lit(0)).cast("bigint").alias(x)
                      for x in ("total_legs", "alert_legs", "indirect_legs")],
                    F.coalesce(c("own_kind") == ALERT, F.lit(False)).alias("is_alert"),
                    F.coalesce(c("own_kind") == FIRST_HOP, F.lit(False)).alias("is_first_hop")))


def flagged_neighbourhood(txn: DataFrame, alerts: DataFrame) -> DataFrame:
    """Profile of each first-hop account: legs, alert legs, alert peers, alert money."""
    legs = to_legs(txn)
    hop = first_hop_accounts(legs, alerts)
    near = flag_peers(legs.join(hop, "acct", "left_semi"), alert_peers(alerts))
    hit = c("peer_kind") == ALERT
    counts = near.groupBy("acct").agg(
        F.count(F.lit(1)).alias("total_legs"),
        F.count_if(hit).alias("alert_legs"),
        F.coalesce(F.sum(F.when(hit, c("amt"))), F.lit(0.0)).alias("alert_amt"))
    peers = (near.where(hit).select("acct", "peer").distinct()
             .groupBy("acct").agg(F.count(F.lit(1)).alias("alert_peers")))
    return (hop.join(counts, "acct", "left").join(peers, "acct", "left")
            .select("acct",
                    F.coalesce(c("total_legs"), F.lit(0)).cast("bigint").alias("total_legs"),
                    F.coalesce(c("alert_legs"), F.lit(0)).cast("bigint").alias("alert_legs"),
                    F.coalesce(c("alert_peers"), F.lit(0)).cast("bigint").alias("alert_peers"),
                    F.coalesce(c("alert_amt"), F.lit(0.0)).alias("alert_amt")))


def alert_money_leaders(txn: DataFrame, alerts: DataFrame,
                        config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The accounts with the largest share of money moved with alert accounts.

    ``alert_amt_ratio`` = alert money / (all money + 1); the top
    ``config.leaders`` rows, ties by account id. The ranking keeps a running
    top-k per partition, so only k rows per partition are merged.
    """
    table = account_aggregates(to_legs(txn), ["totals", "alert"], kinds=alert_peers(alerts))
    ranked = table.select(
        "acct", "total_send_amt", "total_recv_amt", "alert_send_amt", "alert_recv_amt",
        smoothed_ratio(c("alert_send_amt") + c("alert_recv_amt"),
                       c("total_send_amt") + c("total_recv_amt")).alias("alert_amt_ratio"))
    return ranked.orderBy(F.desc("alert_amt_ratio"), F.asc("acct")).limit(config.leaders)
