"""Risk and money followed through the whole transfer network.

Both searches go through the network in passes. What changes from pass to pass
is one narrow row per account (and day); every few passes it is written to the
shared checkpoint folder, so that a lost executor costs little and plans stay
short. The transfers that all passes read stay dealt out on the executors, with
account ids in a short form, so that a pass moves only what has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.graph import alert_set
from txnrisk.operators.legs import account_names, short_id, to_legs
from txnrisk.session import kept_by, reliable_checkpoint, written

c = F.col

FOLLOW_DAYS = 3  # money sent on within so many days counts as the same money
ROUNDS = 20
SPREAD = 0.85  # share of an account's score that comes from its peers
SLICE_PEERS = 50_000  # peers of an account that one task handles at once
_ROUNDS_A_WRITE = 5


def _onward(arrivals: DataFrame, days: int) -> DataFrame:
    """``(acct, day, hops)``: when money that reached an account can leave it again."""
    return (arrivals.select(c("to_acct").alias("acct"), "hops", F.explode(F.sequence(c("day"), c("day") + days)).alias("day"))
            .groupBy("acct", "day").agg(F.min("hops").alias("hops")))


def trace_flagged_money(txn: DataFrame, alerts: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """Accounts that money from alert accounts reached, how soon and how much.

    A chain of transfers starts at an alert account, and each next one leaves
    the receiver of the last within ``days`` days, the same day included. Chains
    may have any length. Transfers without a receiver, or from an account to
    itself, are in none. One row per receiver that is no alert account:
    ``hops`` of the shortest chain, ``first_day``, and number and sum of the
    transfers that end a chain.

    Each pass follows the money one transfer further, from the accounts and
    days that the pass before reached first, until none is new. Accounts are
    told apart by day, so the transfers of a busy one are spread over its days,
    and Spark splits days that are still too large for one task.
    """
    usable = txn.where(c("to_acct").isNotNull() & (c("to_acct") != c("from_acct")))
    edges = kept_by(usable.select(short_id("from_acct").alias("acct"), short_id("to_acct").alias("to_acct"),
                                  c("txn_date").alias("day")).distinct(), "acct", "day")
    flagged = reliable_checkpoint(alert_set(alerts))
    senders = kept_by(edges.select("acct", "day").distinct(), "acct", "day")
    fresh = written(senders.join(flagged.select(short_id("acct").alias("acct")), "acct", "left_semi")
                    .withColumn("hops", F.lit(0)), "reached")
    reached = fresh
    while not fresh.isEmpty():
        arrivals = (edges.join(fresh, ["acct", "day"])
                    .select("to_acct", "day", (c("hops") + 1).alias("hops")).distinct())
        fresh = written(_onward(arrivals, days).join(senders, ["acct", "day"], "left_semi")
                        .join(reached, ["acct", "day"], "left_anti"), "reached")
        reached = reached.unionByName(fresh)
    edges.unpersist()
    senders.unpersist()
    sent = usable.select(short_id("from_acct").alias("_from"), c("txn_date").alias("day"), "to_acct", "txn_amt")
    return (sent.join(reached.withColumnRenamed("acct", "_from"), ["_from", "day"])
            .groupBy(c("to_acct").alias("acct"))
            .agg((F.min("hops") + 1).cast("int").alias("hops"), F.min("day").alias("first_day"),
                 F.count("*").alias("traced_count"), F.coalesce(F.sum("txn_amt"), F.lit(0.0)).alias("traced_amt"))
            .join(flagged, "acct", "left_anti"))


def spread_alert_risk(txn: DataFrame, alerts: DataFrame, rounds: int = ROUNDS, spread: float = SPREAD,
                      slice_peers: int = SLICE_PEERS) -> DataFrame:
    """A graded risk score for every account, spread from the alert accounts along transfers.

    Each round an account gets ``spread`` of its peers' scores, each in
    proportion to the peer's transfers with it, and the rest from the start,
    where the alert accounts share a score of 1. One row per account: ``legs``,
    ``score`` and ``lift``, the score relative to the account's share of all
    legs. Scores sum to 1, or are 0 if no alert account has a transfer.

    An account with many peers is dealt out in slices of about ``slice_peers``
    of them, so that no task gets all transfers of a hub.
    """
    named = to_legs(txn.where(c("to_acct").isNotNull()))
    pairs = written(named.groupBy(short_id("acct").alias("acct"), short_id("peer").alias("peer"))
                    .agg(F.count("*").alias("n")), "pairs")
    flagged = alert_set(alerts).select(short_id("acct").alias("acct"), F.lit(True).alias("flagged"))
    accounts = (pairs.groupBy("acct").agg(F.sum("n").alias("legs"), F.ceil(F.count("*") / slice_peers).alias("slices"))
                .join(flagged, "acct", "left"))
    totals = accounts.agg(F.sum("legs").alias("_all"), F.count("flagged").alias("_flagged"))
    accounts = written(accounts.crossJoin(F.broadcast(totals)).select(
        c("acct").alias("short"), F.monotonically_increasing_id().alias("acct"), "legs", "slices",
        (c("legs") / c("_all")).alias("share"), F.when(c("flagged"), 1 / c("_flagged")).otherwise(0.0).alias("start")),
        "accounts")

    # Pairs are symmetric: what a peer hands to an account is its score times this weight.
    givers = accounts.select(c("short").alias("acct"), c("acct").alias("giver"), "legs", "slices")
    takers = accounts.select(c("short").alias("peer"), c("acct").alias("taker"))
    weights = kept_by(pairs.join(givers, "acct").join(takers, "peer").select(
        "giver", c("taker").alias("acct"), F.pmod(F.xxhash64("taker"), c("slices")).alias("slice"),
        (c("n") / c("legs")).alias("weight")), "giver", "slice")
    base = accounts.select("acct", "slices", (c("start") * (1 - spread)).alias("score"))
    scores = accounts.select("acct", "slices", c("start").alias("score"))
    for number in range(1, rounds + 1):
        givers = scores.where("score > 0").select(
            c("acct").alias("giver"), "score", F.explode(F.sequence(F.lit(0).cast("long"), c("slices") - 1)).alias("slice"))
        handed = (weights.join(givers, ["giver", "slice"])
                  .select("acct", F.lit(None).cast("long").alias("slices"), (spread * c("weight") * c("score")).alias("score")))
        scores = base.unionByName(handed).groupBy("acct").agg(F.max("slices").alias("slices"), F.sum("score").alias("score"))
        if number % _ROUNDS_A_WRITE == 0 or number == rounds:
            scores = written(scores, "scores")
    weights.unpersist()
    names = account_names(named).withColumnRenamed("acct", "short")
    return accounts.join(scores.select("acct", "score"), "acct").join(names, "short").select(
        c("name").alias("acct"), "legs", "score", (c("score") / c("share")).alias("lift"))
