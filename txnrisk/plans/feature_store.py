"""The account feature table, kept up to date while deliveries of transfers arrive.

Each delivery is summed up once, into five small tables whose rows can be
merged with those of other deliveries in any order: totals per account and
side, per day, per peer, per amount, and per currency, channel and type code.
They hold account ids in a short form; one more table tells the ids as written.
All 87 features follow from the merged sums, so old transfers are never read
again. Features that depend on the whole data set, like day bounds and the
alert neighbourhood, are worked out from the sums each time, and so change for
accounts that a delivery does not mention too.

A delivery is known by a digest of its rows. Its sums count once a last, small
file names them; what a failed attempt left behind is never read. One job at a
time may add to a store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.columns import differs_or_null, fill_zero, ratio
from txnrisk.operators import quantiles
from txnrisk.operators.aggregates import FAMILY_COLUMNS
from txnrisk.operators.graph import ALERT, FIRST_HOP, flag_peers, peer_kinds
from txnrisk.operators.legs import SIDES, account_names, short_id, side, to_legs, with_short_ids
from txnrisk.plans.features import with_derived
from txnrisk.session import written

c = F.col
_SIDE = ["acct", "is_send"]
_CURRENCY, _CHANNEL, _TYPE = "currency", "channel", "type"


def summaries(legs: DataFrame) -> dict[str, DataFrame]:
    """The mergeable sums of some transfers' legs, by table name."""
    n, amt = F.count("*").alias("n"), F.sum("amt").alias("amt")
    flagged = c("is_send") & (c("self_flag") == "Y")
    spread, size = F.var_pop("amt") * F.count("amt"), F.count("amt").cast("double")
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value")) for kind, value in (
        (_CURRENCY, c("currency")), (_CHANNEL, c("channel")), (_TYPE, c("acct_type")))])
    return {
        "sides": legs.groupBy(*_SIDE).agg(
            F.count("amt").alias("size"), F.avg("amt").alias("mean"), spread.alias("square"),
            F.when(spread > 0, F.skewness("amt") * F.pow(spread, 1.5) / F.sqrt(size)).otherwise(0.0).alias("cube"),
            F.min("amt").alias("low"), F.max("amt").alias("high"), amt,
            F.count_if(flagged).alias("self_n"), F.sum(F.when(flagged, c("amt"))).alias("self_amt")),
        "days": legs.groupBy(*_SIDE, "day").agg(n, amt),
        "peers": legs.groupBy(*_SIDE, "peer").agg(n, F.count("amt").alias("size"), amt, F.max("amt").alias("high")),
        "amounts": quantiles.amount_counts(legs),
        "values": legs.select(*_SIDE, "amt", F.inline(values)).groupBy(*_SIDE, "kind", "value").agg(n, amt),
    }


def _by_side(table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per account from one per side; ``{}`` in a name stands for the side."""
    return table.groupBy("acct").agg(*[
        F.max(F.when(side(d), value)).alias(name.format(d)) for name, value in columns.items() for d in SIDES])


def _amount_features(sides: DataFrame) -> DataFrame:
    """Sums, extremes and moments of amounts; central moments are moved to the common mean first."""
    group = Window.partitionBy(*_SIDE)
    mean = F.try_divide(F.sum(c("size") * c("mean")).over(group), F.sum("size").over(group).cast("double"))
    off = c("mean") - c("all_mean")
    merged = (sides.withColumn("all_mean", mean).groupBy(*_SIDE).agg(
        F.sum("size").cast("double").alias("n"), F.max("all_mean").alias("mean"),
        F.sum(c("square") + c("size") * off * off).alias("square"),
        F.sum(c("cube") + 3 * off * c("square") + c("size") * off * off * off).alias("cube"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("amt").alias("amt"),
        F.sum("self_n").alias("self_n"), F.sum("self_amt").alias("self_amt")))
    n, std = c("n"), F.sqrt(F.try_divide(c("square"), c("n") - 1))
    skew = F.try_divide(F.sqrt(n) * c("cube") * F.sqrt(n * (n - 1)), F.pow(c("square"), 1.5) * (n - 2))
    table = _by_side(merged, {
        "max_{}_amt": c("high"), "min_{}_amt": c("low"), "avg_{}_amt": c("mean"), "std_{}_amt": F.when(n >= 2, std),
        "total_{}_amt": c("amt"), "cv_{}_amt": F.when(n >= 2, ratio(std, c("mean") + 1)),
        "skew_{}_amt": F.when((n >= 3) & (c("high") > c("low")), skew), "self_n_{}": c("self_n"), "self_amt_{}": c("self_amt")})
    return table.withColumnsRenamed({"self_n_send": "self_txn_count", "self_amt_send": "self_txn_amt"})


def _day_features(days: DataFrame, config: RiskConfig) -> DataFrame:
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    middle = c("lo") + (c("hi") - c("lo")) / F.lit(2.0)
    recent, early, late = c("day") > c("hi") - config.recent_days, c("day") <= middle, c("day") > middle
    span = F.max("day") - F.min("day")
    merged = days.crossJoin(F.broadcast(bounds)).groupBy(*_SIDE).agg(
        F.sum("n").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"), span.alias("span"),
        F.sum(F.when(recent, c("n"))).alias("recent"), F.sum(F.when(recent, c("amt"))).alias("recent_amt"),
        F.sum(F.when(early, c("n"))).alias("early"), F.sum(F.when(late, c("n"))).alias("late"))
    return _by_side(merged, {
        "{}_count": c("n"), "first_date_{}": c("first"), "last_date_{}": c("last"), "date_span_{}": c("span"),
        "avg_daily_{}_freq": ratio(c("n"), c("span") + 1), "recent_{}_count": c("recent"), "recent_{}_amt": c("recent_amt"),
        "early_{}_count": c("early"), "late_{}_count": c("late")})


def _peer_features(peers: DataFrame, alerts: DataFrame) -> DataFrame:
    merged = peers.groupBy(*_SIDE, "peer").agg(*[F.sum(x).alias(x) for x in ("n", "size", "amt")], F.max("high").alias("high"))
    near, hop = c("peer_kind") == ALERT, c("peer_kind") == FIRST_HOP
    pick = lambda cond, column: F.sum(F.when(cond, c(column)))
    table = flag_peers(merged, peer_kinds(merged, alerts)).groupBy(*_SIDE).agg(
        F.count("peer").alias("peers"), F.count_if(near).alias("alert_peers"),
        pick(near, "n").alias("alert_n"), pick(near, "amt").alias("alert_amt"),
        ratio(pick(near, "amt"), pick(near, "size")).alias("alert_avg"), F.max(F.when(near, c("high"))).alias("alert_max"),
        pick(hop, "n").alias("hop_n"), pick(hop, "amt").alias("hop_amt"))
    table = _by_side(table, {
        "peers_{}": c("peers"), "alert_peers_{}": c("alert_peers"), "alert_{}_count": c("alert_n"),
        "alert_{}_amt": c("alert_amt"), "alert_{}_avg": c("alert_avg"), "alert_{}_max": c("alert_max"),
        "indirect_alert_{}_count": c("hop_n"), "indirect_alert_{}_amt": c("hop_amt")})
    return table.withColumnsRenamed({
        "peers_send": "unique_to_accts", "peers_recv": "unique_from_accts",
        "alert_peers_send": "unique_alert_to", "alert_peers_recv": "unique_alert_from"})


def _value_features(values: DataFrame, config: RiskConfig) -> DataFrame:
    merged = values.where(c("kind") != _TYPE).groupBy(*_SIDE, "kind", "value").agg(F.sum("n").alias("n"), F.sum("amt").alias("amt"))
    foreign = (c("kind") == _CURRENCY) & differs_or_null(c("value"), config.home_currency)
    known = c("value").isNotNull()
    return _by_side(merged.groupBy(*_SIDE).agg(
        F.sum(F.when(foreign, c("n"))).alias("foreign"), F.sum(F.when(foreign, c("amt"))).alias("foreign_amt"),
        F.count_if(known & (c("kind") == _CURRENCY)).alias("currencies"),
        F.count_if(known & (c("kind") == _CHANNEL)).alias("channels")), {
        "foreign_curr_{}_count": c("foreign"), "foreign_curr_{}_amt": c("foreign_amt"),
        "currency_diversity_{}": c("currencies"), "channel_diversity_{}": c("channels")})


class FeatureStore:
    """Sums of all deliveries taken in so far, in a folder of their own."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def deliveries(self) -> dict[str, str]:
        """Digest and folder name of every delivery taken in."""
        try:
            found = self.spark.read.schema("digest string, folder string").parquet(f"{self.path}/deliveries")
            return {r.digest: r.folder for r in found.collect()}
        except AnalysisException:  # nothing has been taken in yet
            return {}

    def add(self, txn: DataFrame) -> bool:
        """Take in one delivery of transfers; False if the very same rows came before, or none."""
        row = F.xxhash64(*txn.columns)
        told = txn.agg(F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first()
        digest = "-".join(map(str, told))
        if not told[0] or digest in self.deliveries():
            return False
        folder = uuid.uuid4().hex
        named = to_legs(txn)
        # Brought together by account, most legs are summed up before they are shuffled again.
        legs = written(with_short_ids(named).hint("rebalance", "acct"), "legs")
        for name, table in (summaries(legs) | {"names": account_names(named)}).items():
            table.write.parquet(f"{self.path}/{name}/{folder}")
        done = self.spark.createDataFrame([(digest, folder)], "digest string, folder string")
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/deliveries")
        return True

    def features(self, alerts: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
        """The feature table over all deliveries, as :func:`~txnrisk.plans.features.account_features` gives it."""
        folders = list(self.deliveries().values())
        if not folders:
            raise ValueError(f"no delivery has been taken in at {self.path}")
        tables = {name: self.spark.read.parquet(*[f"{self.path}/{name}/{folder}" for folder in folders])
                  for name in ("sides", "days", "peers", "amounts", "values", "names")}
        alerts = alerts.select(short_id("acct").alias("acct"))
        amounts = tables["amounts"].groupBy(*_SIDE, "amt").agg(F.sum("cnt").alias("cnt"))
        parts = [_day_features(tables["days"], config), _peer_features(tables["peers"], alerts),
                 _value_features(tables["values"], config),
                 quantiles.quartile_columns(quantiles.quartiles_of_counts(amounts))]
        table = _amount_features(tables["sides"])
        for part in parts:
            table = table.join(part, "acct", "left")
        types = (tables["values"].where(c("kind") == _TYPE)
                 .select("acct", c("value").cast("int").alias("acct_type")).distinct())
        columns = [fill_zero(c(name), kind).alias(name) for family in FAMILY_COLUMNS.values() for name, kind in family]
        table = table.select("acct", *columns).join(types, "acct").join(tables["names"].distinct(), "acct")
        return with_derived(table.withColumn("acct", c("name")), with_alerts=True)
