"""The per-account feature table: every feature family from legs that are gathered once.

Plan shape (the number of shuffles does not grow with the number of features):

1. One scan of the transfers turns each row into two legs (generator, no union),
   with account ids in a shorter form.
2. Alert and first-hop accounts form one ``(peer, peer_kind)`` table joined
   once onto the legs. Spark broadcasts it when it measures it small and
   otherwise shuffles, splitting hub partitions (adaptive skew handling).
3. The legs are written once, then shuffled to their accounts. One sort by
   account there gives distinct counts, exact quartiles and type codes, and one
   ``groupBy`` all else. Nothing more is shuffled.
4. Accounts too busy for one task are found first, and spread over tasks: by
   value for distinct counts and by range for quartiles.
5. The day bounds are a one-row aggregate, broadcast to every leg.
6. Zero fill, one row per type code of the account, the derived ratios and the
   ids as they were.

Column order follows ``FEATURE_COLUMNS``; without an alert list the 21 alert
columns are absent (66 columns instead of 87).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import derived
from txnrisk.operators.aggregates import account_aggregates, gathered_aggregates
from txnrisk.operators.dataset import account_types
from txnrisk.operators.graph import flag_peers, kind_days, peer_kinds, with_kind_on
from txnrisk.operators.legs import busy_accounts, date_bounds, packed_id, short_id, to_legs, unpacked_id, with_short_ids
from txnrisk.session import written

# Column order of the full feature table.
FEATURE_COLUMNS = (
    "acct", "max_send_amt", "min_send_amt", "avg_send_amt", "std_send_amt", "median_send_amt",
    "total_send_amt", "send_count", "unique_to_accts", "max_recv_amt", "min_recv_amt",
    "avg_recv_amt", "std_recv_amt", "median_recv_amt", "total_recv_amt", "recv_count",
    "unique_from_accts", "self_txn_count", "self_txn_amt", "channel_diversity_send",
    "channel_diversity_recv", "currency_diversity_send", "currency_diversity_recv",
    "foreign_curr_send_count", "foreign_curr_recv_count", "foreign_curr_send_amt",
    "foreign_curr_recv_amt", "date_span_send", "date_span_recv", "first_date_send",
    "last_date_send", "first_date_recv", "last_date_recv", "avg_daily_send_freq",
    "avg_daily_recv_freq", "recent_send_count", "recent_recv_count", "recent_send_amt",
    "recent_recv_amt", "cv_send_amt", "cv_recv_amt", "skew_send_amt", "skew_recv_amt",
    "q25_send_amt", "q75_send_amt", "q25_recv_amt", "q75_recv_amt", "early_send_count",
    "late_send_count", "early_recv_count", "late_recv_count", "alert_send_count",
    "alert_send_amt", "alert_send_avg", "alert_send_max", "alert_recv_count", "alert_recv_amt",
    "alert_recv_avg", "alert_recv_max", "unique_alert_to", "unique_alert_from",
    "indirect_alert_send_count", "indirect_alert_send_amt", "indirect_alert_recv_count",
    "indirect_alert_recv_amt", "acct_type", "send_recv_ratio", "recv_send_ratio",
    "avg_txn_amt", "total_txn_count", "total_txn_amt", "unique_counterparties",
    "counterparty_concentration", "net_flow", "send_recv_count_ratio", "activity_trend",
    "iqr_send", "iqr_recv", "range_send", "range_recv", "alert_send_ratio",
    "alert_recv_ratio", "alert_total_ratio", "alert_amt_ratio", "indirect_alert_ratio",
    "alert_concentration", "alert_avg_amt",
)

BASE_FAMILIES = ("stats", "quantiles", "totals", "counts", "peers", "self", "channels",
                 "currencies", "foreign", "span", "daily", "recent", "variation", "skew",
                 "halves")
ALERT_FAMILIES = ("alert", "alert_peers", "indirect")


def feature_columns(with_alerts: bool) -> list[str]:
    """Output column names, with or without the alert-based columns."""
    return [c for c in FEATURE_COLUMNS if with_alerts or "alert" not in c]


def model_inputs(with_alerts: bool = True) -> list[str]:
    """Numeric model inputs: every feature column but ``acct`` and ``acct_type``."""
    return [c for c in feature_columns(with_alerts) if c not in ("acct", "acct_type")]


def account_features(txn: DataFrame, alerts: DataFrame | None = None, *,
                     quantile_method: str = "exact", config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (account, type code): 87 columns with alerts, 66 without.

    The alert list seeds the graph features (direct and one-hop exposure).
    """
    named = to_legs(txn)
    legs = named.withColumns({"acct": packed_id("acct"), "peer": short_id("peer")})
    kinds = None
    if alerts is not None:
        kinds = peer_kinds(with_short_ids(named), alerts.select(short_id("acct").alias("acct")))
        legs = flag_peers(legs, kinds)
    return _features_of_legs(written(legs, "legs"), kinds, date_bounds(txn), quantile_method, config)


class PastFeatures:
    """The full feature table as it was on past days.

    ``flags`` holds ``(acct, flag_day)``, one row per account. Every leg is joined
    once with the days from which on its peer counts as an alert or first-hop
    account, and written; each past day starts from there.
    """

    def __init__(self, txn: DataFrame, flags: DataFrame, last_day: int, config: RiskConfig = DEFAULT_CONFIG):
        past = txn.where(F.col("txn_date") <= last_day)
        named = to_legs(past)
        self._config = config
        self._first = date_bounds(past).select("lo")
        self._kinds = written(kind_days(with_short_ids(named), flags.select(short_id("acct").alias("acct"), "flag_day")),
                              "kinds")
        self._legs = written(flag_peers(named.withColumns({"acct": packed_id("acct"), "peer": short_id("peer")}),
                                        self._kinds), "legs")

    def on(self, day: int) -> DataFrame:
        """What :func:`account_features` gives for transfers and flags dated up to ``day``, its last day."""
        return _features_of_legs(with_kind_on(self._legs.where(F.col("day") <= day), day),
                                 with_kind_on(self._kinds, day), self._first.withColumn("hi", F.lit(day)),
                                 "exact", self._config)


def _features_of_legs(legs: DataFrame, kinds: DataFrame | None, bounds: DataFrame, quantile_method: str,
                      config: RiskConfig) -> DataFrame:
    """The feature table of written legs, which have ``peer_kind`` if ``kinds`` are given."""
    families = BASE_FAMILIES if kinds is None else BASE_FAMILIES + ALERT_FAMILIES
    busy = written(busy_accounts(legs, config.gathered_legs), "busy_accounts")
    if busy.isEmpty():
        table = gathered_aggregates(legs, families, bounds=bounds, quantile_method=quantile_method, config=config)
    else:
        table = gathered_aggregates(legs.join(F.broadcast(busy), "acct", "left_anti"), families, bounds=bounds,
                                    quantile_method=quantile_method, config=config)
        spread = legs.join(F.broadcast(busy), "acct", "left_semi")
        table = table.unionByName(
            account_aggregates(spread, families, bounds=bounds, kinds=kinds, quantile_method=quantile_method,
                               config=config).join(account_types(spread), "acct"))
    return with_derived(table.withColumn("acct", unpacked_id("acct")), kinds is not None)


def with_derived(table: DataFrame, with_alerts: bool) -> DataFrame:
    """The whole feature table from its per-account aggregates: ratios added, columns in order."""
    table = derived.flow_ratios(table)
    table = derived.flow_totals(table)
    table = derived.counterparty_concentration(table)
    table = derived.activity_trend(table)
    table = derived.amount_spread(table)
    if with_alerts:
        table = derived.alert_ratios(table)
        table = derived.alert_intensity(table)
    return table.select(*feature_columns(with_alerts))
