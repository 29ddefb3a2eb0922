"""Per-account aggregates over legs: amounts, counts, peers, channels,
currencies, time and alert exposure.

Every feature family is declared once as aggregate expressions and used both by
its stand-alone operator and by the full feature table, which computes all
families in one pass:

* **Algebraic families** (sums, counts, extremes, moments, conditional counts)
  run in one ``groupBy('acct')`` with conditional aggregates. Partial
  aggregation folds a hub account's rows on the map side, so a key holding a
  third of all rows still sends one partial row per map task.
* **Distinct families** (peers, channels, currencies, alert peers) first make
  ``(acct, side, kind, value)`` distinct - a shuffle keyed by the value too,
  so a hub's peers spread over all partitions - and then count per account.
  This avoids ``count(DISTINCT ...)``, whose ``Expand`` copies every row once
  per distinct column.
* **Quartiles** come from ``operators.quantiles``.

The parts are joined on ``acct``; they are all hash-partitioned by ``acct``
already, so the joins add no shuffle. Each output row is one account with at
least one leg; a side with nothing to aggregate gives 0, never null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.columns import differs_or_null, fill_zero, ratio, unbiased_skew
from txnrisk.operators.graph import ALERT, FIRST_HOP, flag_peers
from txnrisk.operators.legs import SIDES, direction_name, side, with_bounds
from txnrisk.operators import quantiles as quantile_ops

# Output columns of each family with their Spark types, for both sides.
FAMILY_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stats": [(f"{s}_{d}_amt", "double") for d in SIDES for s in ("max", "min", "avg", "std")],
    "totals": [(f"total_{d}_amt", "double") for d in SIDES],
    "counts": [(f"{d}_count", "bigint") for d in SIDES],
    "self": [("self_txn_count", "bigint"), ("self_txn_amt", "double")],
    "foreign": [(f"foreign_curr_{d}_count", "bigint") for d in SIDES]
    + [(f"foreign_curr_{d}_amt", "double") for d in SIDES],
    "span": [(f"{c}_{d}", "int") for d in SIDES for c in ("first_date", "last_date", "date_span")],
    "daily": [(f"avg_daily_{d}_freq", "double") for d in SIDES],
    "recent": [(f"recent_{d}_count", "bigint") for d in SIDES]
    + [(f"recent_{d}_amt", "double") for d in SIDES],
    "variation": [(f"cv_{d}_amt", "double") for d in SIDES],
    "skew": [(f"skew_{d}_amt", "double") for d in SIDES],
    "halves": [(f"{c}_{d}_count", "bigint") for d in SIDES for c in ("early", "late")],
    "alert": [(f"alert_{d}_{c}", t) for d in SIDES
              for c, t in (("count", "bigint"), ("amt", "double"), ("avg", "double"),
                           ("max", "double"))],
    "indirect": [(f"indirect_alert_{d}_{c}", t) for d in SIDES
                 for c, t in (("count", "bigint"), ("amt", "double"))],
    "peers": [("unique_to_accts", "bigint"), ("unique_from_accts", "bigint")],
    "channels": [(f"channel_diversity_{d}", "bigint") for d in SIDES],
    "currencies": [(f"currency_diversity_{d}", "bigint") for d in SIDES],
    "alert_peers": [("unique_alert_to", "bigint"), ("unique_alert_from", "bigint")],
    "quantiles": [(f"{q}_{d}_amt", "double") for d in SIDES for q in ("median", "q25", "q75")],
}

DISTINCT_FAMILIES = frozenset({"peers", "channels", "currencies", "alert_peers"})
BOUND_FAMILIES = frozenset({"recent", "halves"})
PEER_FAMILIES = frozenset({"alert", "indirect", "alert_peers"})

# Value kinds in the distinct-value table.
_PEER, _CHANNEL, _CURRENCY = 0, 1, 2


def _amount(d: str) -> Column:
    return F.when(side(d), F.col("amt"))


def _day(d: str) -> Column:
    return F.when(side(d), F.col("day"))


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("amt")))


def _algebraic(family: str, cfg: RiskConfig) -> dict[str, Column]:
    """Aggregate expressions of one algebraic family, keyed by output name."""
    out: dict[str, Column] = {}
    for d in SIDES:
        s, a = side(d), _amount(d)
        if family == "stats":
            out[f"max_{d}_amt"] = F.max(a)
            out[f"min_{d}_amt"] = F.min(a)
            out[f"avg_{d}_amt"] = F.avg(a)
            out[f"std_{d}_amt"] = F.stddev_samp(a)
        elif family == "totals":
            out[f"total_{d}_amt"] = F.sum(a)
        elif family == "counts":
            out[f"{d}_count"] = F.count_if(s)
        elif family == "foreign":
            foreign = s & differs_or_null(F.col("currency"), cfg.home_currency)
            out[f"foreign_curr_{d}_count"] = F.count_if(foreign)
            out[f"foreign_curr_{d}_amt"] = _sum_if(foreign)
        elif family == "span":
            out[f"first_date_{d}"] = F.min(_day(d))
            out[f"last_date_{d}"] = F.max(_day(d))
            out[f"date_span_{d}"] = F.max(_day(d)) - F.min(_day(d))
        elif family == "daily":
            span = F.max(_day(d)) - F.min(_day(d))
            out[f"avg_daily_{d}_freq"] = ratio(F.count_if(s), span + 1)
        elif family == "recent":
            recent = s & (F.col("day") > F.col("hi") - F.lit(cfg.recent_days))
            out[f"recent_{d}_count"] = F.count_if(recent)
            out[f"recent_{d}_amt"] = _sum_if(recent)
        elif family == "variation":
            cv = ratio(F.stddev_samp(a), F.avg(a) + 1)
            out[f"cv_{d}_amt"] = F.when(F.count(a) >= 2, cv)
        elif family == "skew":
            out[f"skew_{d}_amt"] = unbiased_skew(a)
        elif family == "halves":
            mid = F.col("lo") + (F.col("hi") - F.col("lo")) / F.lit(2.0)
            out[f"early_{d}_count"] = F.count_if(s & (F.col("day") <= mid))
            out[f"late_{d}_count"] = F.count_if(s & (F.col("day") > mid))
        elif family == "alert":
            hit = s & (F.col("peer_kind") == ALERT)
            out[f"alert_{d}_count"] = F.count_if(hit)
            out[f"alert_{d}_amt"] = _sum_if(hit)
            out[f"alert_{d}_avg"] = F.avg(F.when(hit, F.col("amt")))
            out[f"alert_{d}_max"] = F.max(F.when(hit, F.col("amt")))
        elif family == "indirect":
            hit = s & (F.col("peer_kind") == FIRST_HOP)
            out[f"indirect_alert_{d}_count"] = F.count_if(hit)
            out[f"indirect_alert_{d}_amt"] = _sum_if(hit)
    if family == "self":
        flagged = F.col("is_send") & (F.col("self_flag") == "Y")
        out = {"self_txn_count": F.count_if(flagged), "self_txn_amt": _sum_if(flagged)}
    return out


def _bytes(column: str) -> Column:
    return F.col(column).cast("binary")


def distinct_values(legs: DataFrame, families: Iterable[str]) -> DataFrame:
    """Distinct ``(acct, is_send, kind, value)`` rows for the distinct families.

    ``kind`` is 0 for peers, 1 for channels and 2 for currencies. Values are bytes, so that peers may be given as text or in short form.
    """
    families = set(families)
    items = []
    if families & {"peers", "alert_peers"}:
        items.append(F.struct(F.lit(_PEER).alias("kind"), _bytes("peer").alias("value")))
    if "channels" in families:
        items.append(F.struct(F.lit(_CHANNEL).alias("kind"), _bytes("channel").alias("value")))
    if "currencies" in families:
        items.append(F.struct(F.lit(_CURRENCY).alias("kind"), _bytes("currency").alias("value")))
    return (legs.select("acct", "is_send", F.inline(F.array(*items)))
            .where(F.col("value").isNotNull())
            .distinct())


def _flag_alert_values(vals: DataFrame, kinds: DataFrame) -> DataFrame:
    alert_vals = (kinds.where(F.col("peer_kind") == ALERT)
                  .select(_bytes("peer").alias("value"), F.lit(True).alias("alert_value")))
    return (vals.join(alert_vals, "value", "left")
            .withColumn("is_alert", (F.col("kind") == _PEER) & F.col("alert_value").isNotNull())
            .drop("alert_value"))


def _distinct_counts(vals: DataFrame, families: set[str]) -> DataFrame:
    aggs = []
    peer, chan, cur = (F.col("kind") == k for k in (_PEER, _CHANNEL, _CURRENCY))
    snd, rcv = side("send"), side("recv")
    if "peers" in families:
        aggs += [F.count_if(peer & snd).alias("unique_to_accts"),
                 F.count_if(peer & rcv).alias("unique_from_accts")]
    if "channels" in families:
        aggs += [F.count_if(chan & snd).alias("channel_diversity_send"),
                 F.count_if(chan & rcv).alias("channel_diversity_recv")]
    if "currencies" in families:
        aggs += [F.count_if(cur & snd).alias("currency_diversity_send"),
                 F.count_if(cur & rcv).alias("currency_diversity_recv")]
    if "alert_peers" in families:
        aggs += [F.count_if(F.col("is_alert") & snd).alias("unique_alert_to"),
                 F.count_if(F.col("is_alert") & rcv).alias("unique_alert_from")]
    return vals.groupBy("acct").agg(*aggs)


def account_aggregates(legs: DataFrame, families: Iterable[str], *,
                       bounds: DataFrame | None = None,
                       kinds: DataFrame | None = None,
                       quantile_method: str = "exact",
                       config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per account with a leg and the columns of the requested families.

    ``bounds`` (one row ``lo, hi``) is needed by ``recent`` and ``halves``;
    ``kinds`` (``peer, peer_kind``) by ``alert``, ``indirect`` and
    ``alert_peers``; legs that have ``peer_kind`` already keep it. Missing values are filled with 0 of the column's type.
    """
    families = list(dict.fromkeys(families))
    unknown = set(families) - set(FAMILY_COLUMNS)
    if unknown:
        raise ValueError(f"unknown feature families {sorted(unknown)}")
    fams = set(families)
    if fams & BOUND_FAMILIES and bounds is None:
        raise ValueError("recent and early/late features need the date bounds")
    if fams & PEER_FAMILIES and kinds is None:
        raise ValueError("alert features need the alert list")

    work = legs
    if fams & (PEER_FAMILIES - {"alert_peers"}) and "peer_kind" not in legs.columns:
        work = flag_peers(work, kinds)
    if fams & BOUND_FAMILIES:
        work = with_bounds(work, bounds)

    exprs: dict[str, Column] = {"_legs": F.count(F.lit(1))}
    for fam in families:
        if fam not in DISTINCT_FAMILIES and fam != "quantiles":
            exprs.update(_algebraic(fam, config))
    table = work.groupBy("acct").agg(*[c.alias(n) for n, c in exprs.items()])

    distinct_fams = fams & DISTINCT_FAMILIES
    if distinct_fams:
        vals = distinct_values(legs, distinct_fams)
        if "alert_peers" in distinct_fams:
            vals = _flag_alert_values(vals, kinds)
        table = table.join(_distinct_counts(vals, distinct_fams), "acct", "left")
    if "quantiles" in fams:
        table = table.join(quantile_ops.side_quartiles(legs, quantile_method, config),
                           "acct", "left")

    return table.select("acct", *_filled(families))


def _filled(families: Iterable[str]) -> list[Column]:
    return [fill_zero(F.col(name), t).alias(name) for fam in families for name, t in FAMILY_COLUMNS[fam]]


def _held(family: str, account: WindowSpec, quantile_method: str, cfg: RiskConfig) -> dict[str, Column]:
    """Columns of a distinct family or of the quartiles, from all legs of an account at once."""
    if family == "quantiles":
        return {name: quartile for d in SIDES for name, quartile in
                quantile_ops.held_quartiles(_amount(d), d, account, quantile_method, cfg.quantiles).items()}
    value = {"peers": F.col("peer"), "channels": F.col("channel"), "currencies": F.col("currency"),
             "alert_peers": F.when(F.col("peer_kind") == ALERT, F.col("peer"))}[family]
    return {name: F.size(F.collect_set(F.when(side(d), value)).over(account))
            for d, (name, _) in zip(SIDES, FAMILY_COLUMNS[family])}


def gathered_aggregates(legs: DataFrame, families: Iterable[str], *, bounds: DataFrame,
                        quantile_method: str = "exact", config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """What :func:`account_aggregates` gives, with one row per type code of the account (``acct_type``).

    Each leg is shuffled once, to its account, and nothing after that. A task
    holds the distinct values of one account at a time, so accounts with very
    many legs (see ``legs.busy_accounts``) should go to
    :func:`account_aggregates`, which spreads them. Legs need ``peer_kind`` for
    the alert families.
    """
    families = list(families)
    account = Window.partitionBy("acct")
    held = {"_types": F.collect_set(F.struct(F.col("acct_type").cast("int").alias("acct_type"))).over(account)}
    sums: dict[str, Column] = {}
    for fam in families:
        if fam in DISTINCT_FAMILIES or fam == "quantiles":
            held.update(_held(fam, account, quantile_method, config))
        else:
            sums.update(_algebraic(fam, config))
    table = (with_bounds(legs.repartition("acct").select("*", *[c.alias(n) for n, c in held.items()]), bounds)
             .groupBy("acct", *held).agg(*[c.alias(n) for n, c in sums.items()]))
    return table.select("acct", *_filled(families), F.inline("_types"))


def _select(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select("acct", *names)


# ---------------------------------------------------------------------------
# Stand-alone operators, one per feature family. Each takes legs (see
# ``operators.legs.to_legs``) and returns one row per account with a leg.
# ---------------------------------------------------------------------------

def amount_totals(legs: DataFrame) -> DataFrame:
    """Money sent and received: ``total_send_amt``, ``total_recv_amt``."""
    return account_aggregates(legs, ["totals"])


def amount_stats(legs: DataFrame) -> DataFrame:
    """Largest, smallest, mean and sample deviation of amounts per side."""
    return _select(account_aggregates(legs, ["stats"]),
                   [f"{s}_{d}_amt" for d in SIDES for s in ("max", "min", "avg", "std")])


def amount_quantiles(legs: DataFrame, method: str = "exact") -> DataFrame:
    """Quartiles of amounts per side, linearly interpolated (``method='exact'``)."""
    return _select(account_aggregates(legs, ["quantiles"], quantile_method=method),
                   [f"{q}_{d}_amt" for d in SIDES for q in ("median", "q25", "q75")])


def amount_quantiles_approx(legs: DataFrame) -> DataFrame:
    """Approximate quartiles from mergeable sketches, for hub accounts of any size."""
    return _select(account_aggregates(legs, ["quantiles"], quantile_method="approx"),
                   [f"{q}_{d}_amt" for d in SIDES for q in ("q25", "median", "q75")])


def txn_counts(legs: DataFrame) -> DataFrame:
    """Legs per side: ``send_count``, ``recv_count``."""
    return account_aggregates(legs, ["counts"])


def distinct_counterparties(legs: DataFrame) -> DataFrame:
    """Distinct non-null peers per side: ``unique_to_accts``, ``unique_from_accts``."""
    return account_aggregates(legs, ["peers"])


def self_transfers(legs: DataFrame) -> DataFrame:
    """Send legs flagged exactly ``'Y'`` as self-transfers: count and total."""
    return account_aggregates(legs, ["self"])


def channel_diversity(legs: DataFrame) -> DataFrame:
    """Distinct non-null channel codes per side."""
    return account_aggregates(legs, ["channels"])


def currency_diversity(legs: DataFrame) -> DataFrame:
    """Distinct non-null currency codes per side, as exact text."""
    return account_aggregates(legs, ["currencies"])


def foreign_currency(legs: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Legs not exactly in the home currency (null included): count and total."""
    return account_aggregates(legs, ["foreign"], config=config)


def amount_variation(legs: DataFrame) -> DataFrame:
    """Smoothed coefficient of variation: sample deviation / (mean + 1)."""
    return account_aggregates(legs, ["variation"])


def amount_skew(legs: DataFrame) -> DataFrame:
    """Bias-adjusted sample skewness of amounts per side."""
    return account_aggregates(legs, ["skew"])


def activity_span(legs: DataFrame) -> DataFrame:
    """First day, last day and their difference per side."""
    return account_aggregates(legs, ["span"])


def daily_frequency(legs: DataFrame) -> DataFrame:
    """Legs per day of the side's active span, idle days included."""
    return account_aggregates(legs, ["daily"])


def recent_activity(legs: DataFrame, bounds: DataFrame,
                    config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count and total of legs after ``hi - recent_days`` (strict)."""
    return _select(account_aggregates(legs, ["recent"], bounds=bounds, config=config),
                   ["recent_send_count", "recent_recv_count",
                    "recent_send_amt", "recent_recv_amt"])


def early_late_counts(legs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Legs on or before the data set's mid day, and after it."""
    return _select(account_aggregates(legs, ["halves"], bounds=bounds),
                   ["early_send_count", "late_send_count", "early_recv_count",
                    "late_recv_count"])


def alert_exposure(legs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Count, total, mean and largest amount of legs whose peer is an alert account."""
    return account_aggregates(legs, ["alert"], kinds=kinds)


def alert_counterparties(legs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Distinct alert peers per side: ``unique_alert_to``, ``unique_alert_from``."""
    return account_aggregates(legs, ["alert_peers"], kinds=kinds)


def indirect_exposure(legs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Count and total of legs whose peer is a first-hop account."""
    return _select(account_aggregates(legs, ["indirect"], kinds=kinds),
                   ["indirect_alert_send_count", "indirect_alert_send_amt",
                    "indirect_alert_recv_count", "indirect_alert_recv_amt"])


def distinct_counterparties_approx(legs: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct non-null peers per side from HyperLogLog sketches.

    Sketches merge on the map side, so a hub's peers never meet in one task;
    each sketch holds at most ``2 ** lg_config_k`` small registers. Small
    counts are kept exactly (list mode); large ones have a relative standard
    error of about ``1.04 / sqrt(2 ** lg_config_k)`` (1.6% at the default).
    """
    out = legs.groupBy("acct").agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(side(d), F.col("peer")), lg_config_k))
        .alias(name) for d, name in (("send", "unique_to_accts"), ("recv", "unique_from_accts"))])
    return out.select("acct", *[fill_zero(F.col(n), "bigint").alias(n)
                                for n in ("unique_to_accts", "unique_from_accts")])


def channel_counts(legs: DataFrame) -> DataFrame:
    """Legs per ``(acct, direction, channel_type)`` over non-null channels.

    A long table rather than one column per channel: channel codes are open
    text, and the long form needs no list of codes and no second pass.
    """
    return (legs.where(F.col("channel").isNotNull())
            .groupBy("acct", direction_name().alias("direction"),
                     F.col("channel").alias("channel_type"))
            .agg(F.count(F.lit(1)).alias("txn_count")))


def merge_features(*blocks: DataFrame) -> DataFrame:
    """Outer-align per-account blocks on ``acct``; gaps become 0.

    Blocks aggregated by ``acct`` share their hash partitioning, so the full
    outer joins need no further shuffle.
    """
    if not blocks:
        raise ValueError("merge_features needs at least one block")
    merged = blocks[0]
    for block in blocks[1:]:
        merged = merged.join(block, "acct", "full")
    numeric = [f.name for f in merged.schema.fields
               if f.name != "acct" and f.dataType.typeName() in
               ("long", "integer", "double", "float", "short", "decimal")]
    return merged.fillna(0, subset=numeric)
