"""Account patterns worth a reviewer's look before or beside the model.

* ``hub_accounts``: accounts holding a large share of all legs (collection,
  payroll or exchange accounts). They dominate exposure features and are the
  skewed keys of every per-account shuffle, so they are listed with their
  counterpart counts.
* ``mule_burst_accounts``: pass-through bursts, where money arrives from many
  distinct senders within a few days and leaves again in a few transfers soon
  after - the shape behind most flagged accounts.

Both are group-bys with partial aggregation; neither sorts an account's legs
in one task, so a hub holding a third of all rows is folded on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.functions.columns import fill_zero, ratio
from txnrisk.operators.graph import alert_set
from txnrisk.operators.legs import short_id, to_legs

c = F.col


def hub_accounts(txn: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts with at least ``config.hub_share`` of all legs.

    Columns: ``acct, legs, leg_share, send_count, recv_count, total_send_amt,
    total_recv_amt, unique_to_accts, unique_from_accts``.

    Leg shares add up to one, so at most ``1 / hub_share`` accounts qualify
    (200 at the default): the hub rows have a size bound that does not grow
    with the data and are broadcast onto the legs, which keeps only the hubs'
    legs. Distinct ``(acct, side, peer)`` rows are then shuffled by the peer
    too, so a hub's counterparts spread over all tasks before they are counted.
    """
    legs = to_legs(txn)
    per_acct = legs.groupBy("acct").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(c("is_send")).alias("send_count"),
        F.count_if(~c("is_send")).alias("recv_count"),
        fill_zero(F.sum(F.when(c("is_send"), c("amt"))), "double").alias("total_send_amt"),
        fill_zero(F.sum(F.when(~c("is_send"), c("amt"))), "double").alias("total_recv_amt"))
    everything = legs.agg(F.count(F.lit(1)).alias("_all"))
    hubs = (per_acct.crossJoin(F.broadcast(everything))
            .withColumn("leg_share", c("legs").cast("double") / c("_all").cast("double"))
            .where(c("leg_share") >= F.lit(config.hub_share))
            .select("acct", "legs", "leg_share", "send_count", "recv_count",
                    "total_send_amt", "total_recv_amt"))
    hub_legs = legs.select("acct", "is_send", "peer").join(F.broadcast(hubs), "acct")
    pairs = hub_legs.select(*hubs.columns, "is_send", "peer").distinct()
    return (pairs.groupBy(*hubs.columns)
            .agg(F.count_if(c("is_send") & c("peer").isNotNull()).alias("unique_to_accts"),
                 F.count_if(~c("is_send") & c("peer").isNotNull()).alias("unique_from_accts")))


def mule_burst_accounts(txn: DataFrame, alerts: DataFrame,
                        config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows in which an account collects from many senders and passes the money on.

    Every run of ``config.burst_days`` days is a window, so one burst can show
    in several. A window of an account is reported when

    * at least ``burst_min_senders`` distinct accounts sent it money,
    * the money received is positive,
    * from the day of the first inflow until one width after the window it sent
      between 1 and ``burst_max_outflows`` transfers, carrying at least
      ``burst_pass_share`` of the money received,
    * and its mean outflow is larger than its mean inflow (many small in, few
      large out).

    Columns: ``acct, window_start, senders, in_count, in_amt, out_count,
    out_amt, pass_through, is_alert`` where ``pass_through`` is out / in money
    and ``is_alert`` tells whether the account is already on the alert list.

    A sender counts in a window on the first of its days there, which the day
    before shows. So inflows are reduced per sender and day, a shuffle that
    spreads a hub over its senders, then per day, and only these few sums are
    credited to each window that holds them. Outflows are summed per day too, so
    no account's legs are ever sorted or gathered in one task.
    """
    width = config.burst_days
    legs = to_legs(txn).where(c("day").isNotNull())

    per_sender = (legs.where(~c("is_send")).select("acct", short_id("peer").alias("peer"), "day", "amt")
                  .repartition("acct", "peer").groupBy("acct", "peer", "day")
                  .agg(F.count(F.lit(1)).alias("n"), F.count("amt").alias("n_amt"), F.sum("amt").alias("amt"))
                  .withColumn("_before", F.lag("day").over(Window.partitionBy("acct", "peer").orderBy("day"))))
    back = range(width)  # days from the start of a window to the day at hand
    first_there = [c("peer").isNotNull() & (c("_before").isNull() | (c("day") - c("_before") > k)) for k in back]
    per_day = per_sender.groupBy("acct", "day").agg(
        *[F.sum(x).alias(x) for x in ("n", "n_amt", "amt")],
        *[F.count_if(new).alias(f"_new{k}") for k, new in zip(back, first_there)])
    # Each account has few days, so that its windows can meet in one task.
    inflow = (per_day.repartition("acct").select("acct", "day", "n", "n_amt", "amt", F.inline(F.array(*[
                  F.struct((c("day") - k).alias("window_start"), c(f"_new{k}").alias("new")) for k in back])))
              .groupBy("acct", "window_start")
              .agg(F.sum("new").alias("senders"),
                   F.sum("n").alias("in_count"),
                   F.sum("n_amt").alias("_in_n_amt"),
                   fill_zero(F.sum("amt"), "double").alias("in_amt"),
                   F.min("day").alias("_first_day"))
              .where((c("senders") >= config.burst_min_senders) & (c("in_amt") > 0)))

    outflow = (legs.where(c("is_send")).groupBy("acct", "day")
               .agg(F.count(F.lit(1)).alias("n"), F.count("amt").alias("n_amt"), F.sum("amt").alias("amt")))
    passed = (inflow.join(outflow, "acct")
              .where((c("day") >= c("_first_day")) & (c("day") < c("window_start") + 2 * width))
              .groupBy(*inflow.columns)
              .agg(F.sum("n").alias("out_count"), fill_zero(F.sum("amt"), "double").alias("out_amt"),
                   F.try_divide(F.sum("amt"), F.sum("n_amt")).alias("_out_mean")))
    bursts = passed.where((c("out_count") <= config.burst_max_outflows)
                          & (c("out_amt") >= F.lit(config.burst_pass_share) * c("in_amt"))
                          & (c("_out_mean") > c("in_amt") / c("_in_n_amt")))

    flagged = alert_set(alerts).withColumn("is_alert", F.lit(True))
    return (bursts.join(flagged, "acct", "left")
            .select("acct", "window_start", "senders", "in_count", "in_amt", "out_count",
                    "out_amt", ratio(c("out_amt"), c("in_amt")).alias("pass_through"),
                    F.coalesce(c("is_alert"), F.lit(False)).alias("is_alert")))
