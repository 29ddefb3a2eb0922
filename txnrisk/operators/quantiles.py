"""Quartiles of the amounts each account sends and receives.

Exact quartiles interpolate linearly at position ``p (n - 1)`` of the sorted
non-null amounts, repeats counted. They are computed without ever holding one
account's amounts in one task:

1. Amounts are counted per ``(acct, side, amount)``. The shuffle is keyed by the
   amount too, so a hub account spreads over all partitions, and repeated
   amounts collapse on the map side.
2. The counts are sorted by range of all three columns and written once, with
   the number of their partition. A hub then covers several partitions.
3. How many amounts of a group lie in earlier partitions gives every row its
   ranks, and only the rows at a wanted rank are kept: six per group at most.

Approximate quartiles (``method='approx'``) use mergeable quantile sketches
(``percentile_approx``) and return amounts that occur in the data, with rank
error at most ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.legs import SIDES
from txnrisk.session import written

_KEY = ["acct", "is_send"]
_NAMES = {0.25: "q25", 0.5: "median", 0.75: "q75"}


def _names(ps) -> list[str]:
    return [_NAMES.get(p, f"p{int(round(p * 100))}") for p in ps]


def amount_counts(legs: DataFrame) -> DataFrame:
    """``(acct, is_send, amt, cnt)``: how often each non-null amount occurs per side."""
    return (legs.where(F.col("amt").isNotNull())
            .groupBy(*_KEY, "amt").agg(F.count(F.lit(1)).alias("cnt")))


def ranked_amounts(legs: DataFrame) -> DataFrame:
    """:func:`rank_counts` of the amounts of transfers."""
    return rank_counts(amount_counts(legs))


def rank_counts(amounts: DataFrame) -> DataFrame:
    """``(acct, is_send, amt, cnt, part, first, n)``: where each amount stands in its group.

    ``first`` is the rank, from 0, of the first of ``cnt`` equal amounts, ``n``
    the group's size. Rows stay dealt out by group and ``part``, the range
    partition they were sorted in, so no task gets a whole hub.
    """
    counts = written(
        amounts.repartitionByRange(*_KEY, "amt").withColumn("part", F.spark_partition_id()), "amounts")
    group = Window.partitionBy(*_KEY)
    parts = (counts.groupBy(*_KEY, "part").agg(F.sum("cnt").alias("_rows"))
             .select(*_KEY, "part", F.sum("_rows").over(group).alias("n"),
                     (F.sum("_rows").over(group.orderBy("part")) - F.col("_rows")).alias("_earlier")))
    running = Window.partitionBy(*_KEY, "part").orderBy("amt")
    return (counts.join(parts, [*_KEY, "part"])
            .withColumn("first", F.col("_earlier") + F.sum("cnt").over(running) - F.col("cnt"))
            .drop("_earlier"))


def exact_quartiles_by_side(legs: DataFrame, ps=(0.25, 0.5, 0.75)) -> DataFrame:
    """``(acct, is_send, qs)`` with ``qs`` the exact p-quantiles, in the order of ``ps``."""
    return quartiles_of_counts(amount_counts(legs), ps)


def quartiles_of_counts(amounts: DataFrame, ps=(0.25, 0.5, 0.75)) -> DataFrame:
    """The same from ``(acct, is_send, amt, cnt)``, one row per amount of an account's side."""
    ranked = rank_counts(amounts)
    at = [F.lit(float(p)) * (F.col("n") - 1) for p in ps]

    def amount_at(rank: Column) -> Column:
        rank = rank.cast("long")
        return F.when((rank >= F.col("first")) & (rank < F.col("first") + F.col("cnt")), F.col("amt"))

    ends = [(amount_at(F.floor(x)), amount_at(F.ceil(x))) for x in at]
    wanted = ranked.select(*_KEY, "n", *[end.alias(f"_{side}{i}") for i, pair in enumerate(ends)
                                         for side, end in zip(("low", "high"), pair)])
    names = wanted.columns[3:]
    found = (wanted.where(F.coalesce(*names).isNotNull()).groupBy(*_KEY, "n")
             .agg(*[F.max(name).alias(name) for name in names]))
    share = [x - F.floor(x) for x in at]
    return found.select(*_KEY, F.array(*[
        F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}"))
        .otherwise((1 - part) * F.col(f"_low{i}") + part * F.col(f"_high{i}"))
        for i, part in enumerate(share)]).alias("qs"))


def held_quartiles(amount: Column, direction: str, account: WindowSpec, method: str = "exact",
                   ps=(0.25, 0.5, 0.75), *, accuracy: int = 10_000) -> dict[str, Column]:
    """Quartiles of ``amount`` over the window ``account``, by output name; exact ones hold every distinct amount."""
    if method not in ("exact", "approx"):
        raise ValueError(f"unknown quantile method {method!r}")
    found = (F.percentile(amount, list(ps)) if method == "exact"
             else F.percentile_approx(amount, list(ps), accuracy)).over(account)
    return {f"{name}_{direction}_amt": found[i] for i, name in enumerate(_names(ps))}


def side_quartiles(legs: DataFrame, method: str = "exact",
                   config: RiskConfig = DEFAULT_CONFIG, *, accuracy: int = 10_000) -> DataFrame:
    """One row per account with a non-null amount: ``{q}_{side}_amt`` for each quartile."""
    ps = tuple(config.quantiles)
    if method == "approx":
        aggs = [F.percentile_approx(F.when(F.col("is_send") == (d == "send"), F.col("amt")),
                                    list(ps), accuracy).alias(f"_q_{d}") for d in SIDES]
        per_acct = legs.where(F.col("amt").isNotNull()).groupBy("acct").agg(*aggs)
    elif method == "exact":
        return quartile_columns(exact_quartiles_by_side(legs, ps), ps)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    return _named(per_acct, ps)


def quartile_columns(by_side: DataFrame, ps=(0.25, 0.5, 0.75)) -> DataFrame:
    """One row per account, with a column for each quartile and side."""
    return _named(by_side.groupBy("acct").agg(
        *[F.max(F.when(F.col("is_send") == (d == "send"), F.col("qs"))).alias(f"_q_{d}")
          for d in SIDES]), ps)


def _named(per_acct: DataFrame, ps) -> DataFrame:
    names = _names(ps)
    cols = [F.col("acct")]
    for d in SIDES:
        cols += [F.col(f"_q_{d}")[i].alias(f"{name}_{d}_amt") for i, name in enumerate(names)]
    return per_acct.select(*cols)
