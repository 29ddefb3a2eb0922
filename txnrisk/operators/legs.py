"""Transfers seen from each end: the *legs* every per-account feature runs over.

A transfer gives a **send** leg to ``from_acct`` (peer ``to_acct``) and a
**recv** leg to ``to_acct`` (peer ``from_acct``). A leg whose own account is
null is dropped; repeated transfers give repeated legs. Both legs come from one
scan through a generator, so the transfer table is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Leg columns: acct, peer, is_send, acct_type, amt, day, currency, channel, self_flag
LEG_COLUMNS = ("acct", "peer", "is_send", "acct_type", "amt", "day",
               "currency", "channel", "self_flag")


def to_legs(txn: DataFrame) -> DataFrame:
    """Two legs per transfer, with the account's own type code on each.

    The generator carries only the ids and the side; the type code is picked
    after it, so a query that never reads ``acct_type`` does not scan the two
    type columns.
    """
    send = F.struct(F.col("from_acct").alias("acct"), F.col("to_acct").alias("peer"),
                    F.lit(True).alias("is_send"))
    recv = F.struct(F.col("to_acct").alias("acct"), F.col("from_acct").alias("peer"),
                    F.lit(False).alias("is_send"))
    return (txn.select(F.inline(F.array(send, recv)),
                       "from_acct_type", "to_acct_type",
                       F.col("txn_amt").alias("amt"),
                       F.col("txn_date").alias("day"),
                       F.col("currency_type").alias("currency"),
                       F.col("channel_type").alias("channel"),
                       F.col("is_self_txn").alias("self_flag"))
            .where(F.col("acct").isNotNull())
            .select("acct", "peer", "is_send",
                    F.when(F.col("is_send"), F.col("from_acct_type"))
                    .otherwise(F.col("to_acct_type")).alias("acct_type"),
                    "amt", "day", "currency", "channel", "self_flag"))


def short_id(column: str) -> F.Column:
    """16 bytes that stand for an account id of any length; null stays null.

    Ids are often long hashes written as text, which make up most of what a
    shuffle of legs moves.
    """
    return F.unhex(F.md5(column))


def with_short_ids(legs: DataFrame) -> DataFrame:
    """The same legs with ``acct`` and ``peer`` as :func:`short_id`."""
    return legs.withColumns({"acct": short_id("acct"), "peer": short_id("peer")})


def packed_id(column: str) -> F.Column:
    """An account id as bytes that :func:`unpacked_id` turns back into the same text.

    Ids written as lower-case hexadecimal digits take half their length, others
    one byte more than before.
    """
    digits = F.unhex(column)
    return (F.when(F.lower(F.hex(digits)) == F.col(column), F.concat(F.lit(b"\x01"), digits))
            .otherwise(F.concat(F.lit(b"\x00"), F.col(column).cast("binary"))))


def unpacked_id(column: str) -> F.Column:
    """The account id that :func:`packed_id` made shorter, as written."""
    rest = F.substring(column, 2, 2**31 - 1)
    return F.when(F.substring(column, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def account_names(legs: DataFrame) -> DataFrame:
    """``(acct, name)``: the short id of every account that has a leg, and its id as written."""
    return legs.select("acct").distinct().select(short_id("acct").alias("acct"), F.col("acct").alias("name"))


def busy_accounts(legs: DataFrame, most_legs: int) -> DataFrame:
    """``acct`` of every account with more than ``most_legs`` legs.

    Legs are counted by a hash of their account first. Only where too many of
    them meet are accounts counted one by one, so little is shuffled.
    """
    slot = F.pmod(F.xxhash64("acct"), F.lit(1 << 16))
    crowded = (legs.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"))
               .where(F.col("n") > most_legs).select("slot"))
    return (legs.select("acct", slot.alias("slot")).join(F.broadcast(crowded), "slot", "left_semi")
            .groupBy("acct").agg(F.count("*").alias("n")).where(F.col("n") > most_legs).select("acct"))


def side(direction: str):
    """Predicate selecting the legs of one side, ``'send'`` or ``'recv'``."""
    if direction == "send":
        return F.col("is_send")
    if direction == "recv":
        return ~F.col("is_send")
    raise ValueError(f"unknown side {direction!r}")


SIDES = ("send", "recv")


def direction_name() -> F.Column:
    """The leg's side as text, ``'send'`` or ``'recv'``."""
    return F.when(F.col("is_send"), F.lit("send")).otherwise(F.lit("recv"))


def date_bounds(txn: DataFrame) -> DataFrame:
    """One row ``(lo, hi)``: smallest and largest non-null day of the whole table."""
    return txn.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))


def with_bounds(legs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Attach the one-row date bounds to every leg (a broadcast of one row)."""
    return legs.crossJoin(F.broadcast(bounds))
