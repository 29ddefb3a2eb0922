"""Consecutive numbers for the rows of a large table, in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from txnrisk.llm.common import written

_PLACE_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, *keys: str, name: str = "row") -> DataFrame:
    """Add ``name``, the position (from 0) of each row when sorted by ``keys``.

    Rows are sorted by range over all tasks and written once with their place;
    only one count per partition is summed up and sent back. Rows that agree
    in every key are numbered in any order. Pass narrow rows: all columns are
    written.
    """
    placed = written(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_place", _PLACE_BITS)), "numbered")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count("*").alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    row = F.col("_offset") + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, row).drop("_part", "_place", "_offset"))
