"""Connected components of a large graph, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from txnrisk.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``node, root`` for links ``a, b``.

    Each pass hangs the neighbours of every node on the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left. Every
    pass is written, so that a lost executor costs one pass at most. Links from
    a node to itself, or with a null end, are left out.
    """
    links = _written_links(links)
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smaller = _hang(larger.where("a > b").distinct())
        links = _written_links(smaller.select(F.col("b").alias("a"), F.col("root").alias("b"))
                               .union(smaller.select("a", "root")))
    root = F.col("b").alias("root")
    return links.select(F.col("a").alias("node"), root).union(
        links.select(F.col("b").alias("node"), root).distinct())


def _hang(links: DataFrame) -> DataFrame:
    """Add ``root``, the smallest of a node and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return links.join(least, "a").withColumn("root", F.least("a", "root"))


def _written_links(links: DataFrame) -> DataFrame:
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return written(links.where("a != b").select(larger, smaller).distinct(), "links")


def _state(links: DataFrame) -> tuple:
    """Tells one set of links from another."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
