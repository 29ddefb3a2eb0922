"""Reproducible shuffle into shards whose place can be computed, not looked up.

A Feistel network permutes the global row numbers; walking its cycles keeps
the result below the row count. Row ``r`` lands at position ``p(r)``, which is
slot ``p // shards`` of shard ``p % shards``, and the inverse names the row
behind any shard and slot, so a reader can resume or jump without an index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.common import mix, read_table, text_of
from txnrisk.llm.numbering import number_rows

SHARDS = 24


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of 0 .. size - 1."""

    size: int
    seed: int = 0
    rounds: int = 6

    @property
    def _half(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _once(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half, mask = np.uint64(self._half), np.uint64((1 << self._half) - 1)
        left, right = values >> half, values & mask
        backward = rounds.step < 0
        for i in rounds:
            key = mix(np.array([self.seed * 2 ** 8 + i], np.uint64))
            if backward:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        return (left << half) | right

    def _walk(self, values, rounds: range) -> np.ndarray:
        values = self._once(np.asarray(values).astype(np.uint64), rounds)
        while (outside := values >= self.size).any():
            values[outside] = self._once(values[outside], rounds)
        return values.astype(np.int64)

    def position(self, rows) -> np.ndarray:
        """Where the given rows go."""
        return self._walk(rows, range(self.rounds))

    def row(self, positions) -> np.ndarray:
        """Which rows lie at the given positions."""
        return self._walk(positions, range(self.rounds - 1, -1, -1))


def shuffle_into_shards(df: DataFrame, *keys: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by at most one row.

    ``keys`` order the rows before the shuffle, so the same rows get the same
    places however they are partitioned (rows with equal keys may swap). Slots
    of a shard run from 0 without gaps. An empty table stays empty.
    """
    numbered = number_rows(df, *keys, name="_row")
    permutation = FeistelPermutation(max(1, numbered.count()), seed)

    @F.pandas_udf("long")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permutation.position(rows.to_numpy()))

    return (numbered.withColumn("_at", position("_row"))
            .withColumn("shard", (F.col("_at") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_at") / shards).cast("long"))
            .drop("_row", "_at"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row count, in shuffled order.

    ``size`` is the text's UTF-8 length plus 8 bytes of framing; a null text
    counts as empty.
    """
    text = text_of("text")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, "doc_id", "text_crc32", "size").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
