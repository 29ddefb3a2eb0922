"""What the text operators share: tables, UTF-8 buffers, written intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.session import written

# Text bytes that one step of a vectorised function handles at once. Documents
# are never cut, so a longer document makes a longer step.
STEP_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Join ``rows`` with ``keys``, which also tell in ``_rows`` how many rows each of them has.

    The rows of a frequent key stay where they are, so that none fills a task:
    keys with a thousandth of all counted rows, a thousand at most, are
    broadcast, and only the rest is shuffled. ``how`` is left_semi or inner.
    Pass written tables, as each is read more than once.
    """
    total = keys.agg(F.sum("_rows")).first()[0] or 0
    frequent = F.broadcast(keys.where(F.col("_rows") * 1000 >= total).drop("_rows"))
    return rows.join(frequent, on, how).union(
        rows.join(frequent, on, "left_anti").join(keys.drop("_rows"), on, how))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row starts (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def steps(batches: Iterator[pa.RecordBatch], column: str,
          limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that ``column`` holds about ``limit`` bytes in each.

    Memory that Arrow keeps for later batches is given back after the last one,
    since workers live on between tasks.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = utf8(batch.column(column))
        step = starts[:-1] // limit
        cuts = np.flatnonzero(np.diff(step)) + 1
        for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()


def ascii_lower() -> np.ndarray:
    """Byte table that turns A-Z to a-z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
