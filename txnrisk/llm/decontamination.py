"""Finds benchmark questions and answers inside documents.

Every run of 13 benchmark words becomes one pattern of an Aho-Corasick
automaton. Each document is normalised in the same way and scanned once; hits
are mapped back to the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.common import ascii_lower, read_table, steps

WINDOW_WORDS = 13
# Benchmark text in one automaton; a larger benchmark is scanned for in several passes.
BLOCK_BYTES = 2 << 20
# A document counts as contaminated when at least one word in so many is a hit.
MAX_CLEAN_SHARE = 20

SPANS = "array<struct<first:int,last:int,start:int,end:int,items:array<string>>>"


def _normaliser() -> bytes:
    """Byte table: A-Z to a-z, digits and non-ASCII bytes kept, all else a space."""
    table = ascii_lower()
    word = np.zeros(256, bool)
    word[ord("0"):ord("9") + 1] = word[ord("a"):ord("z") + 1] = word[128:] = True
    return np.where(word[table], table, ord(" ")).astype(np.uint8).tobytes()


NORMALISE = _normaliser()


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of digits, letters and non-ASCII characters."""
    return (text or "").encode().translate(NORMALISE).split()


def _joined(parts: list[bytes]) -> str:
    """Words with a space around each, one character per byte."""
    return f" {b' '.join(parts).decode('latin-1')} "


def build_automaton(items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
    """Automaton over all windows of the items; a hit gives (number of words, item ids)."""
    owners: dict[str, set[str]] = defaultdict(set)
    sizes: dict[str, int] = {}
    for item, text in items:
        parts = words(text)
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            pattern = _joined(parts[i:i + window])
            owners[pattern].add(item)
            sizes[pattern] = len(parts[i:i + window])
    automaton = ahocorasick.Automaton()
    for pattern, ids in owners.items():
        automaton.add_word(pattern, (sizes[pattern], tuple(sorted(ids))))
    automaton.make_automaton()
    return automaton


def find_spans(automaton, text: str | None) -> tuple[int, list[dict]]:
    """Number of words, and one span per hit with its words, code points and items.

    ``first`` and ``last`` are word positions; ``start`` and ``end`` cut the
    hit out of the original text.
    """
    parts = words(text)
    if not parts or not len(automaton):
        return len(parts), []
    joined = _joined(parts)
    hits = list(automaton.iter(joined))
    if not hits:
        return len(parts), []
    spaces = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == ord(" "))
    raw = text.encode()
    inside = np.frombuffer(raw.translate(NORMALISE), np.uint8) != ord(" ")
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    points = np.append(0, np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
    spans = []
    for end, (size, items) in hits:
        last = int(np.searchsorted(spaces, end)) - 1
        first = last - size + 1
        spans.append({"first": first, "last": last, "start": int(points[edges[2 * first]]),
                      "end": int(points[edges[2 * last + 1]]), "items": list(items)})
    return len(parts), spans


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark in blocks of about ``limit`` bytes of text, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= limit:
            yield block
            block, size = [], 0
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words`` and the benchmark ``spans`` found in each document.

    ``benchmark`` has ``item_id, text``. Items shorter than ``window`` words
    are searched for as a whole; items without words, or without an id, are
    left out. Null texts have no words. Nothing is shuffled: a benchmark above
    ``block_bytes`` only makes more passes over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    documents = documents.withColumns({"n_words": F.lit(0).cast("long"),
                                       "spans": F.array().cast(SPANS)})
    schema = documents.schema
    for block in _blocks(items, block_bytes):

        def scan(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(block, window)
            for batch in steps(batches, text):
                counts, spans = [], []
                before = batch.column("spans").to_pylist()
                for body, old in zip(batch.column(text).to_pylist(), before):
                    count, new = find_spans(automaton, body)
                    counts.append(count)
                    spans.append(old + new)
                for name, values in (("n_words", counts), ("spans", spans)):
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, batch.schema.field(at),
                                             pa.array(values, batch.schema.field(at).type))
                yield batch

        documents = documents.mapInArrow(scan, schema)
    return documents


def contamination_summary(spans: DataFrame) -> DataFrame:
    """Add hit words, distinct items and the verdict to documents with their spans.

    Columns called ``n_hit``, ``n_items``, ``items_sha256`` or ``contaminated`` are replaced.
    """
    long = lambda value: F.lit(value).cast("long")
    places = F.sort_array(F.transform("spans", lambda s: F.struct(
        s["first"].cast("long").alias("first"), s["last"].cast("long").alias("last"))))
    hit = F.aggregate(places, F.struct(long(0).alias("words"), long(-1).alias("reached")), lambda sum_, s: F.struct(
        (sum_["words"] + F.greatest(long(0), s["last"] - F.greatest(s["first"] - 1, sum_["reached"]))).alias("words"),
        F.greatest(sum_["reached"], s["last"]).alias("reached")))
    items = F.sort_array(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"]))))
    return (spans.withColumns({"n_hit": hit["words"], "n_items": F.size(items).cast("long"),
                               "items_sha256": F.sha2(F.array_join(items, ","), 256)})
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (F.col("n_hit") * MAX_CLEAN_SHARE >= F.col("n_words"))))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    return contamination_summary(found.drop("text")).drop("spans")
