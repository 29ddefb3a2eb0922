"""Removes long passages that occur more than once in a collection.

Texts are cut into phrases at places that their content fixes, so that repeated
passages are cut alike. The suffixes of all texts, taken as phrase sequences,
are then merged as in a merge of Burrows-Wheeler transforms: they start in one
order by first phrase, and every pass refines the interleave by one phrase, in
that each suffix hands its block on to the suffix that is one phrase longer.
Suffixes that are alone in their block are settled and leave. How many passes
the others last is their common prefix, and their blocks are the repeated
intervals. No suffix is ever compared or sorted as text.

Around these intervals the repeated stretches are then found to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from txnrisk.llm.common import join_counted, read_table, steps, text_of, utf8, written
from txnrisk.llm.words import StretchHash

REPEAT_BYTES = 400
GRAM = 16  # bytes whose hash ranks a place for a cut
PASSES = 4  # suffixes of very short phrases that are still shared then count as repeated
SEGMENT = 32  # neighbouring windows that are judged together first
REMAINS = ("key long, n_removed long, n_spans long, removed array<struct<start:long,end:long>>, "
           "kept binary, kept_text string")
_PLACES = np.uint64((1 << 31) - 1)


def cut_places(data: np.ndarray, starts: np.ndarray, hashes: StretchHash, reach: int) -> np.ndarray:
    """For every byte, the best cut in the ``reach`` bytes from it on; -1 where the text ends sooner.

    The best cut is that of the least hash, the rightmost one of equal ones.
    """
    found = np.full(len(data), -1, np.int64)
    if len(data) < reach:
        return found
    at = np.arange(len(data) - GRAM + 1)
    least = (hashes.of(at, at + GRAM) & ~_PLACES) | (_PLACES - at.astype(np.uint64))
    width, window = 1, reach - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    found[:len(least)] = (_PLACES - (least & _PLACES)).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))
    found[np.arange(len(data)) + reach > ends] = -1
    return found


def _reach(size: int) -> int:
    return size * 2 // 5


def _phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The phrases between the cuts of each text: text key, number, hash and length."""
    for batch in steps(batches, "text"):
        data, starts = utf8(batch.column("text"))
        hashes = StretchHash(data)
        cuts = np.unique(cut_places(data, starts, hashes, _reach(size)))
        cuts = cuts[cuts >= 0]
        text = np.searchsorted(starts, cuts, "right") - 1
        whole = np.flatnonzero(text[1:] == text[:-1])
        number = np.arange(len(cuts)) - np.searchsorted(text, text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(text[whole])), pa.array(number[whole].astype(np.int32)),
             pa.array(hashes.of(cuts[whole], cuts[whole + 1]).view(np.int64)),
             pa.array((cuts[whole + 1] - cuts[whole]).astype(np.int32))], ["key", "number", "phrase", "length"])


def merge_suffixes(phrases: DataFrame, least: int, passes: int = PASSES) -> DataFrame:
    """Suffixes that share phrases of ``least`` bytes with another one: ``key, number``.

    ``phrases`` has ``key, number, phrase, length``. Copies of a text count as one.
    """
    suffixes = phrases.withColumns({"block": F.col("phrase"), "shared": F.col("length")})
    repeated = None
    for turn in range(passes):
        place = F.xxhash64("key", "number")
        blocks = written(suffixes.groupBy("block").agg(F.min(place).alias("_a"), F.max(place).alias("_b"),
                                                       F.count("*").alias("_rows"))
                         .where("_a < _b").select("block", "_rows"), "blocks")
        suffixes = join_counted(suffixes, blocks, ["block"])
        suffixes = written(suffixes if turn else suffixes.distinct(), "suffixes")
        done = suffixes.where(F.col("shared") >= least).select("key", "number")
        repeated = repeated.union(done) if repeated else done
        onward = Window.partitionBy("key").orderBy("number")
        suffixes = written(
            suffixes.withColumns({"_number": F.lead("number").over(onward), "_next": F.lead("block").over(onward),
                                  "_more": F.lead("shared").over(onward)})
            .where((F.col("shared") < least) & (F.col("_number") == F.col("number") + 1))
            .select("key", "number", "phrase", "length", F.xxhash64("phrase", "_next").alias("block"),
                    (F.col("length") + F.col("_more")).alias("shared")), "longer")
        if suffixes.isEmpty():
            return repeated
    return repeated.union(suffixes.select("key", "number"))


def _segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of up to ``SEGMENT`` windows that start near a repeated suffix.

    ``inner`` is the hash of what all windows of the segment have in common,
    ``outer`` of all that the windows found here cover.
    """
    for batch in steps(batches, "text"):
        data, starts = utf8(batch.column("text"))
        hashes = StretchHash(data)
        cut = cut_places(data, starts, hashes, _reach(size))
        cuts = np.unique(cut)
        cuts = cuts[cuts >= 0]
        lists = batch.column("numbers")
        base = np.searchsorted(cuts, starts[:-1])
        chosen = np.zeros(len(cuts) + 1, bool)
        chosen[np.repeat(base, pa.compute.list_value_length(lists).to_numpy()) + lists.flatten().to_numpy()] = True
        ends = np.repeat(starts[1:], np.diff(starts))
        first = np.flatnonzero((cut >= 0) & (np.arange(len(data)) + size <= ends))
        first = first[chosen[np.searchsorted(cuts, cut[first])]]
        place = cut[first]
        part = (place - first) // SEGMENT
        new = np.append(True, (place[1:] != place[:-1]) | (part[1:] != part[:-1]))[:len(first)]
        low, high = first[new], first[np.append(new[1:], True)[:len(first)]]
        right = (place - part * SEGMENT)[new]
        left = right - SEGMENT + 1
        text = np.searchsorted(starts, low, "right") - 1
        outer = hashes.of(low, high + size) + (low - left).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(text)), pa.array((low - starts[text]).astype(np.int32)),
             pa.array((high - starts[text]).astype(np.int32)),
             pa.array(hashes.of(right, left + size).view(np.int64)), pa.array(outer.view(np.int64))],
            ["key", "low", "high", "inner", "outer"])


def _ranges(batch: pa.RecordBatch, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and limits, as places in the batch, of the ``ranges`` of each text."""
    lists = batch.column("ranges")
    text = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(lists).to_numpy())
    low, high = (lists.flatten().field(name).to_numpy() for name in ("low", "high"))
    return text, starts[text] + low, starts[text] + high


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Every single window that starts in the given ranges."""
    for batch in steps(batches, "text"):
        data, starts = utf8(batch.column("text"))
        text, low, high = _ranges(batch, starts)
        count = high - low + 1
        first = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        text = np.repeat(text, count)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(text)), pa.array((first - starts[text]).astype(np.int32)),
             pa.array(StretchHash(data).of(first, first + size).view(np.int64))], ["key", "low", "window"])


def _cut_out(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the windows that start in the given ranges."""
    for batch in steps(batches, "text"):
        data, starts = utf8(batch.column("text"))
        text, low, high = _ranges(batch, starts)
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, low, 1)
        np.add.at(change, high + size, -1)
        gone = np.cumsum(change)[:-1] > 0
        total = np.append(0, np.cumsum(gone))
        begins = gone & ~np.append(False, gone[:-1])
        begins[starts[:-1][starts[:-1] < len(data)]] |= gone[starts[:-1][starts[:-1] < len(data)]]
        finishes = gone & ~np.append(gone[1:], False)[:len(gone)]
        last = starts[1:][starts[1:] > starts[:-1]] - 1
        finishes[last] |= gone[last]
        spans = np.append(0, np.cumsum(begins))[starts]
        owner = np.repeat(starts[:-1], np.diff(spans))
        removed = pa.StructArray.from_arrays(
            [pa.array(np.flatnonzero(begins) - owner), pa.array(np.flatnonzero(finishes) + 1 - owner)], ["start", "end"])
        left = np.append(0, np.cumsum(~gone))[starts]
        kept = data[~gone].tobytes()
        parts = [kept[a:b] for a, b in zip(left, left[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(total[starts])), pa.array(np.diff(spans)),
             pa.ListArray.from_arrays(pa.array(spans, pa.int32()), removed),
             pa.array(parts, pa.binary()), pa.array([x.decode(errors="ignore") for x in parts], pa.string())],
            ["key", "n_removed", "n_spans", "removed", "kept", "kept_text"])


def _over_texts(texts: DataFrame, ranges: DataFrame, work, schema: str) -> DataFrame:
    """Run ``work`` over the texts that have ranges ``key, low, high``."""
    listed = ranges.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return texts.select("key", "text").join(listed, "key").mapInArrow(work, schema)


def find_repeats(documents: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """What is left of each text that holds a repeat.

    Returns ``key, n_removed, n_spans, removed, kept, kept_text``: the ``xxhash64``
    of the text, the numbers of removed bytes and of runs of them, where each run
    starts and ends, the remaining UTF-8 bytes, and these as text without
    characters that were cut in half.
    Every byte goes that lies in a string of ``size`` bytes which also starts
    at another place, in the same text or another row.
    """
    texts = documents.select(text_of("text").alias("text")).where(F.octet_length("text") >= size)
    texts = texts.select(F.xxhash64("text").alias("key"), "text")
    copied = (texts.select("key", F.octet_length("text").alias("_bytes")).groupBy("key")
              .agg(F.count("*").alias("_rows"), F.max("_bytes").alias("_bytes")).where("_rows > 1")
              .select("key", F.col("_bytes").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
                      F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("_bytes").cast("long").alias("end")))
                      .alias("removed"), F.lit(b"").alias("kept"), F.lit("").alias("kept_text")))

    phrases = written(texts.mapInArrow(partial(_phrases, size=size),
                                       "key long, number int, phrase long, length int"), "phrases")
    # Two cuts that any repeat holds are at least so far apart.
    suffixes = merge_suffixes(phrases, size - 2 * _reach(size) + GRAM)
    near = suffixes.groupBy("key").agg(F.collect_set("number").alias("numbers"))
    texts = written(texts.dropDuplicates(["key"]).join(near, "key"), "texts")

    segments = written(texts.mapInArrow(partial(_segments, size=size),
                                        "key long, low int, high int, inner long, outer long"), "segments")
    # Equal segments repeat each other as a whole. Of segments that only have their inner part
    # in common, one of each kind is looked at window by window.
    kinds = written(segments.groupBy("inner", "outer").agg(
        F.count("*").alias("rows"), F.min(F.struct("key", "low", "high")).alias("first")), "kinds")
    alike = written(kinds.groupBy("inner").agg(F.count("*").alias("_rows"), F.sum("rows").alias("_all"))
                    .where("_all > 1").select("inner", "_rows", F.col("_rows").alias("kinds")), "alike")
    judged = written(join_counted(kinds, alike, ["inner"], "inner"), "judged")
    equal = judged.where("rows > 1").select("inner", "outer", F.col("rows").alias("_rows"))
    whole = join_counted(segments, equal, ["inner", "outer"]).select("key", "low", "high")
    windows = written(_over_texts(texts, judged.where("kinds > 1").select("first.*"), partial(_windows, size=size),
                                  "key long, low int, window long"), "windows")
    again = written(windows.groupBy("window").agg(F.count("*").alias("_rows")).where("_rows > 1"), "again")
    single = join_counted(windows, again, ["window"]).select("key", "low", F.col("low").alias("high"))
    found = _over_texts(texts, whole.union(single), partial(_cut_out, size=size), REMAINS)
    return found.join(copied, "key", "left_anti").union(copied)


def remove_repeats(documents: DataFrame, size: int = REPEAT_BYTES) -> DataFrame:
    """Cut repeated passages out of ``text``; all other columns and rows stay.

    Texts without a repeat stay as they are, null ones too.
    """
    found = find_repeats(documents, size).select(
        F.col("key").alias("_key"), F.col("kept_text").alias("_kept"))
    return (documents.withColumn("_key", F.xxhash64(text_of("text"))).join(found, "_key", "left")
            .withColumn("text", F.coalesce("_kept", "text")).select(documents.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, at which bytes, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", text_of("text").alias("text"))
    found = find_repeats(documents).select("key", "n_removed", "n_spans", "removed", F.sha2("kept", 256).alias("_kept"))
    own = documents.select("doc_id", F.xxhash64("text").alias("key"),
                           F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("_all"))
    none = F.lit(0).cast("long")
    return own.join(found, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("_kept", "_all").alias("kept_sha256"),
        F.coalesce("removed", F.array().cast("array<struct<start:long,end:long>>")).alias("removed"))
