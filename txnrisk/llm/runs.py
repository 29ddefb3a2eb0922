"""Stretches of text that repeat the same words over and over, and texts without them.

A run is a stretch of words in which each word equals the one a period later,
four periods long at least. Short periods are found by comparing the text with
itself at each lag. Longer ones are found by minimizers, at one scale for every
doubling of the period: of all word runs that start in a window, the one with
the least hash is marked. Inside a run, windows a period apart hold the same
words, so equal marks follow each other at that distance. Each such pair is
extended in both directions as far as the words agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from txnrisk.llm.common import mix, steps, utf8
from txnrisk.llm.words import StretchHash, find_words

REPEATS = 4  # a run's least length, in periods
LEAST_WORDS = 6  # and in words
SHORTEST_SCALE = 3  # periods under 2 ** 3 are compared lag by lag
_TOP_LEVEL = 10  # word runs of up to 2 ** 10 words are compared at once
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_BREAK = np.uint64(0xA0761D6478BD642F)
_TYPE = pa.struct({"runs": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})),
                   "collapsed": pa.string()})


def _doubled(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs of ``2 * size`` words from those of ``size`` words."""
    return mix(grams[:-size] * _PAIR + grams[size:])


def _sliding(pick: np.ufunc, values: np.ndarray, scale: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each window of ``2 ** scale`` values."""
    for level in range(scale):
        values = pick(values[:-(1 << level)], values[1 << level:])
    return values


def _minimizer_pairs(grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of marks that recur after ``2 ** scale`` to twice as many words, and that distance."""
    window = 1 << scale
    if len(grams) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    least = np.pad(_sliding(np.minimum, grams, scale), window - 1)
    marked = np.flatnonzero(_sliding(np.maximum, least, scale) == grams)
    marked = marked[np.argsort(grams[marked], kind="stable")]
    apart = np.diff(marked)
    pairs = (np.diff(grams[marked]) == 0) & (apart >= window) & (apart < 2 * window)
    return marked[:-1][pairs], apart[pairs]


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` on (or before ``a``) equal those at ``b``, for ``a < b``."""
    reach = np.zeros(len(a), np.int64)
    live = np.arange(len(a))
    for level in range(len(levels) - 1, -1, -1):
        grams, size = levels[level], 1 << level
        live = np.arange(len(a))
        while len(live):
            shift = reach[live] if forward else -reach[live] - size
            first, second = a[live] + shift, b[live] + shift
            live, first, second = (x[(first >= 0) & (second < len(grams))] for x in (live, first, second))
            live = live[grams[first] == grams[second]]
            reach[live] += size
            if level < len(levels) - 1:
                break
    return reach


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in an array of word hashes, by start and period.

    ``longest`` bounds the length of a run. A run has the smallest period that
    fits it, and no neighbouring word continues it.
    """
    found = []
    for period in range(1, 1 << SHORTEST_SCALE):
        same = np.zeros(max(0, len(words) - period) + 2, np.int8)
        same[1:-1] = words[:-period] == words[period:]
        change = np.diff(same)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        found.append((start, end - start + period, np.full(len(start), period)))

    levels, grams, scale = [words], words, 0
    while REPEATS << scale <= longest:
        grams = _doubled(grams, 1 << scale)
        if scale < _TOP_LEVEL:
            levels.append(grams)
        if scale >= SHORTEST_SCALE:
            place, period = _minimizer_pairs(grams, scale)
            found.append((place, np.zeros_like(place), period))
        scale += 1
    place, length, period = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    open_ = np.flatnonzero(length == 0)  # pairs of marks, not extended yet
    a, b = place[open_], place[open_] + period[open_]
    before = _agreement(levels, a, b, forward=False)
    length[open_] = before + _agreement(levels, a, b, forward=True) + period[open_]
    place[open_] -= before

    long = length >= np.maximum(LEAST_WORDS, REPEATS * period)
    place, length, period = place[long], length[long], period[long]
    # A stretch also has every multiple of its period; the least comes first.
    order = np.lexsort((period, length, place))
    place, length, period = place[order], length[order], period[order]
    first = np.ones(len(place), bool)
    first[1:] = (np.diff(place) != 0) | (np.diff(length) != 0)
    place, length, period = place[first], length[first], period[first]
    order = np.lexsort((period, place))
    return place[order], length[order], period[order]


def _joined(data: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray, rows: int) -> pa.Array:
    """One text per row: its words, each ``data[first:last]``, joined by single spaces."""
    ends_text = np.append(text[1:] != text[:-1], True)[:len(text)]
    size = last - first + ~ends_text
    stop = np.cumsum(size)
    out = np.append(data, np.uint8(0))[np.repeat(first - (stop - size), size) + np.arange(size.sum())]
    out[stop[~ends_text] - 1] = ord(" ")
    starts = np.append(0, np.cumsum(np.bincount(text, size, rows))).astype(np.int32)
    return pa.StringArray.from_buffers(rows, pa.py_buffer(starts), pa.py_buffer(out))


def _runs_of(texts: pa.Array) -> pa.Array:
    """Runs of each text, and the text without their repetitions."""
    data, starts = utf8(texts)
    rows = len(texts)
    first, last = find_words(data, starts)
    text = np.searchsorted(starts, first, "right") - 1
    count = np.bincount(text, minlength=rows)
    # Each text is followed by a value that no other has, which no run can hold.
    words = mix(_BREAK * np.arange(1, len(first) + rows + 1, dtype=np.uint64))
    places = np.arange(len(first)) + text
    words[places] = StretchHash(data).of(first, last)
    place, length, period = find_runs(words, int(count.max(initial=0)))

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, place + period, 1)
    np.add.at(change, place + length, -1)
    kept = np.cumsum(change)[places] == 0
    begins = np.append(0, np.cumsum(count + 1))
    owner = np.searchsorted(begins, place, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(place - begins[owner]), pa.array(length), pa.array(period)],
                                      ["start", "length", "period"])
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), runs),
         _joined(data, first[kept], last[kept], text[kept], rows)], ["runs", "collapsed"])


def add_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the repetitive stretches of a text column, and the text without them.

    ``runs`` lists ``start`` (from 0), ``length`` and ``period`` in words, by
    start and period. ``collapsed`` has the words of the text joined by single
    spaces, without those that a run repeats after its first period. Words end
    at ASCII white space. A null text counts as empty, which has no runs.
    Columns of these names are replaced.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def text_runs(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [_runs_of(part.column("text")).cast(_TYPE) for part in steps([batch], "text")]
        return pa.concat_arrays([pa.array([], _TYPE), *found])

    found = F.col("_found")
    return (df.withColumn("_found", text_runs(text)).drop("runs", "collapsed")
            .withColumns({"runs": found["runs"], "collapsed": found["collapsed"]}).drop("_found"))


def strongest_run(runs: Column) -> Column:
    """The run that repeats most often for its period, the first of several; null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")))
    return F.array_max(ranked)["run"]


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest, and digests of runs and collapsed text."""
    best = F.col("_best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (add_runs(documents.select("doc_id", "text")).withColumn("_best", strongest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
                    F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
