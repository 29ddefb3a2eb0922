"""URL filter: all wildcard rules tried at once by one bit-parallel automaton.

Every rule becomes a run of state bits packed into 64-bit words (Shift-And).
One step per character moves the states of all rules, for all URLs of a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.common import read_table, utf8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAK = "#"  # between host and path; neither can hold it


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains and a path prefix; ``*`` matches any run."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{_BREAK}{self.path}*"


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


class GlobAutomaton:
    """Simulates many ``*`` patterns together over whole strings."""

    def __init__(self, globs: Sequence[str]):
        states, starts, ends, loops = 0, [], [], []
        moves: list[tuple[int, int]] = []
        for glob in globs:
            starts.append(states)
            for byte in glob.encode():
                if byte == ord("*"):
                    loops.append(states)
                else:
                    states += 1
                    moves.append((byte, states))
            ends.append(states)
            states += 1
        self.words = max(1, -(-states // 64))
        self.start, self.loop = self._pack(starts), self._pack(loops)
        self.moves = np.zeros((256, self.words), np.uint64)
        for byte, state in moves:
            self.moves[byte] |= self._pack([state])
        self.ends = np.array(ends, np.int64)

    def _pack(self, states: Sequence[int]) -> np.ndarray:
        bits = np.zeros(self.words, np.uint64)
        for state in states:
            bits[state // 64] |= np.uint64(1 << state % 64)
        return bits

    def match(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether each string (rows) fits each pattern (columns)."""
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")  # longest first: the unfinished stay in front
        first, lengths = starts[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for i in range(lengths[0] if len(lengths) else 0):
            live = np.searchsorted(-lengths, -i)
            now = state[:live]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (shifted & self.moves[data[first[:live] + i]]) | (now & self.loop)
        fits = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        found = np.empty(fits.shape, bool)
        found[order] = fits.astype(bool)
        return found


def url_host(url: str) -> Column:
    """What lies between the first ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: str) -> Column:
    """The path after the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")


def judge_urls(df: DataFrame, url: str = "url", rules: Sequence[UrlRule] = RULES,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and its ``verdict`` to every row.

    Of the rules that fit, the one with the longest text decides (the earlier
    one of two equally long). Where none fits, also for null or malformed
    URLs, ``rule`` is null and the verdict is ``default``. Columns of these
    names are replaced.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([r.glob for r in ranked])

    @F.pandas_udf("int")
    def first_fit(canonical: pd.Series) -> pd.Series:
        fits = automaton.match(*utf8(pa.array(canonical, pa.string())))
        return pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1), len(ranked))
                         if ranked else np.zeros(len(fits), int))

    def pick(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("string") for v in values]), F.col("_fit") + 1)

    return (df.withColumns({"host": url_host(url), "path": url_path(url)})
            .withColumn("_fit", first_fit(F.concat(F.lit("."), "host", F.lit(_BREAK), "path")))
            .withColumns({"rule": pick([*(r.name for r in ranked), None]),
                          "verdict": pick([*(r.verdict for r in ranked), default])})
            .drop("_fit"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the rule list."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
