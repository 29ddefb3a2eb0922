"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own look and that of the lines
around it. The chance that a line is good, by forward-backward over the whole
document, is averaged with line lengths as weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.common import read_table, steps, text_of, utf8
from txnrisk.llm.words import find_words, word_hashes

# Labelled documents that the field is fitted on at most, and their longest text in bytes.
SAMPLE_ROWS = 5000
SAMPLE_BYTES = 20_000
FIT_STEPS, FIT_RATE, PENALTY = 300, 0.05, 1.0
GOOD_SCORE = 0.5
NEWLINE = 10

_BYTES = np.arange(256)
KINDS = np.stack([
    (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57),
    _BYTES >= 128, _BYTES <= 32, np.isin(_BYTES, list(b".,;:'\"()-?")),
    _BYTES == ord("!"), _BYTES == ord("|"), np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{}~"))])


def line_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and where the lines of each text start.

    Per line: shares of letter, digit, space and sign bytes, length, word
    length, and share of words that repeat the word before; then the same for
    the previous and the next line, zero at the ends of a text. An empty text
    has one empty line.
    """
    breaks = np.flatnonzero(data == NEWLINE)
    texts = np.arange(len(starts) - 1)
    owner = np.concatenate([texts, np.searchsorted(starts, breaks, "right") - 1])
    first = np.concatenate([starts[:-1], breaks + 1])
    order = np.lexsort((first, owner))
    owner, first = owner[order], first[order]
    last = np.append(first[1:], len(data))
    length = np.maximum(last - first, 1)

    kind = np.zeros((len(first), len(KINDS) + 3), np.float32)
    line_of = np.repeat(np.arange(len(first)), last - first)
    for i, members in enumerate(KINDS):
        kind[:, i] = np.bincount(line_of[members[data]], minlength=len(first)) / length
    words, _ = word_hashes(data, starts)
    line = line_of[find_words(data, starts)[0]]
    count = np.bincount(line, minlength=len(first))
    again = np.append(False, (words[1:] == words[:-1]) & (line[1:] == line[:-1]))[:len(words)]
    kind[:, -3] = np.log1p(last - first)
    kind[:, -2] = np.log1p(length / np.maximum(count, 1))
    kind[:, -1] = np.bincount(line[again], minlength=len(first)) / np.maximum(count, 1)

    same = (owner[1:] == owner[:-1])[:, None]
    before, after = np.zeros_like(kind), np.zeros_like(kind)
    before[1:], after[:-1] = kind[:-1] * same, kind[1:] * same
    return np.hstack([kind, before, after]), last - first, np.searchsorted(owner, np.arange(len(starts)))


@dataclass(frozen=True)
class LineField:
    """A fitted field: line weights and the scores of two labels in a row."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last one is the constant
    steps: np.ndarray  # [label, next label]; label 1 is good

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and expected number of each two labels in a row.

        ``first`` says where the lines of each text start, and where the last end.
        """
        score = (features - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]
        here = np.exp(np.stack([np.minimum(0, -score), np.minimum(0, score)], axis=1))
        count, go = np.diff(first), np.exp(self.steps - self.steps.max())
        order = np.argsort(-count, kind="stable")
        lines, live = first[:-1][order], np.searchsorted(-count[order], -np.arange(count.max(initial=0)))
        ahead, back = here.copy(), np.ones_like(here)
        ahead[lines] /= ahead[lines].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t, n in enumerate(live[1:], 1):
            now = lines[:n] + t
            value = ahead[now - 1] @ go * here[now]
            ahead[now] = value / value.sum(axis=1, keepdims=True)
        for t in range(len(live) - 1, 0, -1):
            now = lines[:live[t]] + t
            value = here[now] * back[now]
            both = ahead[now - 1][:, :, None] * go * value[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            value = value @ go.T
            back[now - 1] = value / value.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), pairs

    def scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Quality of each text: the chances of its lines, weighted by length."""
        features, length, first = line_features(data, starts)
        good, _ = self.marginals(features, first)
        weight = length + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])


def fit_field(features: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineField:
    """Fit the field to texts whose lines all carry the label of their text."""
    label = np.repeat(good.astype(float), np.diff(first))
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    inputs = np.hstack([(features - mean) / scale, np.ones((len(features), 1))])
    more = np.diff(first) - 1
    seen = np.diag([more[~good].sum(), more[good].sum()]).astype(float)
    value = np.zeros(inputs.shape[1] + 4)
    slope, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, FIT_STEPS + 1):  # Adam on the penalised likelihood
        field = LineField(mean, scale, value[:-4], value[-4:].reshape(2, 2))
        chance, pairs = field.marginals(features, first)
        gain = np.append(inputs.T @ (label - chance), seen - pairs) - PENALTY * value
        gain /= len(features)
        slope, spread = 0.9 * slope + 0.1 * gain, 0.99 * spread + 0.01 * gain ** 2
        value = value + FIT_RATE * slope / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(mean, scale, value[:-4], value[-4:].reshape(2, 2))


def learn_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> LineField:
    """Fit the field on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad; rows with a null are left
    out). Without any labelled document every text scores one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    sample = (documents.select("doc_id", text_of("text").alias("text"))
              .where(F.octet_length("text") <= SAMPLE_BYTES)
              .join(F.broadcast(chosen), "doc_id").select("text", "quality").toArrow().combine_chunks())
    if not sample.num_rows:
        width = 3 * (len(KINDS) + 3)
        return LineField(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    features, counts = [], [np.zeros(1, np.int64)]
    for part in steps(sample.to_batches(), "text"):
        found, _, first = line_features(*utf8(part.column("text")))
        features.append(found)
        counts.append(np.diff(first))
    good = sample.column("quality").to_numpy() == 1
    return fit_field(np.concatenate(features), np.cumsum(np.concatenate(counts)), good)


def quality_score(field: LineField, text: str = "text") -> Column:
    """Score from 0 (bad) to 1 (good) of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [field.scores(*utf8(part.column("text"))) for part in steps([batch], "text")]
        return pa.array(np.concatenate([np.empty(0), *found]))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a field learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    field = learn_quality(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), quality_score(field).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
