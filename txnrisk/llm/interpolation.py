"""Language-model scores by deleted interpolation.

The probability of a word mixes maximum-likelihood estimates from word pairs
and from single words with a uniform share. The weights of the mixture depend
on how often the previous word was seen. They are learned by expectation
maximisation on part of the training texts, whose own counts are deleted first.

Texts are dealt into shards of bounded size. A shard sends each distinct n-gram
once, packed, and gets the counts over all shards back, so frequent n-grams
weigh no more than others in any shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.common import mix, read_table, steps, text_of, utf8, written
from txnrisk.llm.words import ngram_hashes, word_hashes

SHARD_BYTES = 4 << 20
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
ORDERS = (1, 2)
HELD_OUT, FOR_WEIGHTS, FOLDS = 0, 1, 10
_STEPS = 4  # estimates are told apart by quarters of a power of two when weights are learned
_NEVER = -10_000
EM_PASSES = 60
SCORES = ("doc_id long, fold int, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


@dataclass(frozen=True)
class Mixture:
    """Interpolation weights by context frequency, and the size of the training text."""

    tokens: int
    types: int
    weights: np.ndarray  # a row per power of two of the context's count: pair, word, uniform

    @staticmethod
    def bucket(context: np.ndarray) -> np.ndarray:
        return np.frexp(context.astype(float))[1]


def _tokens(text: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of the texts with an end after each, the token before each, and the text number."""
    rows, words, owner = 0, [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for part in steps(pa.table({"text": text}).combine_chunks().to_batches(), "text"):
        found, number = word_hashes(*utf8(part.column("text")))
        words.append(found)
        owner.append(number + rows)
        rows += part.num_rows
    words, owner = np.concatenate(words), np.concatenate(owner)
    ends = np.cumsum(np.bincount(owner, minlength=rows) + 1) - 1
    tokens = np.full(len(words) + rows, END, np.uint64)
    tokens[np.arange(len(words)) + owner] = words
    return tokens, np.append(END, tokens[:-1])[:len(tokens)], np.searchsorted(ends, np.arange(len(tokens)))


def _keys(tokens: np.ndarray, before: np.ndarray, order: int) -> np.ndarray:
    """One key per token: its own hash, or that of the pair it ends."""
    return mix(tokens) if order == 1 else mix(before * np.uint64(31) + mix(tokens))


def _pack(values: np.ndarray) -> bytes:
    """Numbers with their high bytes together, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind)[:, 0]


def _count_in_shards(shards: DataFrame, bits: int) -> DataFrame:
    """Counts of every distinct n-gram of each shard over all shards, in key order."""

    def request(table: pa.Table) -> pa.Table:
        tokens, before, owner = _tokens(table.column("text"))
        folds = table.column("fold").to_numpy()
        weight = (folds != HELD_OUT)[owner]
        del owner
        out = []
        for order in ORDERS:
            keys, index = np.unique(_keys(tokens, before, order), return_inverse=True)
            counts = np.bincount(index, weight).astype(np.uint32)
            del index
            cuts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
            for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                if high > low:
                    gaps = np.diff(keys[low:high], prepend=np.uint64(0))
                    out.append((order, part, table.column("shard")[0].as_py(),
                                bool(folds[0] == FOR_WEIGHTS), _pack(gaps), _pack(counts[low:high])))
        return pa.Table.from_arrays([pa.array(x) for x in zip(*out)],
                                    ["grams", "part", "shard", "deleted", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(x, np.uint64), dtype=np.uint64) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([_unpack(x, np.uint32) for x in table.column("counts").to_pylist()])
        deleted = np.repeat(table.column("deleted").to_numpy(), [len(x) for x in keys])
        ends = np.cumsum([len(x) for x in keys])[:-1]
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(index, counts).astype(np.int64)
        held = np.bincount(index, counts * deleted).astype(np.int64)
        first = np.arange(len(keys)) == 0
        return pa.table({
            "grams": table.column("grams"), "part": table.column("part"), "shard": table.column("shard"),
            "total": [_pack(x) for x in np.split(total[index], ends)],
            "held": [_pack(x) for x in np.split(held[index], ends)],
            "types": np.where(first, np.count_nonzero(total), 0),
            "kept_types": np.where(first, np.count_nonzero(total - held), 0),
            "tokens": np.where(first, total.sum(), 0), "kept_tokens": np.where(first, (total - held).sum(), 0)})

    requests = shards.groupBy("shard").applyInArrow(
        request, "grams long, part long, shard long, deleted boolean, keys binary, counts binary")
    return requests.groupBy("grams", "part").applyInArrow(
        count, "grams long, part long, shard long, total binary, held binary, types long, "
               "kept_types long, tokens long, kept_tokens long")


def _looked_up(texts: pa.Table, counts: pa.Table, column: str):
    """Tokens of a shard with the counts of each token, its pair, and the token before it."""
    tokens, before, owner = _tokens(texts.column("text"))
    found = []
    for order in ORDERS:
        mine = counts.filter(pa.compute.equal(counts.column("grams"), order)).select(["part", column]).sort_by("part")
        values = np.concatenate([_unpack(x, np.int64) for x in mine.column(column).to_pylist()])
        keys = _keys(tokens, before, order)
        found.append(values[np.unique(keys, return_inverse=True)[1]])
    word, pair = found
    last = np.flatnonzero(tokens == END)
    context = np.append(word[last[0]], word[:-1])
    return owner, word, pair, context


def _learn_weights(shards: DataFrame, counts: DataFrame, tokens: int, types: int) -> np.ndarray:
    """Mixture weights that make the deleted texts likeliest, from a summary of their tokens.

    The summary tells estimates apart by fractions of a power of two, so its
    size does not grow with the text.
    """

    def level(values: np.ndarray) -> np.ndarray:
        return np.where(values > 0, np.round(_STEPS * np.log2(np.maximum(values, 1e-300))), _NEVER).astype(int)

    def summary(texts: pa.Table, table: pa.Table) -> pa.Table:
        total = _looked_up(texts, table, "total")
        held = _looked_up(texts, table, "held")
        word, pair, context = (a - b for a, b in zip(total[1:], held[1:]))
        cells = np.stack([Mixture.bucket(context), level(pair / np.maximum(context, 1)), level(word / tokens)])
        cells, rows = np.unique(cells, axis=1, return_counts=True)
        return pa.table(dict(zip(("bucket", "pair", "word"), cells)) | {"rows": rows})

    deleted = (shards.where(F.col("fold") == FOR_WEIGHTS).groupBy("shard")
               .cogroup(counts.where("shard < 0").groupBy("shard"))
               .applyInArrow(summary, "bucket long, pair long, word long, rows long"))
    cells = deleted.groupBy("bucket", "pair", "word").agg(F.sum("rows").alias("rows")).toPandas()
    weights = np.full((64, 3), 1 / 3)
    estimates = np.stack([np.where(cells[c] == _NEVER, 0, 2.0 ** (cells[c] / _STEPS)) for c in ("pair", "word")]
                         + [np.full(len(cells), 1 / (types + 1))], axis=1)
    bucket, rows = cells["bucket"].to_numpy(int), cells["rows"].to_numpy(float)
    for _ in range(EM_PASSES if len(cells) else 0):
        share = weights[bucket] * estimates
        share *= (rows / share.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(bucket, s, 64) for s in share.T], axis=1) + 1e-3
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def score_texts(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Log10 probability of every text: see ``SCORES`` for the columns.

    ``documents`` has ``doc_id, text, fold``. Fold 0 is only scored; fold 1
    also teaches the weights; all others are only counted. Tokens are words in
    lower case and the end of the text, which is all that a null or empty text
    has. ``base_score`` is that of single words with 0.1 added to each count.
    An empty table stays empty.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / shard_bytes))
    place = F.xxhash64("doc_id", "text")
    few = max(1, math.ceil(parts / FOLDS))
    shards = documents.select(
        F.col("doc_id").cast("long"), text_of("text").alias("text"), F.col("fold").cast("int"),
        F.when(F.col("fold") == FOR_WEIGHTS, -1 - F.pmod(place, F.lit(few)))
        .otherwise(F.pmod(place, F.lit(parts))).alias("shard"))
    counts = written(_count_in_shards(shards, bits=max(1, (2 * parts).bit_length())), "counts")
    total = counts.where("grams = 1").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                                            ("tokens", "types", "kept_tokens", "kept_types")]).first()
    model = Mixture(total.tokens, total.types,
                    _learn_weights(shards, counts, max(1, total.kept_tokens), total.kept_types))

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        owner, word, pair, context = _looked_up(texts, table, "total")
        weight = model.weights[Mixture.bucket(context)].T
        chance = (weight[0] * pair / np.maximum(context, 1) + weight[1] * word / max(1, model.tokens)
                  + weight[2] / (model.types + 1))
        base = (word + 0.1) / (model.tokens + 0.1 * (model.types + 1))
        rows = texts.num_rows
        return pa.table({
            "doc_id": texts.column("doc_id"), "fold": texts.column("fold"),
            "n_tokens": np.bincount(owner, minlength=rows),
            "n_known": np.bincount(owner[word > 0], minlength=rows),
            "train_tokens": np.full(rows, model.tokens),
            "base_score": np.bincount(owner, np.log10(base), rows),
            "score": np.bincount(owner, np.log10(chance), rows)})

    return (shards.groupBy("shard").cogroup(counts.select("shard", "grams", "part", "total").groupBy("shard"))
            .applyInArrow(score, SCORES))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", fold.alias("fold"))
    return score_texts(documents).select(
        "doc_id", (F.col("fold") == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
