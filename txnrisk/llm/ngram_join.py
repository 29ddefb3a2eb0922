"""Similarity join of documents on their word n-grams.

Documents that could be similar at all are first brought together by keys over
parts of their n-gram sets. The documents-by-n-grams matrix of each such block
is then multiplied with its transpose: the product holds the exact overlap of
every pair, and pairs below the bound that their sizes set are discarded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from txnrisk.llm.common import mix, read_table, steps, utf8, written
from txnrisk.llm.components import connected_components
from txnrisk.llm.words import ngram_hashes, word_hashes

NGRAM_WORDS = 4
MIN_PERCENT = 85
# Size of a block: the n-grams of its documents, each counted with some more for its row.
BLOCK_SIZE, ROW_SIZE = 1 << 20, 512
# Sets of up to so many n-grams are brought together by pairs of n-grams, larger ones by parts.
SMALL_SET = 20
KEYS, SAME_PART = 80, 0.2
SKETCH = "doc_id long, n_shingles long, digest long, keys array<long>"
LINKED = "doc_id long, root long, digest long, n_shingles long, near long, links array<long>"


def ngram_sets(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct n-grams of each text, sorted by both.

    A text of fewer words has one n-gram of all its words.
    """
    words, text = word_hashes(data, starts)
    grams = ngram_hashes(words, size)
    whole = text[:len(grams)] == text[size - 1:]
    found, owner = [grams[whole]], [text[:len(grams)][whole]]
    count = np.bincount(text, minlength=len(starts) - 1)
    first = np.cumsum(count) - count
    for short in range(1, size):
        rows = np.flatnonzero(count == short)
        found.append(ngram_hashes(words, short)[first[rows]])
        owner.append(rows)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[:len(found)]
    return owner[new], found[new]


def set_digests(owner: np.ndarray, grams: np.ndarray, rows: int, size: int) -> np.ndarray:
    """One number for the n-gram set of each text."""
    digest = np.zeros(rows, np.uint64)
    np.add.at(digest, owner, mix(grams ^ np.uint64(size)))
    return digest.view(np.int64)


def _size_classes(largest: int) -> np.ndarray:
    """Upper bounds of the set sizes that share a way of making keys."""
    bounds = [SMALL_SET]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 3 // 2)
    return np.array(bounds)


def candidate_keys(owner: np.ndarray, grams: np.ndarray, rows: int,
                   percent: int = MIN_PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Text number and value of keys, one of which any two similar sets have in common.

    Sets of sizes a and b that are similar differ in at most
    ``(100 - percent) * (a + b) / (100 + percent)`` n-grams. They are cut by
    hash into so many parts that each part, which is a key, is the same in both
    with a chance of ``SAME_PART`` or more, and ``KEYS`` parts are made; all of
    them differ less than once in ten million pairs just at the limit. Small
    sets always agree in two of their first n-grams instead.
    """
    sizes = np.bincount(owner, minlength=rows)
    bounds = _size_classes(sizes.max(initial=0) * 100 // percent + 1)
    own = np.searchsorted(bounds, sizes)
    above = sizes * 100 // percent > bounds[own]  # may have a similar set in the next class
    rank = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    texts, keys = [], []

    prefix = np.where(own == 0, sizes - -(-sizes * percent // 100) + 2, 0)
    head = np.flatnonzero(rank < prefix[owner])
    for lag in range(1, int(prefix.max(initial=0))):
        pair = head[:-lag][owner[head[:-lag]] == owner[head[lag:]]] if lag < len(head) else head[:0]
        texts.append(owner[pair])
        keys.append(mix(grams[pair] * np.uint64(3) + grams[pair + lag]))

    differ = np.maximum(1, 2 * bounds * (100 - percent) // (100 + percent))
    parts_of = np.ceil(1 / (1 - SAME_PART ** (1 / differ))).astype(np.int64)
    for level in (own, own + 1):
        use = (level > 0) & (sizes > 0) & (above | (level == own))
        parts = parts_of[np.minimum(level, len(bounds) - 1)]
        members = np.flatnonzero(use[owner])
        for turn in range(KEYS):
            members = members[turn * parts[owner[members]] < KEYS]
            if not len(members):
                break
            at = owner[members]
            part = (mix(grams[members] + np.uint64(turn + 1)) >> np.uint64(33)).astype(np.int64) % parts[at]
            part += turn * parts[at]
            made = part < KEYS
            sums = np.zeros(rows * KEYS, np.uint64)
            np.add.at(sums, at[made] * KEYS + part[made], mix(grams[members[made]] ^ np.uint64(percent)))
            filled = np.flatnonzero(sums)
            text = filled // KEYS
            texts.append(text)
            keys.append(mix(sums[filled] + (filled % KEYS + level[text] * KEYS).astype(np.uint64)))
    return np.concatenate(texts), np.concatenate(keys)


def sketch_documents(documents: DataFrame, size: int = NGRAM_WORDS,
                     percent: int = MIN_PERCENT) -> DataFrame:
    """Set size, set digest and candidate keys of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            rows = batch.num_rows
            owner, grams = ngram_sets(*utf8(batch.column("text")), size)
            text, keys = candidate_keys(owner, grams, rows, percent)
            keys = keys[np.argsort(text, kind="stable")].view(np.int64)
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=rows)),
                 pa.array(set_digests(owner, grams, rows, size)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))],
                ["doc_id", "n_shingles", "digest", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def overlaps(owner: np.ndarray, grams: np.ndarray, rows: int) -> np.ndarray:
    """The product of the texts-by-n-grams matrix with its transpose, above the diagonal."""
    order = np.lexsort((owner, grams))
    owner, grams = owner[order], grams[order]
    counts = np.zeros(rows * rows, np.int32)
    left, lag = np.arange(len(grams)), 1
    while len(left := left[left + lag < len(grams)]):
        left = left[grams[left + lag] == grams[left]]
        np.add.at(counts, owner[left] * rows + owner[left + lag], 1)
        lag += 1
    return counts.reshape(rows, rows)


def _linked(table: pa.Table, size: int, percent: int) -> pa.Table:
    """The links of a block: for each linked text the smallest id they lead to, and the similar sets.

    Two sets may meet in several blocks. ``links``, and ``near``, the number of
    documents behind them, hold each pair in one of these only.
    """
    table = table.combine_chunks()
    table = table.take(pa.array(np.argsort(table.column("doc_id").to_numpy())))
    ids, wanted, copies, late, side = (table.column(name).to_numpy() for name in (
        "doc_id", "digest", "copies", "late", "side"))
    rows = len(ids)
    owner, grams = ngram_sets(*utf8(table.column("text").combine_chunks()), size)
    both = overlaps(owner, grams, rows)
    sizes = np.bincount(owner, minlength=rows)
    near = (both > 0) & ((100 + percent) * both >= percent * (sizes[:, None] + sizes))
    near |= near.T | np.eye(rows, dtype=bool)
    root = np.arange(rows)
    while (lower := np.where(near, root, rows).min(axis=1, initial=rows)).tolist() != root.tolist():
        root = lower

    # Rows that share an id bring each other's texts along; each set counts once.
    digest = set_digests(owner, grams, rows, size)
    own = np.flatnonzero(digest == wanted)
    counted = np.zeros(rows, bool)
    counted[own[np.unique(digest[own], return_index=True)[1]]] = True
    near &= counted[:, None] & counted & (late[:, None] | late) & ((side[:, None] != side) | (side == 0))
    np.fill_diagonal(near, False)
    left, right = np.nonzero(near)
    ends = np.append(0, np.cumsum(np.bincount(left, minlength=rows)))
    total = np.append(0, np.cumsum(copies[right]))[ends]
    found = pa.table({
        "doc_id": ids, "root": ids[root], "digest": digest, "n_shingles": sizes, "near": np.diff(total),
        "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[right]))})
    return found.filter(pa.array((root != np.arange(rows)) | (np.diff(ends) > 0)))


def _blocks(members: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Deal ``doc_id, root, n_shingles, digest, copies`` into blocks, so that all similar pairs meet in one.

    Groups of candidates that fit into a block stay whole, and share blocks. A
    larger group is split by set size, where each document also joins the next
    larger ones. What is still too large is cut by hash, and each two cuts form
    a block.

    ``late`` and ``side`` single out one block of each pair: that of the larger
    one's size, where ``late`` holds for either, and of just their cuts, where
    ``side`` differs or is 0.
    """
    size = F.col("n_shingles") + ROW_SIZE
    counts = members.groupBy("root").agg(F.sum(size).alias("_size"))
    members = members.join(counts, "root")
    fits = F.col("_size") <= block_size
    total = members.where(fits).agg(F.sum(size)).first()[0] or 0
    bins = max(1, total * 2 // block_size)
    small = members.where(fits).select(
        "doc_id", "digest", "copies", F.lit(True).alias("late"), F.lit(0).alias("side"), F.concat_ws(
            "/", F.lit("small"), F.pmod(F.xxhash64("root"), F.lit(bins))).alias("block"))

    step = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)))
    large = members.where(~fits).select("doc_id", "digest", "copies", "root", "n_shingles", step.alias("first_step"),
                                        F.explode(F.array(step, step + 1)).alias("step"))
    cuts = large.groupBy("root", "step").agg(F.sum(size).alias("_size")).withColumn(
        "cuts", F.when(F.col("_size") <= block_size, 1).otherwise(F.ceil(F.col("_size") * 2 / block_size)))
    own = F.pmod(F.xxhash64("doc_id"), "cuts")
    large = (large.join(cuts, ["root", "step"])
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
             .select("doc_id", "digest", "copies", (F.col("step") == F.col("first_step")).alias("late"),
                     F.signum(own - F.col("other")).cast("int").alias("side"),
                     F.concat_ws("/", "root", "step", F.least(own, "other"), F.greatest(own, "other")).alias("block")))
    return small.union(large)


def similar_documents(documents: DataFrame, size: int = NGRAM_WORDS, percent: int = MIN_PERCENT,
                      block_size: int = BLOCK_SIZE) -> DataFrame:
    """Link documents whose n-gram sets are similar, and group them.

    Returns ``doc_id, n_shingles, component_id, n_links, copy_of, links``. Two
    documents link when their overlap is at least ``percent`` of their union;
    the component is the smallest id that links lead to, and ``n_links`` the
    number of other documents that a document itself is similar to.

    Equal sets are joined once, for all their documents: ``copy_of`` is the
    smallest id with the same set, and only its row has ``links``, which name
    every other similar set by its smallest id. They are null for the copies.

    Null, empty and blank texts have no n-grams and stand alone. Rows with the
    same id are one document. ``percent`` is at least 70.
    """
    sketches = written(sketch_documents(documents, size, percent), "sketches")
    sets = sketches.select("doc_id", "n_shingles", "digest").where("n_shingles > 0")
    first = sets.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.count_distinct(F.struct("doc_id")).alias("copies"))

    keys = sketches.select("doc_id", F.explode("keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("_last"))
              .where("b < _last").drop("_last"))
    candidates = connected_components(
        keys.join(shared, "key").where("doc_id > b").select(F.col("doc_id").alias("a"), "b"))
    members = written(first.join(candidates, F.col("first") == F.col("node"))
                      .select(F.col("first").alias("doc_id"), "root", "n_shingles", "digest", "copies"), "members")

    blocks = _blocks(members, percent, block_size).join(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    linked = written(blocks.groupBy("block").applyInArrow(
        lambda table: _linked(table, size, percent), LINKED), "linked")
    roots = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    near = linked.groupBy("digest", "n_shingles").agg(
        F.sum("near").alias("near"), F.flatten(F.collect_list("links")).alias("links"))
    classes = (first.join(roots, F.col("first") == F.col("node"), "left")
               .join(near, ["digest", "n_shingles"], "left")
               .select("digest", "n_shingles", "first", F.coalesce("root", "first").alias("component_id"),
                       (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "links"))
    alone = F.array().cast("array<long>")
    copy_of = F.coalesce("first", "doc_id")
    return (sketches.select("doc_id", "n_shingles", "digest")
            .join(classes, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), copy_of.alias("copy_of"),
                    F.when(copy_of.eqNullSafe(F.col("doc_id")), F.coalesce("links", alone)).alias("links")))


def keep_one_of_each(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    Rows without an id count as one document, as do rows with the same id.
    """
    groups = similar_documents(documents, size, percent)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    return documents.join(first, documents["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that each document is similar to, and the group they form."""
    return similar_documents(read_table(spark, data_dir, "documents"))
