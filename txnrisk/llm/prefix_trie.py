"""The tree of conversation openings: which conversations start alike, and what that saves.

A node is a sequence of first turns, with all conversations that start with it.
Most openings belong to one conversation only. A count-min sketch of all of
them proves that without a shuffle: it never counts too low, so an estimate of
one is exact. Such nodes are written where they are found. Only the others are
grouped exactly, and those of estimate one that follow them directly.

The smallest member of a node is said to own it. A conversation that owns a
node owns all deeper ones on its path, so the depth from which it does tells
what it adds to every node above: children, ends and text not shared. Sums over
subtrees thus become sums over members, and no step walks the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnrisk.llm.common import mix, written

SKETCH_ROWS = 4
MOST_CELLS_BITS = 24  # a sketch row has 2 ** 24 cells at most, one byte each
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_MERGED = 32  # sketches that one task adds up
_CHUNK_BITS = 10  # ids are joined to text in ranges of 2 ** 10
NODE = ["first_digest", "second_digest"]


def _cells(digests: pa.Array, bits: int) -> np.ndarray:
    """The cell of each digest in every row of the sketch."""
    values = digests.to_numpy(zero_copy_only=False).view(np.uint64)
    return (mix(values[None, :] * _SPREAD[:, None]) >> np.uint64(64 - bits)).astype(np.int64)


def count_min_sketch(df: DataFrame, digest: str, bits: int) -> np.ndarray:
    """Counts of a column of digests in ``SKETCH_ROWS`` rows of ``2 ** bits`` cells; two stands for more.

    Each task sketches its rows. The sketches are added up in groups of bounded
    size, so that the driver gets one.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = np.zeros((SKETCH_ROWS, 1 << bits), np.uint8), None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
                for row, cells in zip(table, _cells(batch.column("digest"), bits)):
                    cells, count = np.unique(cells, return_counts=True)
                    row[cells] = np.minimum(row[cells] + np.minimum(count, 2), 2)
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": list(range(part * SKETCH_ROWS, (part + 1) * SKETCH_ROWS)),
                                              "row": list(range(SKETCH_ROWS)), "cells": [row.tobytes() for row in table]})

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(1 << bits, np.uint8)
        for cells in group.column("cells"):
            total = np.minimum(total + np.frombuffer(cells.as_buffer(), np.uint8), 2)
        return pa.table({"part": group.column("part")[:1], "row": group.column("row")[:1], "cells": [total.tobytes()]})

    parts = df.select(F.col(digest).alias("digest"), F.spark_partition_id().alias("part"))
    left = df.select(F.spark_partition_id().alias("part")).agg(F.max("part")).first()[0] or 0
    schema, width = "part long, row long, cells binary", SKETCH_ROWS
    sketches = parts.mapInArrow(sketch, schema)
    while left:
        left, width = left // _MERGED, width * _MERGED
        sketches = sketches.groupBy("row", F.floor(F.col("part") / width)).applyInArrow(add, schema)
    table = np.zeros((SKETCH_ROWS, 1 << bits), np.uint8)
    for row in sketches.toLocalIterator():
        table[row.row] = np.frombuffer(row.cells, np.uint8)
    return table


def _proved_alone(sketch: np.ndarray, digest: str) -> Column:
    """Whether the sketch proves that a digest occurs once."""
    bits = sketch.shape[1].bit_length() - 1

    @F.arrow_udf("boolean")
    def alone(digests: pa.Array) -> pa.Array:
        seen = [row[cells] for row, cells in zip(sketch, _cells(digests, bits))]
        return pa.array(np.min(seen, axis=0) == 1)

    return alone(digest)


def openings(turns: DataFrame) -> DataFrame:
    """One row per turn with digests of all turns up to it, and of those before it.

    ``depth`` counts turns from 1 and ``turns`` all of the conversation, ``size``
    the characters of this turn and ``before`` those of the earlier ones.
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"),
        F.char_length(content[1]).cast("long").alias("size"))
    inside = Window.partitionBy("conv_id")
    order = inside.orderBy(F.asc_nulls_first("turn"), "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (narrow.withColumn("depth", F.row_number().over(order).cast("long"))
              .withColumn("turns", F.count("*").over(inside)))
    own = {NODE[0]: F.xxhash64("depth", "a", "b"), NODE[1]: F.xxhash64("b", "depth", "a")}
    for name, value in own.items():
        placed = placed.withColumn(name, F.bit_xor(value).over(upto))
    return placed.select(
        "conv_id", "depth", "turns", "size", (F.sum("size").over(upto) - F.col("size")).alias("before"), *NODE,
        F.col(NODE[0]).bitwiseXOR(own[NODE[0]]).alias("parent_digest"))


def _id_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node: ``ends_sha256`` for ``conv_id`` rows.

    Ids are joined in short ranges, which one task after another reads in order.
    """
    chunks = (ends.groupBy(*NODE, F.shiftright("conv_id", _CHUNK_BITS).alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
              .repartition(*NODE).sortWithinPartitions(*NODE, "chunk"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for first, second, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if (first, second) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (first, second), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], zip((*node, state.hexdigest())))))

    return chunks.select(*NODE, "ids").mapInArrow(digest, f"{NODE[0]} long, {NODE[1]} long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; a null role or text is empty,
    turns of a null ``conv_id`` are left out, null turn numbers come first and
    equal ones in a fixed order. ``conversations`` may list the ``conv_id`` of
    conversations without turns too. Other columns are ignored.

    ``conv_id`` is the node's smallest member, ``parent_conv_id`` its parent's;
    with ``depth`` each names one node. ``n_convs`` counts members,
    ``n_children`` next nodes and ``n_leaves`` nodes below, itself included, that
    nothing follows. ``saved_chars`` is the text that members have in common
    below the parent, counted once for each member but the first. ``ends_sha256``
    is a digest of the ids of the members that end here, ascending and joined by
    commas. Without any conversation the result is empty.
    """
    found = written(openings(turns), "openings")
    bits = min(MOST_CELLS_BITS, max(10, (2 * found.count()).bit_length()))
    sketch = count_min_sketch(found, NODE[0], bits)
    found = (found.withColumn("alone", _proved_alone(sketch, NODE[0]))
             .withColumn("after_alone", (F.col("depth") > 1) & _proved_alone(sketch, "parent_digest")))
    ends_here = F.col("depth") == F.col("turns")
    own_id = F.sha2(F.when(ends_here, F.col("conv_id").cast("string")).otherwise(""), 256)
    single = [F.lit(1).cast("long").alias("n_convs"), (~ends_here).cast("long").alias("n_children"),
              F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_chars"), own_id.alias("ends_sha256")]
    tails = found.where("alone and after_alone").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)

    maybe = written(found.where("not (alone and after_alone)"), "maybe-shared")
    owners = written(maybe.where("not alone").groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.max("turns").alias("longest")), "owners")
    inside = Window.partitionBy("conv_id")
    owned = F.col("owner") == F.col("conv_id")
    last_open = ends_here & ~(owned & (F.col("longest") == F.col("turns")))
    known = (maybe.join(owners, NODE, "left")
             .withColumn("owner", F.coalesce("owner", "conv_id")).withColumn("longest", F.coalesce("longest", "turns"))
             .withColumn("owner_above", F.when(F.col("after_alone"), F.col("conv_id")).otherwise(
                 F.lag("owner").over(inside.orderBy("depth"))))
             .withColumn("owned_from", F.coalesce(F.min(F.when(owned, F.col("depth"))).over(inside), F.col("turns") + 1))
             .withColumn("shared", F.coalesce(F.min(F.when(owned, F.col("before"))).over(inside),
                                              F.max(F.col("before") + F.col("size")).over(inside)))
             .withColumn("leaf", ~F.max(last_open).over(inside)))
    known = written(known.drop("parent_digest", "longest", "size"), "owned")

    everyone = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    everyone = everyone.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    silent = everyone.join(known.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    members = known.where("depth = 1").select(
        "conv_id", (F.col("owned_from") == 1).cast("long").alias("child"), F.col("leaf").cast("long").alias("leaf"), "shared"
    ).union(silent.select("conv_id", *[F.lit(0).cast("long")] * 3))
    count = F.count("*").alias("n_convs")
    root = (members.agg(F.min("conv_id").alias("conv_id"), count, F.sum("child").alias("n_children"),
                        F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"), F.sum("shared").alias("saved_chars"))
            .where("n_convs > 0"))

    ends = _id_digest(known.where(~F.col("alone") & ends_here).select(*NODE, "conv_id").union(
        silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id")))
    follows = (F.col("owned_from") <= F.col("depth") + 1) & (F.col("depth") < F.col("turns"))
    nodes = known.where("not alone").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("owner_above").alias("parent_conv_id"), count,
        F.count_if(follows).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_chars"))
    zero = F.lit(0).cast("long")
    whole = root.select(zero.alias(NODE[0]), zero.alias(NODE[1]), "conv_id", zero.alias("depth"),
                        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_chars")
    shared = (nodes.unionByName(whole).join(ends, NODE, "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop(*NODE))
    edges = known.where("alone").select("conv_id", "depth", F.col("owner_above").alias("parent_conv_id"), *single)
    first = root.select(F.col("conv_id").alias("_first"))
    return (shared.unionByName(edges).unionByName(tails).join(F.broadcast(first))
            .withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("_first")).otherwise(F.col("parent_conv_id")))
            .drop("_first"))
