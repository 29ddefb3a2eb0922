"""Document fingerprints by winnowing, in Spark's own column functions.

Hashes of every run of words are computed, and of each window of neighbouring
hashes the smallest is kept, the rightmost one if several are equal. Any two
texts that share a run of ``RUN_WORDS + WINDOW - 1`` words share a mark in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from txnrisk.llm.common import read_table, text_of
from txnrisk.llm.numbering import number_rows

RUN_WORDS = 5
WINDOW = 8
PLACE_BITS = 25  # of a mark, for the word position; the rest holds the hash
_PLACES = (1 << PLACE_BITS) - 1


def add_marks(df: DataFrame, text: str = "text", name: str = "marks", run_words: int = RUN_WORDS,
              window: int = WINDOW) -> DataFrame:
    """Add the fingerprint of a text column as an array of marks, in text order.

    A mark holds the hash of a word run and the position of its first word; see
    :func:`mark_hash` and :func:`mark_place`. Words end at white space. A text
    of fewer words, null or empty texts included, has one mark for all it has.
    A column called ``name`` is replaced.
    """
    words, runs = "_words", "_runs"
    blanks = F.translate(text_of(text), "\t\n\x0b\x0c\r", " " * 5)
    count = F.greatest(F.size(words) - (run_words - 1), F.lit(1))
    df = df.withColumn(words, F.split(blanks, " ")).withColumn(runs, F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: F.xxhash64(*[F.get(F.col(words), i + j) for j in range(run_words)])
        .bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.lit(_PLACES) - i % (_PLACES + 1))))
    # The least of 2, 4, 8 ... neighbours, then of the whole window by two that overlap.
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        df = df.withColumn(runs, F.zip_with(
            runs, F.slice(runs, step + 1, F.size(runs)), lambda a, b: F.least(a, b)))
        reach += step
    full = F.greatest(F.size(runs) - (window - 1), F.lit(1))
    return df.withColumn(name, F.array_distinct(F.slice(runs, 1, full))).drop(words, runs)


def mark_hash(mark: Column) -> Column:
    """The hash part of a mark, equal for equal word runs."""
    return F.shiftright(mark, PLACE_BITS)


def mark_place(mark: Column) -> Column:
    """Position (from 0) of the first word of a mark's run, modulo 2 ** 25."""
    return F.lit(_PLACES) - mark.bitwiseAND(F.lit(_PLACES))


def likeness(a: str, b: str) -> Column:
    """Share of the word runs marked in either of two hash arrays that are marked in both."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _hashes(marks: str) -> Column:
    return F.array_distinct(F.transform(marks, mark_hash))


def _digest(marks: str) -> Column:
    return F.md5(F.array_join(F.transform(marks, lambda m: F.hex(m)), ""))


def _neighbours(documents: DataFrame) -> DataFrame:
    """For each document the one before it, and how many characters that one takes over."""
    rows = number_rows(documents.select(
        "doc_id", F.char_length(text_of("text")).cast("long").alias("n_chars")), "doc_id")
    total = rows.agg(F.count("*").alias("_total"))
    before = rows.join(F.broadcast(total)).select(
        ((F.col("row") + 1) % F.col("_total")).alias("row"), F.col("doc_id").alias("before"),
        F.floor(F.col("n_chars") / 4).cast("int").alias("taken"))
    return rows.join(before, "row").select("doc_id", "n_chars", "before", "taken")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and see how it holds against an edit.

    The edit replaces the last quarter of a text by the start of the next one.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    placed = (documents.join(_neighbours(documents), "doc_id")
              .withColumn("text", text_of("text")))
    following = add_marks(placed).select(
        F.col("before").alias("doc_id"), F.substring("text", F.lit(1), F.col("taken")).alias("_head"),
        _hashes("marks").alias("_next"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int"))
    both = (add_marks(placed.select("doc_id", "n_chars", "text"))
            .join(following, "doc_id").withColumn("_edited", F.concat(kept, "_head")))
    return (add_marks(both, "_edited", "_edited_marks")
            .withColumns({"_own": _hashes("marks"), "_changed": _hashes("_edited_marks")})
            .select("doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
                    _digest("marks").alias("fingerprint"), _digest("_edited_marks").alias("edited_fingerprint"),
                    likeness("_own", "_changed").alias("near_edited"), likeness("_own", "_next").alias("near_next")))
