"""Prediction runs: alignment with targets, summaries and run-to-run comparison.

Labels are read as numbers (``1`` and ``1.0`` alike). Runs pair on ``acct``
exactly; an account repeated in both runs multiplies its pairs, and accounts
present in one run only drop out. A null label counts as "different", even
against another null, and as neither kind of flip.

The aggregate comparisons never materialise the pairs: each run is first
reduced to ``(acct, label, rows)``, the reduced runs are joined, and pair
counts are products of row counts. An account repeated thousands of times in
both runs costs one joined row per label combination, not millions of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


def align_predictions(targets: DataFrame, pred: DataFrame) -> DataFrame:
    """Every target row with its label; null where no prediction exists.

    Repeats on both sides multiply; predictions for non-targets are dropped.
    """
    return targets.select("acct").join(pred.select("acct", c("label").cast("int")), "acct", "left")


def label_distribution(pred: DataFrame, run: str | None = None) -> DataFrame:
    """One row: rows (nulls included), ones, zeros and mean of the non-null labels."""
    out = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(c("label")), F.lit(0)).cast("bigint").alias("ones"),
        F.count_if(c("label") == 0).alias("zeros"),
        F.avg(c("label").cast("double")).alias("mean"))
    if run is not None:
        out = out.select(F.lit(run).alias("run"), "*")
    return out


def prediction_summary(pred: DataFrame) -> DataFrame:
    """Scored rows (non-null label), predicted positives and their share."""
    return (pred.where(c("label").isNotNull())
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if(c("label") == 1).alias("positives"))
            .withColumn("positive_share",
                        F.try_divide(c("positives").cast("double"), c("scored_rows").cast("double"))))


def pair_predictions(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row per pair of rows sharing an account: ``acct, label_new, label_old``."""
    return (new.select("acct", c("label").cast("int").alias("label_new"))
            .join(old.select("acct", c("label").cast("int").alias("label_old")), "acct", "inner"))


def _reduced(pred: DataFrame, name: str) -> DataFrame:
    return (pred.groupBy("acct", c("label").cast("int").alias(name))
            .agg(F.count(F.lit(1)).alias(f"{name}_rows")))


def pair_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """``(acct, label_new, label_old, pairs)``: pairs per label combination."""
    joined = _reduced(new, "label_new").join(_reduced(old, "label_old"), "acct", "inner")
    return joined.select("acct", "label_new", "label_old",
                         (c("label_new_rows") * c("label_old_rows")).alias("pairs"))


def _sum_pairs(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, c("pairs"))), F.lit(0)).cast("bigint")


def comparison_counts(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row: paired rows, same and different labels, shares and both flips."""
    same = c("label_new").isNotNull() & (c("label_new") == c("label_old"))
    counts = pair_counts(new, old).agg(
        _sum_pairs(F.lit(True)).alias("paired_rows"),
        _sum_pairs(same).alias("same_count"),
        _sum_pairs((c("label_old") == 0) & (c("label_new") == 1)).alias("old0_new1"),
        _sum_pairs((c("label_old") == 1) & (c("label_new") == 0)).alias("old1_new0"))
    paired = c("paired_rows").cast("double")
    return counts.select(
        "paired_rows", "same_count",
        (c("paired_rows") - c("same_count")).alias("diff_count"),
        F.try_divide(c("same_count").cast("double"), paired).alias("same_share"),
        F.try_divide((c("paired_rows") - c("same_count")).cast("double"), paired).alias("diff_share"),
        "old0_new1", "old1_new0")


def prediction_agreement(new: DataFrame, old: DataFrame) -> DataFrame:
    """Paired rows, how many agree and differ, and their shares (null when unpaired)."""
    return comparison_counts(new, old).select(
        "paired_rows", "same_count", "diff_count", "same_share", "diff_share")


def prediction_flips(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pairs that changed from 0 to 1 and from 1 to 0; one row even when none did."""
    return comparison_counts(new, old).select("old0_new1", "old1_new0")


def compare_prediction_runs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Label distribution of each run, agreement on shared accounts and flips."""
    dist_new = label_distribution(new).select(
        *[c(x).alias(f"new_{x}") for x in ("rows", "ones", "zeros", "mean")])
    dist_old = label_distribution(old).select(
        *[c(x).alias(f"old_{x}") for x in ("rows", "ones", "zeros", "mean")])
    return dist_new.crossJoin(dist_old).crossJoin(comparison_counts(new, old))
