"""Account types, training and scoring sets, labels and class weights.

A feature row is one ``(acct, acct_type)`` pair: an account seen with two type
codes (a null code is a code of its own) has two feature rows, and later two
output rows. The training set is not a random split: it is every home-bank
account that is not a target, alert accounts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators.graph import alert_set


def account_types(legs: DataFrame) -> DataFrame:
    """Distinct ``(acct, acct_type)`` pairs seen at either end of a transfer.

    A null code is a value of its own.
    """
    return legs.select("acct", F.col("acct_type").cast("int")).distinct()


def attach_account_type(features: DataFrame, types: DataFrame) -> DataFrame:
    """One row per feature row and type code of its account (``acct`` not unique)."""
    return features.join(types, "acct", "left")


def training_set(features: DataFrame, targets: DataFrame,
                 config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Home-bank feature rows of accounts that are not targets; type dropped."""
    return (features.where(F.col("acct_type") == config.home_type)
            .join(targets.select("acct"), "acct", "left_anti")
            .drop("acct_type"))


def label_accounts(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the account is an alert account, else 0."""
    flagged = alert_set(alerts).withColumn("_alert", F.lit(1))
    return (rows.join(flagged, "acct", "left")
            .withColumn("label", F.coalesce(F.col("_alert"), F.lit(0)).cast("int"))
            .drop("_alert"))


def scoring_set(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Feature rows of target accounts, of any type code; type dropped.

    Repeats in the target list add no rows; targets without transfers give none.
    """
    return features.join(targets.select("acct"), "acct", "left_semi").drop("acct_type")


def thin_negatives(labelled: DataFrame, most_rows: int | None = DEFAULT_CONFIG.training_negatives) -> DataFrame:
    """Keep every positive, and about ``most_rows`` negatives if there are more; None keeps all.

    Which ones stay depends on a hash of the account id alone. Balanced class
    weights, taken afterwards, make up for the rows left out, so that the cost
    of a fit stops growing with the number of accounts.
    """
    if most_rows is None:
        return labelled
    slots = 1 << 30
    share = labelled.agg((F.lit(float(most_rows)) / F.greatest(F.count_if(F.col("label") == 0), F.lit(1)))
                         .alias("_share"))
    place = F.pmod(F.xxhash64("acct"), F.lit(slots))
    return (labelled.crossJoin(F.broadcast(share))
            .where((F.col("label") != 0) | (place < F.col("_share") * slots)).drop("_share"))


def class_weights(labelled: DataFrame) -> DataFrame:
    """Add ``weight`` = n / (2 x rows of the same label), so each class weighs n / 2.

    The per-class counts form a table of at most two rows, broadcast to every
    partition.
    """
    per_class = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_class_rows"))
    total = per_class.agg(F.sum("_class_rows").alias("_rows"))
    weights = (per_class.crossJoin(total)
               .select("label", (F.col("_rows") / (F.lit(2.0) * F.col("_class_rows")))
                       .alias("weight")))
    return labelled.join(F.broadcast(weights), "label", "left")


def split_summary(train: DataFrame, score: DataFrame) -> DataFrame:
    """One row: training rows, positives, positive rate and scoring rows."""
    t = train.agg(F.count(F.lit(1)).alias("training_rows"),
                  F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("training_positives"))
    s = score.agg(F.count(F.lit(1)).alias("scoring_rows"))
    return (t.crossJoin(s)
            .select("training_rows", "training_positives",
                    F.try_divide(F.col("training_positives").cast("double"),
                                 F.col("training_rows").cast("double")).alias("positive_rate"),
                    "scoring_rows"))
