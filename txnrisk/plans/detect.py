"""Detection end to end: features, split, fit, score, threshold, align.

The feature table is written once to the shared checkpoint folder, because
model fitting reads it several times (metadata, split candidates, binning)
and scoring reads it again; a lost executor then re-reads that copy instead
of recomputing every shuffle upstream.

The alert list plays two roles - it seeds the graph features and it labels
the training rows. ``label_alerts`` lets a caller separate the two, which is
needed to measure accuracy honestly (see ``operators.graph``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG, RiskConfig
from txnrisk.operators import dataset, model
from txnrisk.operators.compare import align_predictions, comparison_counts
from txnrisk.operators.graph import alert_set
from txnrisk.plans.features import account_features, model_inputs
from txnrisk.session import written


@dataclass
class Detection:
    """Everything one detection run produces."""

    features: DataFrame
    train: DataFrame
    score_rows: DataFrame
    model: PipelineModel
    inputs: list[str]
    predictions: DataFrame


def prepare_training(features: DataFrame, alerts: DataFrame, targets: DataFrame,
                     config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Labelled, class-weighted training rows from a feature table."""
    train = dataset.training_set(features, targets, config)
    labelled = dataset.label_accounts(train, alerts)
    return dataset.class_weights(dataset.thin_negatives(labelled, config.training_negatives))


def fit_detector(txn: DataFrame, alerts: DataFrame, targets: DataFrame, *,
                 label_alerts: DataFrame | None = None,
                 config: RiskConfig = DEFAULT_CONFIG) -> Detection:
    """Build features, fit one forest and label every target row.

    Raises :class:`~txnrisk.operators.model.SingleClassError` when the
    training rows hold one class only.
    """
    features = written(account_features(txn, alerts, config=config), "features")
    inputs = model_inputs(with_alerts=True)
    train = prepare_training(features, label_alerts if label_alerts is not None else alerts,
                             targets, config)
    fitted = model.train_forest(train, inputs, config.forest)
    rows = dataset.scoring_set(features, targets)
    labels = model.detect_labels(fitted, rows, config)
    return Detection(features, train, rows, fitted, inputs,
                     align_predictions(targets, labels))


def detect_accounts(txn: DataFrame, alerts: DataFrame, targets: DataFrame, *,
                    label_alerts: DataFrame | None = None,
                    config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(acct, label)`` per target row: 0, 1, or null for targets without transfers."""
    return fit_detector(txn, alerts, targets, label_alerts=label_alerts,
                        config=config).predictions


def save_model(fitted: PipelineModel, path: str) -> None:
    """Store a fitted model in a new folder; an existing one is an error, never replaced."""
    fitted.save(path)


def score_from_saved_model(path: str, features: DataFrame, targets: DataFrame,
                           config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label a target list with the model stored at ``path``; nothing is trained.

    ``features`` is the table of :func:`~txnrisk.plans.features.account_features`
    over the transfers at hand. One row of ``acct, probability, label`` per
    target row and type code of its account, or one with nulls if it has no
    transfers.
    """
    stored = PipelineModel.load(path)
    scores = model.score_accounts(stored, dataset.scoring_set(features, targets))
    return targets.select("acct").join(model.apply_threshold(scores, config.threshold), "acct", "left")


def refresh_comparison(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pairs and agreement between a fresh run and an earlier prediction file."""
    return comparison_counts(new, old).select(
        "paired_rows", "same_count", "diff_count", "old0_new1", "old1_new0")


def held_out(buckets: int) -> Column:
    """True for the fixed ``1 / buckets`` of account ids that a hash puts in bucket 0."""
    return F.pmod(F.xxhash64("acct"), F.lit(buckets)) == 0


def holdout_accuracy(txn: DataFrame, alerts: DataFrame, targets: DataFrame,
                     config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Precision and recall of detection on accounts the model never saw labelled.

    A hash of the account id holds back ``1 / holdout_buckets`` of all
    accounts. Held-back alert accounts are removed from the alert list before
    it seeds the graph features and labels the training rows, so neither
    their own alert membership nor their exposure to themselves reaches the
    model. The forest trains on the other home-bank non-target accounts and
    labels the held-back home-bank non-target accounts, whose truth is the
    full alert list.

    One row: ``training_rows, training_positives, eval_rows, eval_positives,
    predicted_positives, true_positives, precision, recall, f1``.
    """
    held = held_out(config.holdout_buckets)
    flagged = alert_set(alerts)
    seeds = flagged.where(~held)
    features = written(account_features(txn, seeds, config=config), "features")
    candidates = dataset.training_set(features, targets, config)
    eval_rows = candidates.where(held)
    excluded = targets.select("acct").unionByName(eval_rows.select("acct"))
    train = prepare_training(features, seeds, excluded, config)
    fitted = model.train_forest(train, model_inputs(with_alerts=True), config.forest)
    labels = model.detect_labels(fitted, eval_rows, config)
    truth = flagged.withColumn("truth", F.lit(1))
    judged = (labels.join(truth, "acct", "left")
              .withColumn("truth", F.coalesce(F.col("truth"), F.lit(0))))
    scores = judged.agg(
        F.count(F.lit(1)).alias("eval_rows"),
        F.count_if(F.col("truth") == 1).alias("eval_positives"),
        F.count_if(F.col("label") == 1).alias("predicted_positives"),
        F.count_if((F.col("label") == 1) & (F.col("truth") == 1)).alias("true_positives"))
    fit = train.agg(F.count(F.lit(1)).alias("training_rows"),
                    F.count_if(F.col("label") == 1).alias("training_positives"))
    tp = F.col("true_positives").cast("double")
    precision = F.try_divide(tp, F.col("predicted_positives").cast("double"))
    recall = F.try_divide(tp, F.col("eval_positives").cast("double"))
    return (fit.crossJoin(scores)
            .select("training_rows", "training_positives", "eval_rows", "eval_positives",
                    "predicted_positives", "true_positives",
                    precision.alias("precision"), recall.alias("recall"),
                    F.try_divide(2 * tp, (F.col("predicted_positives")
                                          + F.col("eval_positives")).cast("double"))
                    .alias("f1")))
