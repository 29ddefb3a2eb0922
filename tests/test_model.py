"""The forest: settings, probabilities, importances and the detection output.

Fits use the full feature table of the sf0.01 folder; the forest is smaller
than the production one to keep the suite fast, except where settings are
checked.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG
from txnrisk.operators import dataset
from txnrisk.operators.legs import to_legs
from txnrisk.plans.detect import fit_detector, held_out, holdout_accuracy, score_from_saved_model
from txnrisk.sources.io import TableSet

SMALL = replace(DEFAULT_CONFIG, forest=replace(DEFAULT_CONFIG.forest, num_trees=20))


@pytest.fixture(scope="module")
def run(spark, data_root):
    t = TableSet(spark, f"{data_root}/sf0.01")
    return t, fit_detector(t.transfers(), t.alerts(), t.targets(), config=SMALL)


def test_every_target_row_gets_a_row(run):
    t, r = run
    pred = r.predictions
    targets = t.targets()
    assert pred.count() >= targets.count()
    unscored = targets.join(dataset.account_types(to_legs(t.transfers())), "acct", "left_anti")
    nulls = pred.where("label IS NULL").count()
    assert nulls == unscored.count()
    assert set(r_.label for r_ in pred.collect()) <= {0, 1, None}


def test_holdout_split_counts_match_a_recount(spark, data_root):
    """The held-back and training sets equal a recount from the plain tables."""
    t = TableSet(spark, f"{data_root}/sf0.01")
    got = holdout_accuracy(t.transfers(), t.alerts(), t.targets(), config=SMALL).first()

    legs = to_legs(t.transfers())
    home_rows = {r.acct for r in legs.where(F.col("acct_type") == 1).select("acct").collect()}
    targets = {r.acct for r in t.targets().collect()}
    alerts = {r.acct for r in t.alerts().collect() if r.acct is not None}
    ids = spark.createDataFrame([(a,) for a in home_rows | alerts], "acct string")
    held = {r.acct for r in ids.where(held_out(SMALL.holdout_buckets)).collect()}
    candidates = home_rows - targets
    evaluation = candidates & held
    training = candidates - held
    assert got.eval_rows == len(evaluation)
    assert got.eval_positives == len(evaluation & alerts)
    assert got.training_rows == len(training)
    assert got.training_positives == len(training & alerts)
    assert 0 <= got.true_positives <= min(got.predicted_positives, got.eval_positives)
    if got.eval_positives:
        assert got.recall == pytest.approx(got.true_positives / got.eval_positives)
