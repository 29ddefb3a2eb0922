"""Features kept up to date over deliveries equal those of all transfers at once."""

from __future__ import annotations

import pytest

from txnrisk import jobs
from txnrisk.plans.feature_store import FeatureStore
from txnrisk.plans.features import account_features
from txnrisk.sources.io import TableSet

from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_deliveries_in_any_order_equal_a_rebuild(spark, data_root, tmp_path, folder):
    t = TableSet(spark, f"{data_root}/{folder}")
    txn, store = t.transfers(), FeatureStore(spark, f"{tmp_path}/store")
    with pytest.raises(ValueError, match="no delivery"):
        store.features(t.alerts())
    late, early = txn.where("txn_date > 75"), txn.where("txn_date <= 75")
    assert [store.add(late), store.add(early), store.add(late), store.add(txn.limit(0))] == [True, True, False, False]
    found, expected = store.features(t.alerts()), account_features(txn, t.alerts())
    assert found.columns == expected.columns and len(found.columns) == 87
    assert_same_rows(rows(found), rows(expected), folder)


def test_job_goes_on_where_it_stopped(spark, data_root, tmp_path):
    first = rows(jobs.update_account_features(spark, f"{data_root}/sf0.001", f"{tmp_path}/store"))
    again = rows(jobs.update_account_features(spark, f"{data_root}/sf0.001", f"{tmp_path}/store"))
    assert_same_rows(first, again)
    assert len(FeatureStore(spark, f"{tmp_path}/store").deliveries()) == 3
