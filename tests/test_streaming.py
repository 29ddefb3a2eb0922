"""Streaming totals: resume after a stop and after a failed batch.

Input files are slices of the smallest transfer table, written one per
micro-batch; the final upserted table must equal the batch computation over
the whole table, with no row lost or counted twice.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txnrisk import jobs
from txnrisk.operators.graph import alert_peers
from txnrisk.operators.aggregates import account_aggregates
from txnrisk.operators.legs import to_legs
from txnrisk.sources.io import load_alerts, load_transfers
from txnrisk.streaming import totals as st


def _slices(source: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _expected_totals(spark, source):
    legs = to_legs(load_transfers(spark, source))
    base = account_aggregates(legs, ["counts", "totals"])
    last = legs.groupBy("acct").agg(F.max("day").alias("last_day"))
    return base.join(last, "acct").select(
        "acct", "send_count", "recv_count", "total_send_amt", "total_recv_amt", "last_day")


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=str)


@pytest.fixture()
def source(data_root):
    return f"{data_root}/sf0.001/transfers.parquet"


def test_resume_after_stop_counts_every_row_once(spark, source):
    work = tempfile.mkdtemp(prefix="txnrisk-stream-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    parts = _slices(source, staged, 3)
    for p in parts[:2]:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    table = st.UpsertTable(os.path.join(work, "table"), st.ACCOUNT_TOTALS_SCHEMA)
    ckpt = os.path.join(work, "ckpt")
    st.run_to_completion(st.account_totals_updates(st.read_transfer_stream(spark, inbox)), table, ckpt)
    os.link(parts[2], os.path.join(inbox, os.path.basename(parts[2])))
    st.run_to_completion(st.account_totals_updates(st.read_transfer_stream(spark, inbox)), table, ckpt)
    assert _rows(table.read(spark)) == _rows(_expected_totals(spark, source))


class FailingOnce(st.UpsertTable):
    """Writes batch 1, then fails before the batch is committed (once)."""

    failed = False

    def write_batch(self, batch, batch_id):
        super().write_batch(batch, batch_id)
        if batch_id == 1 and not FailingOnce.failed:
            FailingOnce.failed = True
            raise RuntimeError("injected sink failure")


def test_failed_batch_is_replayed_without_double_counting(spark, source, data_root):
    work = tempfile.mkdtemp(prefix="txnrisk-stream-")
    inbox = os.path.join(work, "in")
    os.makedirs(inbox)
    _slices(source, inbox, 3)
    ckpt = os.path.join(work, "ckpt")
    alerts = load_alerts(spark, f"{data_root}/sf0.001/alert_accounts.parquet")
    table = FailingOnce(os.path.join(work, "table"), st.ALERT_EXPOSURE_SCHEMA)
    with pytest.raises(Exception):
        st.run_to_completion(
            st.alert_exposure_updates(st.read_transfer_stream(spark, inbox), alerts), table, ckpt)
    st.run_to_completion(
        st.alert_exposure_updates(st.read_transfer_stream(spark, inbox), alerts), table, ckpt)
    legs = to_legs(load_transfers(spark, source))
    expected = (account_aggregates(legs, ["alert"], kinds=alert_peers(alerts))
                .where("alert_send_count + alert_recv_count > 0")
                .select("acct", "alert_send_count", "alert_recv_count", "alert_send_amt",
                        "alert_recv_amt"))
    assert _rows(table.read(spark)) == _rows(expected)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_job_takes_in_only_new_files(spark, source, tmp_path, fmt):
    staged, inbox = tmp_path / "staged", tmp_path / f"transfers.{fmt}"
    staged.mkdir()
    inbox.mkdir()
    for i, path in enumerate(_slices(source, str(staged), 3)):
        if fmt == "csv":
            pq.read_table(path).to_pandas().to_csv(inbox / f"part-{i}.csv", index=False)
        else:
            os.link(path, inbox / f"part-{i}.parquet")
        totals = jobs.streaming_account_totals(spark, str(tmp_path), str(tmp_path / "out"))
    assert _rows(totals) == _rows(_expected_totals(spark, source))
    assert _rows(jobs.streaming_account_totals(spark, str(tmp_path), str(tmp_path / "out"))) == _rows(totals)
    batches = spark.read.parquet(str(tmp_path / "out/table")).select("batch_id").distinct().count()
    assert batches == 3
    merges = spark.read.parquet(str(tmp_path / "out/table-merges"))
    assert merges.count() == 3 and "batch_id" not in totals.columns


def test_job_takes_a_backlog_in_one_batch(spark, source, tmp_path):
    inbox = tmp_path / "transfers.parquet"
    inbox.mkdir()
    _slices(source, str(inbox), 3)
    totals = jobs.streaming_account_totals(spark, str(tmp_path), str(tmp_path / "out"))
    assert _rows(totals) == _rows(_expected_totals(spark, source))
    assert spark.read.parquet(str(tmp_path / "out/table")).select("batch_id").distinct().count() == 1
