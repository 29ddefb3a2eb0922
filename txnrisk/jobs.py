"""Ready-to-run jobs over a folder holding the scoring tables.

Each job is ``job(spark, data_dir)`` and returns a DataFrame. The folder
holds ``transfers``, ``alert_accounts``, ``target_accounts``, ``pred_current``
and ``pred_previous`` as Parquet (``<name>.parquet``) or header CSV
(``<name>.csv``). Jobs that write output (predictions, streaming tables) put
it in a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.

Every job reads whole tables; none samples, caps or filters rows to go faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULT_CONFIG
from txnrisk.operators import aggregates as agg
from txnrisk.operators import compare, dataset, derived, model
from txnrisk.operators.graph import alert_peers, first_hop_accounts as _first_hop, peer_kinds
from txnrisk.operators.legs import date_bounds, to_legs
from txnrisk.plans import money_flow, patterns, reports, snapshots
from txnrisk.plans.feature_store import FeatureStore
from txnrisk.plans.detect import fit_detector, holdout_accuracy as _holdout_accuracy
from txnrisk.plans.detect import refresh_comparison, save_model
from txnrisk.plans.detect import score_from_saved_model as _score_from_saved_model
from txnrisk.plans.features import account_features as _account_features
from txnrisk.session import new_work_dir, reliable_checkpoint
from txnrisk.sources.io import TableSet, read_written_predictions, write_clean_transfers, write_predictions
from txnrisk.streaming import totals as streaming

c = F.col


def _tables(spark: SparkSession, data_dir: str) -> TableSet:
    return TableSet(spark, data_dir)


def _legs(spark, data_dir) -> DataFrame:
    return to_legs(_tables(spark, data_dir).transfers())


# --- sources and sinks -----------------------------------------------------

def load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer log as nine typed columns, found by name."""
    return _tables(spark, data_dir).transfers()


def load_alert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged-account list, one column, repeats kept."""
    return _tables(spark, data_dir).alerts()


def load_target_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts to label, repeats kept."""
    return _tables(spark, data_dir).targets()


def load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current prediction run with integer labels."""
    return _tables(spark, data_dir).pred_current()


def write_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current prediction run as ``acct,label`` CSV and read it back."""
    out = new_work_dir(spark, "predictions")
    write_predictions(_tables(spark, data_dir).pred_current(), out)
    return read_written_predictions(spark, out)


def clean_transfers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each transfer once, by day, with unusable ones set aside, and return both.

    The tables go to new folders ``transfers`` and ``quarantine`` under ``path``;
    without it one is made under the session's checkpoint folder.
    """
    path = path or new_work_dir(spark, "clean_transfers")
    rows = _tables(spark, data_dir).clean_transfers()
    write_clean_transfers(rows, f"{path}/transfers", f"{path}/quarantine")
    kept = spark.read.schema(rows.drop("reason").schema).parquet(f"{path}/transfers")
    return (kept.withColumn("reason", F.lit(None).cast("string")).select(rows.columns)
            .union(spark.read.schema(rows.schema).parquet(f"{path}/quarantine")))


# --- per-account aggregates ------------------------------------------------

def amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money each account sends and receives."""
    return agg.amount_totals(_legs(spark, data_dir))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, smallest, mean and sample deviation of amounts per side."""
    return agg.amount_stats(_legs(spark, data_dir))


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of amounts per side."""
    return agg.amount_quantiles(_legs(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of amounts per side, for hubs of any size."""
    return agg.amount_quantiles_approx(_legs(spark, data_dir))


def txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers each account sends and receives."""
    return agg.txn_counts(_legs(spark, data_dir))


def distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts each account sends to and receives from."""
    return agg.distinct_counterparties(_legs(spark, data_dir))


def distinct_counterparties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct counterparties per side."""
    return agg.distinct_counterparties_approx(_legs(spark, data_dir))


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of send legs flagged as self-transfers."""
    return agg.self_transfers(_legs(spark, data_dir))


def channel_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels used per side."""
    return agg.channel_diversity(_legs(spark, data_dir))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per account, side and non-null channel."""
    return agg.channel_counts(_legs(spark, data_dir))


def currency_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct currencies used per side."""
    return agg.currency_diversity(_legs(spark, data_dir))


def foreign_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of legs outside the home currency."""
    return agg.foreign_currency(_legs(spark, data_dir))


def amount_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed coefficient of variation of amounts per side."""
    return agg.amount_variation(_legs(spark, data_dir))


def amount_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted sample skewness of amounts per side."""
    return agg.amount_skew(_legs(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day, last day and span per side."""
    return agg.activity_span(_legs(spark, data_dir))


def daily_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per day of each side's active span."""
    return agg.daily_frequency(_legs(spark, data_dir))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of legs in the data set's last 30 days."""
    txn = _tables(spark, data_dir).transfers()
    return agg.recent_activity(to_legs(txn), date_bounds(txn))


def early_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs in the first and second half of the data set's day range."""
    txn = _tables(spark, data_dir).transfers()
    return agg.early_late_counts(to_legs(txn), date_bounds(txn))


# --- alert graph -----------------------------------------------------------

def _alert_inputs(spark, data_dir):
    t = _tables(spark, data_dir)
    return to_legs(t.transfers()), t.alerts()


def alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, mean and largest amount of legs with alert peers."""
    legs, alerts = _alert_inputs(spark, data_dir)
    return agg.alert_exposure(legs, alert_peers(alerts))


def alert_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alert peers per side."""
    legs, alerts = _alert_inputs(spark, data_dir)
    return agg.alert_counterparties(legs, alert_peers(alerts))


def first_hop_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts one transfer away from an alert account, alerts excluded."""
    legs, alerts = _alert_inputs(spark, data_dir)
    return _first_hop(legs, alerts)


def indirect_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of legs whose peer is a first-hop account."""
    legs, alerts = _alert_inputs(spark, data_dir)
    return agg.indirect_exposure(legs, peer_kinds(legs, alerts))


def flagged_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every first-hop account against the alert accounts."""
    t = _tables(spark, data_dir)
    return reports.flagged_neighbourhood(t.transfers(), t.alerts())


def alert_money_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts moving the largest share of their money with alert accounts."""
    t = _tables(spark, data_dir)
    return reports.alert_money_leaders(t.transfers(), t.alerts())


def hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least 0.5% of all legs, with counts, money and counterparts."""
    return patterns.hub_accounts(_tables(spark, data_dir).transfers())


def mule_burst_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where an account collects from many senders and quickly passes the money on."""
    t = _tables(spark, data_dir)
    return patterns.mule_burst_accounts(t.transfers(), t.alerts())


# --- joins and derived ratios ----------------------------------------------

def merge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send, receive and alert blocks aligned into one row per account."""
    legs, alerts = _alert_inputs(spark, data_dir)
    send = (legs.where(c("is_send")).groupBy("acct")
            .agg(F.count(F.lit(1)).alias("send_count")))
    recv = (legs.where(~c("is_send")).groupBy("acct")
            .agg(F.count(F.lit(1)).alias("recv_count")))
    alert = (agg.alert_exposure(legs, alert_peers(alerts))
             .where((c("alert_send_count") > 0) | (c("alert_recv_count") > 0))
             .select("acct", "alert_send_count", "alert_recv_count"))
    return agg.merge_features(send, recv, alert)


def account_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct account and type-code pairs from both ends of every transfer."""
    return dataset.account_types(_legs(spark, data_dir))


def attach_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leg counts per account, repeated once per type code of the account."""
    legs = _legs(spark, data_dir)
    counts = agg.txn_counts(legs)
    return (dataset.attach_account_type(counts, dataset.account_types(legs))
            .select("acct", "acct_type", "send_count", "recv_count"))


def flow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and counts sent relative to received."""
    base = agg.account_aggregates(_legs(spark, data_dir), ["totals", "counts"])
    return derived.flow_ratios(base).select(
        "acct", "send_recv_ratio", "recv_send_ratio", "send_recv_count_ratio")


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transfers and money, smoothed mean amount and net inflow."""
    base = agg.account_aggregates(_legs(spark, data_dir), ["totals", "counts"])
    return derived.flow_totals(base).select(
        "acct", "total_txn_count", "total_txn_amt", "avg_txn_amt", "net_flow")


def counterparty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counterparties and legs per counterparty."""
    base = agg.account_aggregates(_legs(spark, data_dir), ["counts", "peers"])
    return derived.counterparty_concentration(base).select(
        "acct", "unique_counterparties", "counterparty_concentration")


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-half legs relative to early-half legs."""
    txn = _tables(spark, data_dir).transfers()
    base = agg.account_aggregates(to_legs(txn), ["halves"], bounds=date_bounds(txn))
    return derived.activity_trend(base).select("acct", "activity_trend")


def amount_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile range and full range of amounts per side."""
    base = agg.account_aggregates(_legs(spark, data_dir), ["stats", "quantiles"])
    return derived.amount_spread(base).select(
        "acct", "iqr_send", "iqr_recv", "range_send", "range_recv")


def alert_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of legs and money touching alert accounts directly or one hop away."""
    legs, alerts = _alert_inputs(spark, data_dir)
    base = agg.account_aggregates(legs, ["counts", "totals", "alert", "indirect"],
                                  kinds=peer_kinds(legs, alerts))
    return derived.alert_ratios(base).select(
        "acct", "alert_send_ratio", "alert_recv_ratio", "alert_total_ratio",
        "alert_amt_ratio", "indirect_alert_ratio")


def alert_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert legs per distinct alert peer, and the smoothed mean alert amount."""
    legs, alerts = _alert_inputs(spark, data_dir)
    base = agg.account_aggregates(legs, ["alert", "alert_peers"], kinds=alert_peers(alerts))
    return derived.alert_intensity(base).select("acct", "alert_concentration", "alert_avg_amt")


# --- feature tables --------------------------------------------------------

def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 87-column feature table built with the alert list."""
    t = _tables(spark, data_dir)
    return _account_features(t.transfers(), t.alerts())


def account_features_without_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 66-column feature table from transfers alone."""
    return _account_features(_tables(spark, data_dir).transfers())


# --- dataset split ---------------------------------------------------------

def _type_rows(spark, data_dir):
    t = _tables(spark, data_dir)
    return dataset.account_types(to_legs(t.transfers())), t


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-bank accounts that are not targets."""
    types, t = _type_rows(spark, data_dir)
    return dataset.training_set(types, t.targets()).select("acct")


def label_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accounts labelled 1 when they are alert accounts."""
    types, t = _type_rows(spark, data_dir)
    return dataset.label_accounts(dataset.training_set(types, t.targets()),
                                  t.alerts()).select("acct", "label")


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of target accounts, any type code."""
    types, t = _type_rows(spark, data_dir)
    return dataset.scoring_set(types, t.targets()).select("acct")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and class balance of the training and scoring sets."""
    types, t = _type_rows(spark, data_dir)
    train = dataset.label_accounts(dataset.training_set(types, t.targets()), t.alerts())
    return dataset.split_summary(train, dataset.scoring_set(types, t.targets()))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of every training account."""
    types, t = _type_rows(spark, data_dir)
    train = dataset.label_accounts(dataset.training_set(types, t.targets()), t.alerts())
    return dataset.class_weights(train).select("acct", "label", "weight")


# --- model -----------------------------------------------------------------

def _fit(spark, data_dir):
    t = _tables(spark, data_dir)
    return fit_detector(t.transfers(), t.alerts(), t.targets())


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest and report its shape in one row."""
    run = _fit(spark, data_dir)
    return model.forest_summary(run.model, run.train)


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every target feature row."""
    run = _fit(spark, data_dir)
    return model.score_accounts(run.model, run.score_rows)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen inputs with the largest impurity importance."""
    run = _fit(spark, data_dir)
    return model.top_features(run.model, run.inputs, DEFAULT_CONFIG.top_k)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut a transparent stand-in score (share of a target's legs with alert
    peers) at the model threshold; a tie with the cut is positive."""
    t = _tables(spark, data_dir)
    legs = to_legs(t.transfers()).join(t.targets().select("acct").distinct(), "acct", "left_semi")
    base = agg.account_aggregates(legs, ["counts", "alert"], kinds=alert_peers(t.alerts()))
    scores = base.select("acct", (
        (c("alert_send_count") + c("alert_recv_count")).cast("double")
        / (c("send_count") + c("recv_count"))).alias("probability"))
    return model.apply_threshold(scores, DEFAULT_CONFIG.threshold)


def detect_accounts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Label every target row, write ``acct,label`` CSV and return what was written.

    ``out`` names the folder to write, replacing earlier output there; without
    it a new one is made under the session's checkpoint folder.
    """
    run = _fit(spark, data_dir)
    out = out or new_work_dir(spark, "detect_accounts")
    write_predictions(run.predictions, out)
    return read_written_predictions(spark, out)


def score_from_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Train and save the model, then label the target list with what is read back.

    The model goes to the new folder ``model_path``, and ``acct,label`` CSV to
    ``out``; without them folders are made under the session's checkpoint
    folder. To label further lists without training, call
    ``txnrisk.plans.detect.score_from_saved_model`` with that folder.
    """
    model_path = model_path or f"{new_work_dir(spark, 'model')}/forest"
    run = _fit(spark, data_dir)
    save_model(run.model, model_path)
    scored = reliable_checkpoint(_score_from_saved_model(model_path, run.features, _tables(spark, data_dir).targets()))
    write_predictions(scored, out or new_work_dir(spark, "score_from_saved_model"))
    return scored


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall on a held-back fifth of accounts whose alert status
    neither seeds the features nor labels the training rows."""
    t = _tables(spark, data_dir)
    return _holdout_accuracy(t.transfers(), t.alerts(), t.targets())


def refresh_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, write its labels, and compare them with the previous run."""
    new = detect_accounts(spark, data_dir)
    return refresh_comparison(new, _tables(spark, data_dir).pred_previous())


def update_account_features(spark: SparkSession, data_dir: str, path: str | None = None,
                            deliveries: tuple = (60, 90)) -> DataFrame:
    """Take in the transfers in deliveries, by day, and give features as of the last one.

    A delivery ends with each day in ``deliveries``, the last one with the
    data. ``path`` names the feature store to bring up to date; what it has
    taken in before is skipped. Without it a new one is made under the
    session's checkpoint folder.
    """
    t = _tables(spark, data_dir)
    store = FeatureStore(spark, path or new_work_dir(spark, "features"))
    txn, day = t.transfers(), c("txn_date")
    for first, last in zip([None, *deliveries], [*deliveries, None]):
        part = txn if first is None else txn.where(day > first)
        store.add(part if last is None else part.where(day <= last))
    return store.features(t.alerts()).select(
        "acct", "acct_type", "send_count", "recv_count", "median_send_amt", "median_recv_amt", "unique_to_accts",
        "unique_from_accts", "recent_send_count", "recent_recv_amt", "early_recv_count", "late_send_count",
        "alert_recv_amt", "indirect_alert_send_count")


def _snapshots(spark, data_dir, path: str | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return snapshots.write_snapshots(t.transfers(), t.alert_days(), t.targets(),
                                     path or new_work_dir(spark, "snapshots"))


def early_warning_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write what was known of each account on past days, with all model inputs, and sum it up.

    ``path`` names a new folder for the table; without it one is made under
    the session's checkpoint folder.
    """
    return snapshots.early_warning_summary(_snapshots(spark, data_dir, path))


def backtest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and false alarms at each probability cut, for flags raised after training."""
    return snapshots.backtest_threshold(_snapshots(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well four kinds of model rank accounts that were flagged later."""
    return snapshots.compare_models(_snapshots(spark, data_dir))


# --- prediction runs -------------------------------------------------------

def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target row with its current label, null where none exists."""
    t = _tables(spark, data_dir)
    return compare.align_predictions(t.targets(), t.pred_current())


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows, positives and their share in the current run."""
    return compare.prediction_summary(_tables(spark, data_dir).pred_current())


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, ones, zeros and mean label of the current and previous runs."""
    t = _tables(spark, data_dir)
    return (compare.label_distribution(t.pred_current(), "new")
            .unionByName(compare.label_distribution(t.pred_previous(), "old")))


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in both runs with both labels."""
    t = _tables(spark, data_dir)
    return compare.pair_predictions(t.pred_current(), t.pred_previous())


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many paired accounts the two runs label the same and differently."""
    t = _tables(spark, data_dir)
    return compare.prediction_agreement(t.pred_current(), t.pred_previous())


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired accounts that changed 0 to 1 and 1 to 0."""
    t = _tables(spark, data_dir)
    return compare.prediction_flips(t.pred_current(), t.pred_previous())


def compare_prediction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both runs' label distributions, their agreement and flips in one row."""
    t = _tables(spark, data_dir)
    return compare.compare_prediction_runs(t.pred_current(), t.pred_previous())


# --- reports ---------------------------------------------------------------

def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positives and negatives fully inside the alert neighbourhood."""
    t = _tables(spark, data_dir)
    return reports.leakage_check(t.transfers(), t.alerts(), t.targets())


def unscored_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose account appears in no transfer."""
    t = _tables(spark, data_dir)
    return reports.unscored_targets(t.transfers(), t.targets())


def multi_type_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen with more than one type code."""
    return reports.multi_type_accounts(_tables(spark, data_dir).transfers())


def unmatched_alert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert ids matching no transfer account, and whether case explains it."""
    t = _tables(spark, data_dir)
    return reports.unmatched_alert_accounts(t.transfers(), t.alerts())


def target_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and one-hop alert exposure of each target beside its activity."""
    t = _tables(spark, data_dir)
    return reports.target_exposure_report(t.transfers(), t.alerts(), t.targets())


def trace_flagged_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that money from flagged ones reached through quick successive transfers."""
    t = _tables(spark, data_dir)
    return money_flow.trace_flagged_money(t.transfers(), t.alerts())


def spread_alert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """A graded risk score for every account, spread from the flagged ones."""
    t = _tables(spark, data_dir)
    return money_flow.spread_alert_risk(t.transfers(), t.alerts())


# --- streaming -------------------------------------------------------------

def _stream_into(spark, data_dir, path, schema, updates_of) -> DataFrame:
    """Stream new transfer files into the table at ``path``, going on where an earlier call stopped.

    All of them make one micro-batch: each one has fixed costs and writes the
    busy accounts again, which adds up over the files of a backlog.
    """
    source, fmt = _tables(spark, data_dir).path("transfers")
    table = streaming.UpsertTable(f"{path}/table", schema)
    transfers = streaming.read_transfer_stream(spark, source, fmt, files_per_batch=None)
    streaming.run_to_completion(updates_of(transfers), table, f"{path}/checkpoint")
    table.merge_batches(spark)
    return table.read(spark)


def streaming_account_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream the transfers into per-account totals upserted by account.

    ``path`` names the folder that holds the table and the stream's progress. A
    later call with the same folder takes in only files that are new. Without it
    a new folder is made under the session's checkpoint folder.
    """
    return _stream_into(spark, data_dir, path or new_work_dir(spark, "streaming_account_totals"),
                        streaming.ACCOUNT_TOTALS_SCHEMA, streaming.account_totals_updates)


def streaming_alert_exposure(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream the transfers into per-account alert exposure upserted by account; ``path`` as above."""
    alerts = _tables(spark, data_dir).alerts()
    return _stream_into(spark, data_dir, path or new_work_dir(spark, "streaming_alert_exposure"),
                        streaming.ALERT_EXPOSURE_SCHEMA,
                        lambda transfers: streaming.alert_exposure_updates(transfers, alerts))
