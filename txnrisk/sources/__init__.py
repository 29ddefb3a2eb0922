"""Readers and writers for transfer, alert, target and prediction tables."""

from txnrisk.sources.io import (
    TRANSFER_COLUMNS, TableSet, label_as_int, load_alert_days, load_alerts, load_predictions,
    load_targets, load_transfers, read_raw, read_written_predictions,
    write_predictions,
)

__all__ = [
    "TRANSFER_COLUMNS", "TableSet", "label_as_int", "load_alert_days", "load_alerts", "load_predictions",
    "load_targets", "load_transfers", "read_raw", "read_written_predictions",
    "write_predictions",
]
