"""Structured Streaming jobs that keep per-account totals up to date."""

from txnrisk.streaming.totals import (
    ACCOUNT_TOTALS_SCHEMA, ALERT_EXPOSURE_SCHEMA, UpsertTable, account_totals_updates,
    alert_exposure_updates, read_transfer_stream, run_to_completion, run_upserts,
)

__all__ = [
    "ACCOUNT_TOTALS_SCHEMA", "ALERT_EXPOSURE_SCHEMA", "UpsertTable", "account_totals_updates",
    "alert_exposure_updates", "read_transfer_stream", "run_to_completion", "run_upserts",
]
