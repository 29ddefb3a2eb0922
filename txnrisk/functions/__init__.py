"""Column expressions shared by the operators."""

from txnrisk.functions.columns import (
    differs_or_null, fill_zero, ratio, smoothed_ratio, unbiased_skew,
)

__all__ = ["differs_or_null", "fill_zero", "ratio", "smoothed_ratio", "unbiased_skew"]
