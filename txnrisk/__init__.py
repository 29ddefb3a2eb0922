"""Account risk scoring on bank-transfer data, built on Spark DataFrames and MLlib.

From a transfer log and a list of already flagged (alert) accounts, the library
builds per-account features (amount distributions, counterparties, channels,
currencies, activity over time, direct and one-hop exposure to alert accounts),
trains a class-weighted random forest, labels the accounts asked about, and
compares one prediction run with another.

Layout:

* ``sources``   - typed readers and writers for the input and output tables.
* ``functions`` - reusable column expressions (safe ratios, skewness, ...).
* ``operators`` - per-account aggregates, graph exposure, derived ratios,
                  dataset split, model and run comparison.
* ``plans``     - end-to-end jobs: the feature table, detection, reports.
* ``streaming`` - incremental per-account totals over a transfer stream.
* ``jobs``      - every job as ``job(spark, data_dir)`` over a folder of tables.
"""

from txnrisk.config import RiskConfig, DEFAULT_CONFIG

__all__ = ["RiskConfig", "DEFAULT_CONFIG"]
