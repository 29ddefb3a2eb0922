"""Reference SQL for the queries whose result is fixed by the data.

Each query with a fixed answer has its own ``<query>.sql`` file beside the
module that implements it. The SQL runs on DuckDB over views named after the
tables (``transfers``, ``alert_accounts``, ``target_accounts``,
``pred_current``, ``pred_previous``) and states the same result in a second,
independent engine; the test suite compares every such query with it.
"""

from __future__ import annotations

from importlib import resources

# Packages holding reference SQL files, searched in order.
_PACKAGES = ("txnrisk.sources", "txnrisk.operators", "txnrisk.plans", "txnrisk.streaming")


def sql_files() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in the library."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                found[item.name[:-4]] = item.read_text(encoding="utf-8")
    return found


def oracle_queries() -> dict[str, str]:
    """Same as :func:`sql_files`, sorted by query name."""
    return dict(sorted(sql_files().items()))
