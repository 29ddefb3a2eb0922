"""Every query with a fixed result equals its reference SQL run on DuckDB."""

from __future__ import annotations

import pytest

from txnrisk import jobs
from txnrisk.oracles import sql_files

from tests.compare import assert_same_rows, duckdb_rows

QUERIES = sorted(sql_files())


def job_for(name: str):
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = job_for(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql_files()[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, name)
