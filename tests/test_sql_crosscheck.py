"""Every job with a SQL statement of its result agrees with DuckDB on the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.  Rows are compared as multisets; ordered jobs carry a position.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows

from ledgerwise import jobs, result_sql

NAMES = sorted(result_sql.available())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duckdb_rows(tables, result_sql.load(name))
    assert df.columns == cols
    msg = diff([tuple(r) for r in df.collect()], expected)
    assert not msg, msg
