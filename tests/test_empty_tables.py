"""Jobs over a ledger with no recorded load, and over a log whose latest load wrote no rows."""

from __future__ import annotations

import datetime as dt

from fixture_a import ledger_df, loads_df, write_tables

from ledgerwise import jobs
from ledgerwise.schema import LOADS_SCHEMA


def test_no_load_recorded(spark, scratch):
    empty_loads = spark.createDataFrame([], LOADS_SCHEMA)
    folder = write_tables(spark, scratch, ledger=ledger_df(spark, load_id=1), loads=empty_loads)
    assert jobs.base_count(spark, folder).first()["rows"] == 0
    assert tuple(jobs.ledger_is_empty(spark, folder).first()) == (True, True)
    assert jobs.current_ledger(spark, folder).count() == 0
    assert jobs.latest_load(spark, folder).count() == 0
    assert jobs.load_history(spark, folder).count() == 0
    k = jobs.dashboard_kpis(spark, folder).first()
    assert k["base_count"] == 0 and k["total_count"] == 0 and k["settled_share"] is None
    assert jobs.orphan_ledger_rows(spark, folder).count() == 7


def test_latest_load_has_no_rows(spark, scratch):
    loads = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "a", 7, None), (2, dt.datetime(2026, 1, 2), "b", 0, "x.csv")], LOADS_SCHEMA)
    folder = write_tables(spark, scratch, ledger=ledger_df(spark, load_id=1), loads=loads)
    assert jobs.base_count(spark, folder).first()["rows"] == 0
    per_load = {r["load_id"]: r["total_count"] for r in jobs.kpis_per_load(spark, folder).collect()}
    assert per_load == {1: 7, 2: 0}
    changes = jobs.snapshot_changes(spark, folder).collect()
    assert len(changes) == 7 and all(r["current_copies"] == 0 for r in changes)
    rec = {r["load_id"]: (r["recorded"], r["stored"], r["matches"]) for r in jobs.load_count_reconcile(spark, folder).collect()}
    assert rec == {1: (7, 7, True), 2: (0, 0, True)}
    assert loads_df(spark).count() == 1
