"""Damaged and misdeclared workbooks, quarantine and restore after changes, and follow-up reports."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from sheets_builder import SHEET_A, Uploads

from ledgerwise import jobs
from ledgerwise.operators import kpis
from ledgerwise.plans.replica import restore_replica
from ledgerwise.plans.store import LedgerStore
from ledgerwise.schema import LEDGER_SCHEMA

NOW = dt.datetime(2026, 5, 1, 8)


def test_a_corrected_upload_leaves_the_quarantine(spark, scratch):
    bad = [r[:] for r in SHEET_A[:2]]
    bad[0][5] = ("TALVEZ", "s")
    store = LedgerStore(spark, scratch)
    store.create_tables()
    u = Uploads().add(1, bad, batch_id=1, received_at=NOW, file_name="a.xlsx")
    store.full_refresh(*u.tables(spark), batch_id=1, now=NOW)
    assert spark.read.parquet(store.quarantine_path).count() == 1
    u = u.add(2, SHEET_A[:2], batch_id=1, received_at=NOW + dt.timedelta(hours=1), file_name="a.xlsx")
    store.full_refresh(*u.tables(spark), batch_id=1, now=NOW)
    assert store.current().count() == 2 and spark.read.parquet(store.quarantine_path).count() == 0


def test_replay_of_workbooks_without_rows(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    result = store.replay_batches(*Uploads().add(1, [], batch_id=1, received_at=NOW).tables(spark), staging_dir=f"{scratch}/staged")
    assert [(r["outcome"], r["row_count"]) for r in result.collect()] == [("loaded", 0)]


def debt(i: int, load: int, name: str | None = "Alfa", term: str = "", status: str = "NAO", left: int = 60) -> tuple:
    return i, name, Decimal(100), Decimal(100 - left), Decimal(left), term, status, load


def test_restore_without_a_log_copy_keeps_the_log(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    for load in (1, 2, 3):
        store._append_load(load, NOW, f"load {load}", load, None)
    spark.createDataFrame([debt(900, 1)], LEDGER_SCHEMA).write.mode("append").partitionBy("load_id").parquet(store.ledger_path)
    spark.createDataFrame([debt(1, 3), debt(2, 3)], LEDGER_SCHEMA).write.parquet(f"{scratch}/replica/replica_ledger.parquet")
    assert restore_replica(store, f"{scratch}/replica").first()["outcome"] == "skipped"
    assert tuple(restore_replica(store, f"{scratch}/replica", overwrite=True).first()) == ("ok", 2)
    log = store.loads().orderBy("load_id").collect()
    assert [(r["load_id"], r["row_count"]) for r in log] == [(1, 1), (2, 2), (3, 2)] and log[2]["loaded_at"] is not None
    assert store.current().count() == 2 and store.max_id() == 900


def test_follow_up_reports(spark):
    rows = [debt(1, 1, term="2026-01-31"), debt(2, 1, term="2026-02-10", left=20), debt(3, 1, "alfa", "31/01/2026"),
            debt(4, 1, None, "2026-01-05", "SIM", 0), debt(5, 1, None, "2026-01-01", left=-5)]
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    clients = {r["client_name"]: (r["debts"], r["total_remaining"], r["settled_count"]) for r in kpis.kpis_by_client(ledger).collect()}
    assert clients == {"Alfa": (2, 80, 0), "alfa": (1, 60, 0), None: (2, -5, 1)}
    late = {r["id"]: r["days_overdue"] for r in kpis.overdue_debts(ledger, dt.date(2026, 2, 10)).collect()}
    assert late == {1: 10, 5: 40}
    months = {r[0]: tuple(r)[1:] for r in kpis.receivables_by_due_month(ledger).collect()}
    assert months == {dt.date(2026, 1, 1): (2, 55, 55), dt.date(2026, 2, 1): (1, 20, 75), None: (1, 60, None)}


def test_an_invalid_pattern_fails_before_any_read(spark):
    with pytest.raises(Exception, match="pattern|PATTERN|regex"):
        jobs.dashboard_kpis(spark, "/no/such/folder", q="(")


def test_client_spellings(spark):
    names = ["Padaria São João", "PADARIA SAO JOAO ", "Padaria  Sa\u0303o João", "Padaria São João", "Alfa", "", " ", None]
    ledger = spark.createDataFrame([debt(i, 1, name) for i, name in enumerate(names)], LEDGER_SCHEMA)
    got = {r["client_name"]: tuple(r) for r in kpis.client_spellings(ledger).collect()}
    assert got == {n: ("PADARIA SAO JOAO", n, 3, count, 60 * count) for n, count in zip(names[:3], [2, 1, 1])}
