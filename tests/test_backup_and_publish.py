"""Restoring a backup and publishing after an import, on small made-up ledgers."""

from __future__ import annotations

import datetime as dt

import pytest
from fixture_a import LEDGER_ROWS, ledger_df, loads_df

from ledgerwise.plans import replica
from ledgerwise.plans.store import LedgerStore

NOON = dt.datetime(2026, 5, 1, 12)
ODD = [' padded "x", y ', "line\nbreak", "dos\r\nbreak", "back\\slash", "", None, "Ação;ç", '"', ",", "#", "NULL"]


def store_with(spark, folder: str, rows) -> LedgerStore:
    store = LedgerStore(spark, folder)
    ledger_df(spark, 1, rows).write.partitionBy("load_id").parquet(store.ledger_path)
    loads_df(spark).write.parquet(store.loads_path)
    return store


def contents(df) -> list:
    columns = [c for c in df.columns if c not in ("id", "load_id")]
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_restored_backup_equals_the_replaced_snapshot(spark, scratch):
    rows = [(i, text, "1.5", "0", "1.5", text, "NAO") for i, text in enumerate(ODD * 2, 1)]
    store = store_with(spark, scratch, rows)
    before = contents(store.current())
    name, _ = store.backup_current(NOON)
    for load_id in (2, 3):
        restored = store.restore_backup(name, NOON)
        assert contents(restored) == before
        assert {r["load_id"] for r in restored.collect()} == {load_id} == {store.current_load_id()}
    assert sorted(r["id"] for r in store.ledger().collect()) == list(range(1, 3 * len(rows) + 1))
    log = {r["load_id"]: r for r in store.loads().collect()}
    assert log[3]["row_count"] == len(rows) and log[3]["backup_name"].endswith("_2.csv")


def test_refresh_publishes_and_survives_a_failed_publish(spark, scratch, monkeypatch):
    store = store_with(spark, f"{scratch}/store", LEDGER_ROWS)
    target = f"{scratch}/replica"

    def refresh(*args):
        if args[3] == 9:
            return store.current().limit(0)
        return store.load_rows(ledger_df(spark).drop("load_id").selectExpr("*", "1L AS upload_id", "id AS source_row"), NOON, "x")[2]

    monkeypatch.setattr(store, "full_refresh", refresh)
    run = lambda batch, where: tuple(replica.refresh_and_publish(store, where, None, None, None, batch, NOON).first())
    assert run(9, target) == (9, "rejected", None, None, None, None)
    assert run(1, target) == (1, "loaded", 2, 7, "ok", 7)
    assert run(2, target) == (2, "loaded", 3, 7, "ok", 7)
    assert {r["load_id"] for r in replica.read_replica(spark, target).collect()} == {3}
    assert run(3, None) == (3, "loaded", 4, 7, "disabled", 0)
    with pytest.warns(UserWarning, match="publishing it failed"):
        assert run(4, "nofilesystem://replica") == (4, "loaded", 5, 7, "failed", 0)
    assert store.current_load_id() == 5
