"""Start-up, migration, repair, shared stores and follow-up jobs, on small made-up ledgers and sheets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sheets_builder import HEADERS, SHEET_A, Uploads
from test_imports_and_recovery import debt

from ledgerwise import jobs
from ledgerwise.operators import constraints
from ledgerwise.plans import ingest, replica, reports, upkeep
from ledgerwise.plans.store import LOG_SCHEMA, LedgerStore
from ledgerwise.plans.turns import Turns
from ledgerwise.schema import LEDGER_SCHEMA, LOADS_SCHEMA
from ledgerwise.sources import sheets
from ledgerwise.sources.tables import read_table, replace_tables, single_row

NOW = dt.datetime(2026, 5, 1, 8)


def ledger_of(spark, *rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def loads_of(spark, *ids):
    return spark.createDataFrame([(i, NOW, f"load {i}", 1, None) for i in ids], LOADS_SCHEMA)


def test_stored_ledger_checks(spark):
    """Ids repeated within a load, across loads and in rows without a load."""
    ledger = ledger_of(spark, debt(1, 1), debt(1, 1), debt(2, 1, None), debt(2, 2), debt(3, 2, status="x"), debt(4, None), debt(4, None), debt(3, None))
    loads = loads_of(spark, 1, 1, 5)
    assert {tuple(r) for r in constraints.duplicate_ids(ledger, loads).collect()} == {
        ("ledger", 1, 2), ("ledger", 2, 2), ("ledger", 3, 2), ("ledger", 4, 2), ("loads", 1, 2)}
    audit = {r["load_id"]: tuple(r)[1:] for r in constraints.stored_ledger_audit(ledger, loads).collect()}
    assert audit == {1: (True, 3, 1, 0, 2), 2: (False, 2, 0, 1, 2), None: (False, 3, 0, 0, 2)}


def test_repair_keeps_each_good_debt_once(spark, scratch):
    ledger = ledger_of(
        spark, debt(1, 1), debt(1, 1), debt(2, 1, status=" não "), debt(3, 1, None), debt(4, 1, status="TALVEZ"), debt(5, 1, ""),
        debt(6, 2), debt(7, 9), debt(8, 2, status="Sim"))
    loads = loads_of(spark, 1, 2, 3)
    repaired = upkeep.repair_ledger(ledger, loads, f"{scratch}/a")
    assert {(r["id"], r["status"], r["load_id"]) for r in repaired.collect()} == {
        (1, "NAO", 1), (2, "NAO", 1), (5, "NAO", 1), (6, "NAO", 2), (8, "SIM", 2)}
    removed = spark.read.parquet(f"{scratch}/a/removed.parquet").collect()
    assert {(r["id"], r["reason"]) for r in removed} == {
        (1, "repeated_id"), (3, "null_name"), (4, "bad_status"), (7, "unrecorded_load")}
    log = spark.read.parquet(f"{scratch}/a/loads.parquet")
    assert {r["load_id"]: r["row_count"] for r in log.collect()} == {1: 3, 2: 2, 3: 0}
    again = upkeep.repair_ledger(repaired, log, f"{scratch}/b")
    assert sorted(again.collect()) == sorted(repaired.collect())
    assert all(r["recorded"] and not r["null_names"] + r["bad_status"] + r["repeated_ids"]
               for r in constraints.stored_ledger_audit(again, log).collect())


def test_migration_keeps_every_text(spark, scratch):
    """A backup with a byte-order mark, doubled quotes, line breaks and empty fields."""
    backup = f"{scratch}/old.csv"
    with open(backup, "w", encoding="utf-8-sig", newline="") as file:
        file.write("id,nome_cliente,valor_divida,valor_pago,valor_restante,termino_divida,quitado,carga_id\n"
                   '7,"  a ""b"", c\nd ",1.500000,0.000000,1.500000,,NAO,1\n7,NA,2,0,2,null,SIM,1\n8,,1,0,1,x,SIM,2\n9,gone,1,0,1,x,SIM,5\n')
    store = LedgerStore(spark, f"{scratch}/store")
    rows = upkeep.migrate_backups(store, backup, loads_of(spark, 1, 2)).collect()
    one = Decimal(1)
    assert sorted(tuple(r) for r in rows) == [
        (7, '  a "b", c\nd ', Decimal("1.5"), 0, Decimal("1.5"), "", "NAO", 1), (7, "NA", 2, 0, 2, "null", "SIM", 1), (8, "", one, 0, one, "x", "SIM", 2)]
    assert store.current_load_id() == 2


def test_an_empty_replica_empties_the_current_ledger(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/store")
    ledger_of(spark, debt(1, 1), debt(2, 4)).write.partitionBy("load_id").parquet(store.ledger_path)
    loads_of(spark, 1).write.parquet(store.loads_path)
    ledger_of(spark).write.parquet(f"{scratch}/replica/replica_ledger.parquet")
    assert tuple(replica.restore_replica(store, f"{scratch}/replica", overwrite=True).first()) == ("ok", 0)
    assert store.current().count() == 0 and store.current_load_id() == 5


def test_a_replacement_that_fails_leaves_the_old_log(spark, scratch):
    loads_of(spark, 1, 2).write.parquet(f"{scratch}/loads.parquet")
    fail = loads_of(spark, 3).selectExpr("raise_error('made-up failure') AS load_id", "loaded_at", "source", "row_count", "backup_name")
    with pytest.raises(Exception, match="made-up failure"):
        replace_tables(spark, scratch, {"loads": fail})
    assert read_table(spark, scratch, "loads").count() == 2
    replace_tables(spark, scratch, {"loads": read_table(spark, scratch, "loads").where("load_id = 2")})
    assert [r["load_id"] for r in read_table(spark, scratch, "loads").collect()] == [2]


def test_a_replay_never_takes_another_jobs_load_for_its_own(spark, scratch):
    tables = Uploads().add(1, SHEET_A, batch_id=1).add(2, SHEET_A[:2], batch_id=2).tables(spark)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    replay = lambda **how: [(r["batch_id"], r["load_id"]) for r in store.replay_batches(*tables, f"{scratch}/staged", **how).collect()]
    assert replay(stop_after=1) == [(1, 1)]
    store.full_refresh(*tables, batch_id=1, now=NOW)  # another job takes load 2
    assert replay() == replay() == [(1, 1), (2, 3)]
    assert store.current().count() == 2 and store.loads().count() == 3


def test_a_stopped_replay_judges_only_its_batches(spark, scratch):
    """Reading a row of the second batch fails."""
    uploads, headers, rows = Uploads().add(1, SHEET_A, batch_id=1).add(2, SHEET_A[:2], batch_id=2).tables(spark)
    fails = F.when(F.col("upload_id") == 2, F.raise_error(F.lit("made-up failure")).cast("array<string>")).otherwise(F.col("cells"))
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    done = store.replay_batches(uploads, headers, rows.withColumn("cells", fails), f"{scratch}/staged", stop_after=1).collect()
    assert [(r["batch_id"], r["load_id"]) for r in done] == [(1, 1)]
    assert store.replay_batches(uploads, headers, rows, f"{scratch}/staged", stop_after=0).count() == 0


def test_a_single_row_keeps_its_values(spark):
    values = [7, dt.datetime(2026, 3, 29, 2, 30, 1), "it's", 3, None, "a/1"]
    row = single_row(spark, values, LOG_SCHEMA)
    assert row.rdd.getNumPartitions() == 1 and [tuple(r) for r in row.collect()] == [tuple(values)]


def test_writers_at_the_same_time_lose_no_batch(spark, scratch):
    uploads = Uploads()
    for batch in range(1, 5):
        uploads.add(batch, SHEET_A[:batch], batch_id=batch)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    rows = sorted(store.refresh_at_once(*uploads.add(9, SHEET_A, HEADERS[1:], 9).tables(spark), f"{scratch}/staged", writers=3).collect(),
                  key=lambda r: r["load_id"] or 99)
    assert [r["load_id"] for r in rows] == [1, 2, 3, 4, None] and rows[4]["outcome"] == "rejected"
    last = 0
    for row in rows[:4]:
        assert row["row_count"] == row["batch_id"] and row["backup_of"] == (row["load_id"] - 1 or None)
        assert (row["first_id"], row["last_id"]) == (last + 1, last + row["row_count"])
        last = row["last_id"]


def test_a_dead_writers_claim_expires(spark, scratch):
    turns = Turns(spark, f"{scratch}/turns", dt.timedelta(seconds=8))
    assert turns.take(1, "dead", lambda: False)
    assert not turns.take(1, "late", lambda: True)  # the load was written meanwhile
    assert turns.take(1, "dead", lambda: False)  # the same job started again
    assert Turns(spark, f"{scratch}/turns", dt.timedelta(seconds=0.001)).holds(1, "dead") is False


def test_sheet_rules(spark):
    """A repeated amount header counts as an empty cell, and left-out rows as blank ones."""
    u = Uploads().add(1, SHEET_A[:1] + [[("x", "s")]], headers=HEADERS[:5] + ["VALOR PAGO"]).add(2, SHEET_A[:1], headers=HEADERS[:2])
    _, headers, rows = u.tables(spark)
    got = {r["source_row"]: tuple(r)[3:] for r in sheets.coerce_amount_rows(headers, rows).collect()}
    assert got == {2: (1000, 0, 750), 3: (0, 0, 0)}
    gap = Uploads().add(1, SHEET_A[:2]).add(1, SHEET_A[2:3], first_row=6).add(2, SHEET_A[:2]).tables(spark)
    full = sheets.with_left_out_rows(gap[2])
    assert {r["source_row"] for r in full.where("upload_id = 1").collect()} == {2, 3, 4, 5, 6} and full.where("upload_id = 2").count() == 2
    verdicts = ingest.judge_uploads(gap[0].dropDuplicates(["upload_id"]), gap[1], full)
    assert {r["upload_id"]: (r["accepted"], r["bad_rows"]) for r in verdicts.collect()} == {1: (False, 2), 2: (True, 0)}


def test_amounts_lost_on_import(spark):
    texts = ["1.234,56", " R$ 1234,5 ", "R$-10", "R$ -1.000.000", "-", "1,234", "0,00", "1.234", "a combinar", "12.34,5", "1234567890123"]
    rows = [[("Alfa", "s"), (t, "s"), None, ("5,5", "e"), None, ("SIM", "s")] for t in texts]
    u = Uploads().add(1, rows).add(1, rows[:1]).add(2, rows[:1], headers=HEADERS[1:])
    uploads, headers, sheet = u.tables(spark)
    lost = ingest.amounts_lost_on_import(uploads.dropDuplicates(["upload_id"]), headers, sheet).orderBy("source_row").collect()
    assert [tuple(r) for r in lost] == []  # the last text is out of range, so the workbook is rejected
    lost = ingest.amounts_lost_on_import(uploads.dropDuplicates(["upload_id"]), headers, sheet.where("source_row < 12")).orderBy("source_row").collect()
    assert [(r["source_row"], r["field"], r["cell"], r["meant_amount"]) for r in lost] == [
        (i + 2, "VALOR DIVIDA", texts[i], Decimal(meant)) for i, meant in enumerate(["1234.56", "1234.5", "-10", "-1000000"])]


def test_statements_hold_each_client_once(spark, scratch):
    names = ["São João/1", "SAO  joao/1", "x" * 400, None, " ", "São João/1"]
    snapshot = ledger_of(spark, *[debt(i, 1, name, left=i, status="SIM" if i == 5 else "NAO") for i, name in enumerate(names)])
    lines = reports.client_statements(snapshot, f"{scratch}/out", NOW).orderBy("client_key", "line").collect()
    assert [(r["client_key"][:10], r["line"], r["remaining_text"]) for r in lines] == [
        ("SAO JOAO/1", 1, "R$ 1,00"), ("SAO JOAO/1", 2, "R$ 0,00"), ("SAO JOAO/1", 3, "R$ 5,00"), ("XXXXXXXXXX", 1, "R$ 2,00")]
    documents = spark.read.text(f"{scratch}/out").groupBy("document").agg({"value": "collect_list"}).collect()
    texts = sorted(("\n".join(r[1]) for r in documents), key=len)
    assert len(texts) == 2 and texts[0].startswith("Cliente: SAO JOAO/1\n") and "Valor restante: R$ 6,00" in texts[0]
    assert texts[0].splitlines()[-1].startswith("3 | São João/1 | ")


def test_changes_with_a_load_recorded_twice(spark, scratch):
    ledger_of(spark, debt(1, 1), debt(2, 2, "Beta")).write.parquet(f"{scratch}/ledger.parquet")
    loads_of(spark, 1, 2, 2).write.parquet(f"{scratch}/loads.parquet")
    assert jobs.snapshot_changes(spark, scratch).count() == 2
