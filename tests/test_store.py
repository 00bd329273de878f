"""A sequence of loads on a store made up for the test: creation, seeding,
refreshes, a rejected load, a zero-row load, backups, history and replicas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sheets_builder import HEADERS, SHEET_A, Uploads

from ledgerwise.operators import ordering
from ledgerwise.plans import replica
from ledgerwise.plans.store import LedgerStore


def clock(minute):
    return dt.datetime(2026, 6, 1, 10, minute, 30)


def current_ids(store):
    return sorted(r["id"] for r in store.current().collect())


def test_load_sequence(spark, scratch):
    bad = [r[:] for r in SHEET_A]
    bad[1][5] = ("TALVEZ", "s")
    u = (Uploads()
         .add(1, SHEET_A, batch_id=1)
         .add(2, SHEET_A[:3], batch_id=2)
         .add(3, bad, batch_id=3)
         .add(4, SHEET_A[:3], batch_id=4)
         .add(5, [], headers=HEADERS, batch_id=5))
    uploads, headers, rows = u.tables(spark)
    store = LedgerStore(spark, f"{scratch}/store")

    created = {r["table_name"]: r["row_count"] for r in store.create_tables().collect()}
    assert created == {"ledger": 0, "loads": 0}
    store.create_tables()
    assert store.current_load_id() is None and store.current().isEmpty()

    seeded = store.seed_if_empty(uploads, headers, rows, upload_id=1, now=clock(1))
    assert sorted(r["id"] for r in seeded.collect()) == list(range(1, 8))
    assert store.seed_if_empty(uploads, headers, rows, upload_id=1, now=clock(2)).count() == 0

    store.full_refresh(uploads, headers, rows, batch_id=2, now=clock(3))
    assert current_ids(store) == [8, 9, 10]
    assert store.full_refresh(uploads, headers, rows, batch_id=3, now=clock(4)).count() == 0
    assert current_ids(store) == [8, 9, 10]
    q = spark.read.parquet(store.quarantine_path).collect()
    assert [(r["upload_id"], r["reasons"]) for r in q] == [(3, ["bad_status"])]

    store.full_refresh(uploads, headers, rows, batch_id=4, now=clock(5))
    assert current_ids(store) == [11, 12, 13]
    store.full_refresh(uploads, headers, rows, batch_id=5, now=clock(6))
    assert current_ids(store) == []
    seeded = store.seed_if_empty(uploads, headers, rows, upload_id=1, now=clock(7))
    assert current_ids(store) == list(range(14, 21))

    history = ordering.load_history(store.loads()).orderBy("position").collect()
    assert [r["load_id"] for r in history] == [5, 4, 3, 2, 1]
    assert [r["row_count"] for r in history] == [7, 0, 3, 3, 7]
    assert history[0]["source"] == "file_1.xlsx (carga inicial)"
    assert history[4]["backup_name"] is None and history[3]["backup_name"] == "ledger_backup_20260601_100330_1.csv"
    assert history[0]["backup_name"] is None
    latest = ordering.latest_load(store.loads()).first()
    assert latest["load_id"] == 5 and "backup_name" not in latest.asDict()

    backup = store.read_backup(history[3]["backup_name"])
    original = store.ledger().where("load_id = 1")
    assert sorted(backup.collect()) == sorted(original.collect())

    bad_seed = u.tables(spark)
    store.full_refresh(uploads, headers, rows, batch_id=5, now=clock(8))
    with pytest.raises(ValueError):
        store.seed_if_empty(*bad_seed, upload_id=3, now=clock(9))


def test_failed_write_stays_invisible_and_retry_overwrites(spark, scratch):
    u = Uploads().add(1, SHEET_A, batch_id=1).add(2, SHEET_A[:2], batch_id=2)
    uploads, headers, rows = u.tables(spark)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    store.full_refresh(uploads, headers, rows, batch_id=1, now=clock(1))
    before = sorted(store.current().collect())
    # An interrupted load: its partition was written, its log row never was.
    store._write_partition(store.current().limit(3), 2)
    assert sorted(store.current().collect()) == before
    store.full_refresh(uploads, headers, rows, batch_id=2, now=clock(2))
    assert store.current().count() == 2
    assert store.ledger().where("load_id = 2").count() == 2


def test_replay_resumes_without_reloading(spark, scratch):
    u = (Uploads().add(1, SHEET_A, batch_id=1).add(2, SHEET_A[:2], batch_id=2)
         .add(3, SHEET_A[:1], headers=HEADERS[:-1], batch_id=3).add(4, SHEET_A[:4], batch_id=4))
    uploads, headers, rows = u.tables(spark)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    first = store.replay_batches(uploads.where("batch_id <= 2"), headers, rows, f"{scratch}/stage1")
    assert [(r["batch_id"], r["outcome"], r["load_id"]) for r in first.collect()] == [(1, "loaded", 1), (2, "loaded", 2)]
    out = store.replay_batches(uploads, headers, rows, f"{scratch}/stage2").orderBy("batch_id").collect()
    assert [(r["batch_id"], r["outcome"], r["load_id"], r["row_count"]) for r in out] == [
        (1, "loaded", 1, 7), (2, "loaded", 2, 2), (3, "rejected", None, None), (4, "loaded", 3, 4)]
    assert store.loads().count() == 3
    assert current_ids(store) == [10, 11, 12, 13]


def test_publish_and_restore(spark, scratch):
    u = Uploads().add(1, SHEET_A, batch_id=1)
    uploads, headers, rows = u.tables(spark)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    target = f"{scratch}/replica"
    assert replica.publish_replica(store, None).first()["outcome"] == "disabled"
    assert replica.publish_replica(store, target).first()["outcome"] == "skipped"
    store.full_refresh(uploads, headers, rows, batch_id=1, now=clock(1))
    assert tuple(replica.publish_replica(store, target).first()) == ("ok", 7)
    assert tuple(replica.publish_replica(store, target).first()) == ("skipped", 0)

    fresh = LedgerStore(spark, f"{scratch}/fresh")
    assert tuple(replica.restore_replica(fresh, target).first()) == ("ok", 7)
    assert sorted(fresh.current().collect()) == sorted(store.current().collect())
    assert replica.restore_replica(fresh, target).first()["outcome"] == "skipped"
    assert tuple(replica.restore_replica(fresh, target, overwrite=True).first()) == ("ok", 7)
    assert replica.restore_replica(fresh, f"{scratch}/nowhere").first()["outcome"] == "empty"
    assert replica.restore_replica(fresh, None).first()["outcome"] == "disabled"
    assert fresh.current().where(F.col("status") == "SIM").count() == 2


def test_backup_round_trip_with_awkward_text(spark, scratch):
    from decimal import Decimal

    from ledgerwise.schema import LEDGER_SCHEMA, LOADS_SCHEMA

    # Made-up names that stress CSV quoting: quotes, commas, newlines, padding, empty and null.
    names = ['Aspas "duplas", e vírgula', "linha1\nlinha2", "  espaços  ", "", None, "\\barra", "tab\tfim"]
    rows = [(i + 1, n, Decimal("1.5"), Decimal("-0.000001"), Decimal("999999999999.999999"), t, "SIM", 1)
            for i, (n, t) in enumerate(zip(names, ["", " x ", "a,b", '"q"', "2026-01-01", "", "nota\n2"]))]
    root = f"{scratch}/store"
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.partitionBy("load_id").parquet(f"{root}/ledger.parquet")
    spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "x", 7, None)], LOADS_SCHEMA).write.parquet(f"{root}/loads.parquet")
    store = LedgerStore(spark, root)
    name, _ = store.backup_current(dt.datetime(2026, 2, 3, 4, 5, 6))
    assert name == "ledger_backup_20260203_040506_1.csv"
    assert sorted(store.read_backup(name).collect(), key=lambda r: r["id"]) == \
        sorted(store.current().collect(), key=lambda r: r["id"])


def test_max_id_sees_unrecorded_partitions(spark, scratch):
    from fixture_a import ledger_df, loads_df

    root = f"{scratch}/store"
    ledger_df(spark, load_id=1).write.partitionBy("load_id").parquet(f"{root}/ledger.parquet")
    ledger_df(spark, load_id=2).withColumn("id", F.col("id") + 100).write.mode("append") \
        .partitionBy("load_id").parquet(f"{root}/ledger.parquet")
    loads_df(spark, ids=(1,)).write.parquet(f"{root}/loads.parquet")
    store = LedgerStore(spark, root)
    assert store.current().count() == 7
    assert store.max_id() == 107


def test_empty_local_tables_never_block_a_restore(spark, scratch):
    u = Uploads().add(1, SHEET_A, batch_id=1)
    uploads, headers, rows = u.tables(spark)
    source = LedgerStore(spark, f"{scratch}/source")
    source.create_tables()
    source.full_refresh(uploads, headers, rows, batch_id=1, now=clock(1))
    target = f"{scratch}/replica"
    assert replica.publish_replica(source, target).first()["outcome"] == "ok"
    local = LedgerStore(spark, f"{scratch}/local")
    local.create_tables()
    assert tuple(replica.restore_replica(local, target).first()) == ("ok", 7)
    assert sorted(local.current().collect()) == sorted(source.current().collect())
