"""The folder-driven refresh: late uploads, a stop and a restart."""

from __future__ import annotations

import datetime as dt

from sheets_builder import HEADERS, SHEET_A, Uploads

from ledgerwise.plans.store import LedgerStore
from ledgerwise.schema import UPLOADS_SCHEMA
from ledgerwise.streaming.batch_refresh import StreamingRefresh, final_snapshot


def _arrive(spark, u, ids, folder, name):
    rows = [r for r in u.uploads if r[0] in ids]
    spark.createDataFrame(rows, UPLOADS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _write_sheets(spark, u, folder, mode="overwrite"):
    _, headers, rows = u.tables(spark)
    headers.write.mode(mode).parquet(f"{folder}/sheet_headers.parquet")
    rows.write.mode(mode).parquet(f"{folder}/sheet_rows.parquet")


def _run(spark, store, u, state, arrivals, checkpoint):
    _write_sheets(spark, u, f"{state}-tables")
    refresh = StreamingRefresh(store, f"{state}-tables", state)
    query = refresh.start(arrivals + "/*", checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    return final_snapshot(store)


def test_stream_follows_newest_batch_and_survives_restart(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    bad = [r[:] for r in SHEET_A[:2]]
    bad[0][5] = ("TALVEZ", "s")
    u = (Uploads()
         .add(1, SHEET_A, batch_id=1, received_at=t)
         .add(2, SHEET_A[:3], batch_id=2, received_at=t + dt.timedelta(days=30))
         .add(3, SHEET_A[:1], batch_id=1, received_at=t + dt.timedelta(days=31))   # late, older batch
         .add(4, SHEET_A[3:5], batch_id=2, received_at=t + dt.timedelta(days=32))  # late, newest batch
         .add(5, bad, batch_id=3, received_at=t + dt.timedelta(days=33))           # rejected newer batch
         .add(6, [], headers=HEADERS[:-1], batch_id=3, received_at=t + dt.timedelta(days=34)))
    arrivals, state, ckpt = f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt"
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    _arrive(spark, u, {1}, arrivals, "a1")
    _arrive(spark, u, {2}, arrivals, "a2")
    first = _run(spark, store, u, state, arrivals, ckpt)
    assert sorted((r["upload_id"], r["source_row"]) for r in first.collect()) == [(2, 2), (2, 3), (2, 4)]
    # Stopped; more uploads arrive; restart from the same checkpoint.
    _arrive(spark, u, {3, 4}, arrivals, "a3")
    _arrive(spark, u, {5, 6}, arrivals, "a4")
    final = _run(spark, store, u, state, arrivals, ckpt)
    got = sorted((r["upload_id"], r["source_row"], r["status"]) for r in final.collect())
    assert got == [(2, 2, "NAO"), (2, 3, "SIM"), (2, 4, "NAO"), (4, 2, "SIM"), (4, 3, "NAO")]
    loads = store.loads().orderBy("load_id").collect()
    assert [r["row_count"] for r in loads] == [7, 3, 5]
    # Nothing new: a third run changes nothing.
    again = _run(spark, store, u, state, arrivals, ckpt)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in final.collect())
    assert store.loads().count() == 3


def test_running_stream_sees_sheets_added_later(spark, scratch):
    t = dt.datetime(2026, 3, 1)
    first = Uploads().add(2, SHEET_A, batch_id=1, received_at=t).add(5, SHEET_A[:1], batch_id=1, received_at=t) \
        .add(9, SHEET_A[:2], batch_id=1, received_at=t)
    later = Uploads().add(12, SHEET_A[:3], batch_id=2, received_at=t)
    store = LedgerStore(spark, f"{scratch}/store")
    store.create_tables()
    assert final_snapshot(store).count() == 0
    _write_sheets(spark, first, f"{scratch}/tables")
    refresh = StreamingRefresh(store, f"{scratch}/tables", f"{scratch}/state")
    refresh.process(first.tables(spark)[0], 0)
    assert store.current().count() == len(SHEET_A) + 3
    _write_sheets(spark, later, f"{scratch}/tables", "append")
    refresh.process(later.tables(spark)[0], 1)
    assert store.current().count() == 3
    refresh.process(later.tables(spark)[0], 1)
    assert store.loads().count() == 2
