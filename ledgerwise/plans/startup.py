"""Make a store ready when an application starts."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.plans.imports import read_workbooks
from ledgerwise.plans.replica import restore_replica
from ledgerwise.plans.store import SEED_SUFFIX, LedgerStore
from ledgerwise.sources.tables import path_exists


class DefaultWorkbook(NamedTuple):
    file_name: str
    debts: DataFrame  # its cleaned rows


class Start(NamedTuple):
    restored: bool
    seeded: bool


def default_workbook(files: DataFrame) -> DefaultWorkbook | None:
    """The first file, by file_id, that passes every check and has a debt; None without one."""
    listed, _, debts = read_workbooks(files)
    debts = debts.checkpoint()
    first = debts.agg(F.min("upload_id")).first()[0]
    if first is None:
        return None
    name = listed.where(F.col("upload_id") == F.lit(first)).first()["file_name"]
    return DefaultWorkbook(name, debts.where(F.col("upload_id") == F.lit(first)))


def start_up(store: LedgerStore, replica_dir: str | None, workbook: DefaultWorkbook | None, now: dt.datetime) -> Start:
    """Restore a lost store from its replica, create missing tables, and fill an empty ledger.

    The replica is read only when no load is recorded locally, and the workbook only
    when the current snapshot then has no rows.  The load log is written last in both
    cases, so a start that stops anywhere can simply be repeated.
    """
    lost = not path_exists(store.spark, store.loads_path) or store.loads().isEmpty()
    restored = lost and restore_replica(store, replica_dir).first()["outcome"] == "ok"
    store.create_tables()
    seeded = workbook is not None and store.current().isEmpty()
    if seeded:
        store.load_rows(workbook.debts, now, workbook.file_name + SEED_SUFFIX)
    return Start(restored, seeded)
