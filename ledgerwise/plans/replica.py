"""Publish the current snapshot to a replica folder and restore from it.

A replica is a folder of tables like a store: ``replica_ledger`` (all eight ledger
columns) and ``loads`` (a copy of the load log).  A publication replaces both in one
step (``sources.tables.replace_tables``), so readers never meet half a publication.
Snapshots are compared as multisets of whole rows, so an identical one is not
published again.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.compare import snapshots_equal
from ledgerwise.plans.store import LOG_SCHEMA, LedgerStore
from ledgerwise.schema import LEDGER_COLUMNS
from ledgerwise.sources.tables import current_path, path_exists, read_table, replace_tables

OUTCOME_SCHEMA = "outcome string, rows bigint"
REFRESH_SCHEMA = (
    "batch_id bigint, outcome string, load_id bigint, row_count bigint, publish string, published_rows bigint"
)


def _outcome(spark: SparkSession, outcome: str, rows: int = 0) -> DataFrame:
    return spark.createDataFrame([(outcome, rows)], OUTCOME_SCHEMA)


def replica_exists(spark: SparkSession, replica_dir: str) -> bool:
    return path_exists(spark, current_path(spark, replica_dir, "replica_ledger"))


def read_replica(spark: SparkSession, replica_dir: str) -> DataFrame:
    return read_table(spark, replica_dir, "replica_ledger")


def publish_replica(store: LedgerStore, replica_dir: str | None) -> DataFrame:
    """'disabled' without a replica; 'skipped' when there is nothing to publish or
    the replica already holds the same rows; otherwise 'ok' once the snapshot and a
    copy of the load log are published."""
    spark = store.spark
    if not replica_dir:
        return _outcome(spark, "disabled")
    current = store.current()
    if current.isEmpty():
        return _outcome(spark, "skipped")
    if replica_exists(spark, replica_dir) and snapshots_equal(current, read_replica(spark, replica_dir)):
        return _outcome(spark, "skipped")
    replace_tables(spark, replica_dir, {"replica_ledger": current, "loads": store.log()})
    return _outcome(spark, "ok", read_replica(spark, replica_dir).count())


def refresh_and_publish(store: LedgerStore, replica_dir: str | None, uploads: DataFrame, sheet_headers: DataFrame,
                        sheet_rows: DataFrame, batch_id: int, now: dt.datetime) -> DataFrame:
    """Load one batch as ``LedgerStore.full_refresh`` does and publish the new snapshot.

    One row: 'loaded', with the load, its row count and the outcome of publishing, or
    'rejected' when no workbook of the batch passes.  An error while publishing is a
    warning and the outcome 'failed'; the recorded load stays.
    """
    spark, before = store.spark, store.current_load_id()
    store.full_refresh(uploads, sheet_headers, sheet_rows, batch_id, now)
    load_id = store.current_load_id()
    if load_id == before:
        return spark.createDataFrame([(batch_id, "rejected", None, None, None, None)], REFRESH_SCHEMA)
    row_count = store.loads().where(F.col("load_id") == F.lit(load_id)).first()["row_count"]
    try:
        publish, published = publish_replica(store, replica_dir).first()
    except Exception as error:  # whatever stops a publication, the load is done
        warnings.warn(f"load {load_id} is recorded, but publishing it failed: {error}", stacklevel=2)
        publish, published = "failed", 0
    return spark.createDataFrame([(batch_id, "loaded", load_id, row_count, publish, published)], REFRESH_SCHEMA)


def restore_replica(store: LedgerStore, replica_dir: str | None, overwrite: bool = False) -> DataFrame:
    """'disabled' without a replica; 'empty' when the replica does not exist;
    'skipped' when a load is recorded locally and overwriting was not asked for;
    otherwise 'ok' once the local current snapshot equals the replica's rows.

    Empty local tables never block a restore.  The replica's rows go to the partitions
    of their loads first; then its load log replaces the local one in one step, so a
    restore that stops anywhere leaves a readable log, and can be repeated.  A replica
    without a copy of the log keeps the local log rows below the restored load; the
    restored load is then recorded with the present time and its row count.  An empty
    replica is restored as a new load without rows.
    """
    spark = store.spark
    if not replica_dir:
        return _outcome(spark, "disabled")
    if not replica_exists(spark, replica_dir):
        return _outcome(spark, "empty")
    store.create_tables()
    if not overwrite and not store.loads().isEmpty():
        return _outcome(spark, "skipped")
    rows = read_replica(spark, replica_dir).select(*LEDGER_COLUMNS)
    counts = {r[0]: r[1] for r in rows.where("load_id IS NOT NULL").groupBy("load_id").count().collect()}
    published = current_path(spark, replica_dir, "loads")
    log = spark.read.schema(LOG_SCHEMA).parquet(published) if path_exists(spark, published) else store.log()
    if not counts:
        stored = [store.ledger().agg(F.max("load_id")).first()[0], log.agg(F.max("load_id")).first()[0], 0]
        counts = {max(i for i in stored if i is not None) + 1: 0}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(store.ledger_path)
    kept = log if path_exists(spark, published) else log.where(~F.col("load_id").isin(list(counts)))
    have = {r[0] for r in kept.select("load_id").collect()}
    now = dt.datetime.now().replace(microsecond=0)
    new = [(i, now, "replica", n, None, None) for i, n in counts.items() if i not in have]
    # The restored snapshot must be the current one: log rows beyond it go.
    store.replace_log(kept.unionByName(spark.createDataFrame(new, LOG_SCHEMA)).where(F.col("load_id") <= max(counts)))
    return _outcome(spark, "ok", sum(counts.values()))
