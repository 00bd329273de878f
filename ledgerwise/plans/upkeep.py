"""Take over the data of an older installation, and repair a stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import normalize_status
from ledgerwise.plans.store import CSV_READ, LedgerStore
from ledgerwise.schema import ACTIVE, LEDGER_COLUMNS, LEDGER_SCHEMA, SETTLED
from ledgerwise.sources.tables import table_path


def migrate_backups(store: LedgerStore, backup_files: str, loads: DataFrame) -> DataFrame:
    """Fill a new store from the CSV backups of an older installation and its load log.

    ``backup_files`` is a path or pattern of CSV files with a header and the ledger's
    eight columns in order.  They are read in one scan; rows keep their ids and load
    ids, and an empty text field gives ''.  Rows of loads that the log lacks are left
    out.  The load log is written last.  Returns the new ledger.
    """
    rows = store.spark.read.schema(LEDGER_SCHEMA).options(**CSV_READ).csv(backup_files)
    texts = {name: F.coalesce(name, F.lit("")) for name in ("client_name", "term", "status")}
    recorded = F.broadcast(loads.select("load_id").distinct())  # a row per load
    rows.withColumns(texts).join(recorded, "load_id", "left_semi").select(*LEDGER_COLUMNS).write.partitionBy("load_id").parquet(
        store.ledger_path)
    loads.coalesce(1).write.parquet(store.loads_path)
    return store.ledger()


def repair_ledger(ledger: DataFrame, loads: DataFrame, out_dir: str) -> DataFrame:
    """Write a copy of a stored ledger that meets the table's rules, and return it.

    The copy has each id once, in a recorded load, with a client name and the status
    SIM or NAO (other spellings of them are mended).  Under ``out_dir``: ``ledger``;
    ``removed``, every row left out with its reason (``unrecorded_load``, ``null_name``,
    ``bad_status``, or ``repeated_id`` for further copies of a row); and ``loads``, the
    load log with the repaired row counts, written last.
    """
    spark = ledger.sparkSession
    recorded = F.broadcast(loads.select(F.col("load_id").alias("recorded")).distinct())  # a row per load
    mended = normalize_status(F.col("status"), F.lit("s"))
    judged = ledger.join(recorded, ledger["load_id"] == recorded["recorded"], "left").withColumn(
        "fault", F.when(F.col("recorded").isNull(), "unrecorded_load").when(F.col("client_name").isNull(), "null_name")
        .when(~F.coalesce(mended.isin(SETTLED, ACTIVE), F.lit(False)), "bad_status"))
    # Of the rows of one id a faultless one comes first, so that it is the one to stay.
    copies = Window.partitionBy("id").orderBy(F.col("fault").isNotNull(), *LEDGER_COLUMNS)
    judged = judged.withColumn("reason", F.coalesce("fault", F.when(F.row_number().over(copies) > 1, "repeated_id"))).drop("recorded", "fault")
    path = table_path(out_dir, "judged")
    judged.write.parquet(path)  # computed once, read for both tables
    judged = spark.read.parquet(path)
    judged.where("reason IS NOT NULL").write.parquet(table_path(out_dir, "removed"))
    judged.where("reason IS NULL").withColumn("status", mended).select(*LEDGER_COLUMNS).write.partitionBy("load_id").parquet(
        table_path(out_dir, "ledger"))
    repaired = spark.read.schema(LEDGER_SCHEMA).parquet(table_path(out_dir, "ledger")).select(*LEDGER_COLUMNS)
    counts = repaired.groupBy("load_id").agg(F.count("*").alias("repaired"))
    loads.join(counts, "load_id", "left").withColumn("row_count", F.coalesce("repaired", F.lit(0)).cast("bigint")).select(
        *loads.columns).coalesce(1).write.parquet(table_path(out_dir, "loads"))
    return repaired
