"""The ledger store and its snapshot jobs.

A store is a folder with two Parquet tables:

* ``ledger.parquet`` – debt rows, partitioned by ``load_id``; one partition per load.
* ``loads.parquet``  – the load log, one small file appended per recorded load.

plus ``backups/`` (CSV copies of replaced snapshots) and ``quarantine.parquet``
(rejected uploads, partitioned by batch).

A refresh is all or nothing without a transaction log: the new rows go to
their own ``load_id`` partition first, and the load-log row is appended last.
Readers take the current load from the log, so a partition whose log row is
missing is invisible, and a retry rewrites that partition (Spark's overwrite
replaces only it).

The log names the job that wrote each load, so a job that starts again finds its own
loads, and never takes another job's for them.  A store opened with ``shared=True``
expects other writers: they prepare their rows at the same time and take turns to
write them (see ``plans.turns``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwise.operators.joins import restrict_to
from ledgerwise.operators.ordering import number_rows_with_total
from ledgerwise.plans.ingest import accepted_rows, judge_uploads, latest_per_file_name, quarantine
from ledgerwise.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, LOADS_SCHEMA
from ledgerwise.plans.turns import Turns
from ledgerwise.sources.tables import current_load_id, current_path, path_exists, read_table, replace_tables, single_row, snapshot, table_path

BACKUP_PREFIX = "ledger_backup_"
SEED_SUFFIX = " (carga inicial)"

# CSV options of backups: header line, values untrimmed, quotes doubled, an
# empty text quoted ("") so that it reads back as '' while a null stays empty.
CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": None,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Reading back: a quoted "" is empty text and an unquoted empty field is null
# (the null marker is set to a character that never appears in the data).
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# The load log as stored: its columns and the job that wrote each load.
LOG_SCHEMA = StructType([*LOADS_SCHEMA.fields, StructField("job", StringType())])

REPLAY_SCHEMA = (
    "batch_id bigint, outcome string, load_id bigint, row_count bigint, accepted_uploads bigint, rejected_uploads bigint"
)
WRITES_SCHEMA = (
    "batch_id bigint, outcome string, row_count bigint, load_id bigint, first_id bigint, last_id bigint, backup_of bigint"
)


class Batch(NamedTuple):
    """One batch of workbooks, judged: how many passed, its latest arrival and the passing rows."""

    batch_id: int
    accepted: int
    rejected: int
    arrived: dt.datetime
    rows: DataFrame

    @property
    def source(self) -> str:
        return f"lote_{self.batch_id} ({self.accepted} arquivos)"


class LedgerStore:
    """Ledger and load log under one root folder."""

    def __init__(self, spark: SparkSession, root: str, shared: bool = False, lease: dt.timedelta = dt.timedelta(hours=2)):
        """``shared``: other writers may write at the same time; each must finish a load within ``lease``."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.turns = Turns(spark, f"{self.root}/turns", lease) if shared else None

    # -------------------------------------------------------------- paths and reads
    @property
    def ledger_path(self) -> str:
        return table_path(self.root, "ledger")

    @property
    def loads_path(self) -> str:
        return current_path(self.spark, self.root, "loads")

    @property
    def backup_dir(self) -> str:
        return f"{self.root}/backups"

    @property
    def quarantine_path(self) -> str:
        return table_path(self.root, "quarantine")

    @property
    def sources_path(self) -> str:
        return table_path(self.root, "row_sources")

    def row_sources(self) -> DataFrame:
        """Where each loaded row came from: (id, upload_id, source_row, load_id)."""
        return self.spark.read.schema("id bigint, upload_id bigint, source_row bigint, load_id bigint") \
            .parquet(self.sources_path)

    def current_with_sources(self) -> DataFrame:
        """Current snapshot rows with the upload and sheet row each came from.

        Both sides are read from the current load's partition only; the join on
        id is an ordinary shuffle join (ids are unique within a load).
        """
        load_id = self.current_load_id()
        rows = self.current()
        if load_id is None or not path_exists(self.spark, f"{self.sources_path}/load_id={load_id}"):
            src = self.spark.createDataFrame([], "id bigint, upload_id bigint, source_row bigint")
        else:
            src = self.row_sources().where(F.col("load_id") == F.lit(load_id)).drop("load_id")
        return rows.join(src, "id", "inner")

    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.root, "ledger")

    def loads(self) -> DataFrame:
        return read_table(self.spark, self.root, "loads")

    def log(self) -> DataFrame:
        """The load log with the job that wrote each load (null for loads that name none)."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.loads_path)

    def replace_log(self, log: DataFrame) -> None:
        """Put a whole new load log in place of the present one, in one step."""
        replace_tables(self.spark, self.root, {"loads": log.coalesce(1)})

    def load_of(self, job: str | None) -> tuple[int, int] | None:
        """Load id and row count of the load that ``job`` recorded, if any."""
        row = self.log().where(F.col("job") == F.lit(job)).first() if job else None
        return (row["load_id"], row["row_count"]) if row else None

    def current_load_id(self) -> int | None:
        return current_load_id(self.loads())

    def current(self) -> DataFrame:
        return snapshot(self.ledger(), self.current_load_id()).select(*LEDGER_COLUMNS)

    def next_load_id(self) -> int:
        return (self.current_load_id() or 0) + 1

    def max_id(self) -> int:
        """Greatest debt id in the whole ledger, unrecorded partitions included."""
        return self.ledger().agg(F.max("id")).first()[0] or 0

    # -------------------------------------------------------------- create
    def create_tables(self) -> DataFrame:
        """Create both tables, empty, where absent; existing data is never touched."""
        empty_ledger = self.spark.createDataFrame([], LEDGER_SCHEMA)
        empty_ledger.write.mode("ignore").partitionBy("load_id").parquet(self.ledger_path)
        self.spark.createDataFrame([], LOADS_SCHEMA).write.mode("ignore").parquet(self.loads_path)
        counts = self.ledger().select(F.lit("ledger").alias("table_name")).unionByName(
            self.loads().select(F.lit("loads").alias("table_name"))
        ).groupBy("table_name").count()
        names = self.spark.createDataFrame([("ledger",), ("loads",)], "table_name string")
        return names.join(counts, "table_name", "left").select(
            "table_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count")
        )

    # -------------------------------------------------------------- backup
    def backup_name(self, now: dt.datetime, load_id: int) -> str:
        return f"{BACKUP_PREFIX}{now.strftime('%Y%m%d_%H%M%S')}_{load_id}.csv"

    def backup_current(self, now: dt.datetime, load_id: int | None = None) -> tuple[str | None, DataFrame]:
        """Write the current snapshot as CSV before it is replaced.

        Returns the backup name (None when the snapshot has no rows, and then
        nothing is written) and the backed-up rows.  A complete backup of the
        same snapshot and time left by an interrupted run is reused.  ``load_id``
        is the current load when the caller already knows it.
        """
        load_id = load_id if load_id is not None else self.current_load_id()
        cur = snapshot(self.ledger(), load_id).select(*LEDGER_COLUMNS)
        if load_id is None or cur.isEmpty():
            return None, cur.where(F.lit(False))
        name = self.backup_name(now, load_id)
        path = f"{self.backup_dir}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            cur.write.mode("overwrite").options(**{k: v for k, v in CSV_WRITE.items() if v is not None}).csv(path)
        return name, cur

    def read_backup(self, name: str) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).options(**CSV_READ).csv(f"{self.backup_dir}/{name}")

    # -------------------------------------------------------------- writes
    def _write_partition(self, rows: DataFrame, load_id: int) -> None:
        """Write the rows of one load as its own partition directory.

        ``load_id`` is always one above the greatest recorded load, so no
        recorded snapshot lives in this partition; overwriting exactly its path
        replaces only what an interrupted attempt left there, also when the new
        load has no rows at all.
        """
        out = rows.select(*[c for c in LEDGER_COLUMNS if c != "load_id"])
        out.write.mode("overwrite").parquet(f"{self.ledger_path}/load_id={load_id}")

    def _append_load(self, load_id: int, now: dt.datetime, source: str | None, row_count: int,
                     backup_name: str | None, job: str | None = None) -> None:
        row = [load_id, now.replace(microsecond=0), source, row_count, backup_name, job]
        single_row(self.spark, row, LOG_SCHEMA).write.mode("append").parquet(self.loads_path)

    def _write_quarantine(self, verdicts: DataFrame, batch_id: int) -> None:
        """Replace the batch's rejected uploads, also by none at all."""
        rejected = quarantine(verdicts.where(F.col("batch_id") == F.lit(batch_id))).drop("batch_id")
        rejected.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")

    def _next_load(self, job: str) -> int:
        """The id of the next load, once it is this job's turn to write it."""
        while True:
            load_id = self.next_load_id()
            if self.turns is None or self.turns.take(load_id, job, lambda: self.next_load_id() != load_id):
                return load_id

    def _write_load(self, numbered: DataFrame, total: int, now: dt.datetime, source: str | None, job: str | None) -> int:
        """Write rows numbered from 1 as the next load: back up, write the partition, append the log row last."""
        writer = job or uuid.uuid4().hex
        load_id = self._next_load(writer)
        rows = numbered.withColumn("id", F.col("id") + F.lit(self.max_id()))
        backup, _ = self.backup_current(now, load_id - 1 or None)
        self._write_partition(rows, load_id)
        if "source_row" in rows.columns:
            rows.select("id", "upload_id", "source_row").write.mode("overwrite").parquet(f"{self.sources_path}/load_id={load_id}")
        if self.turns is not None and not self.turns.holds(load_id, writer):
            raise TimeoutError(f"load {load_id} took longer than the lease; it is not recorded")
        self._append_load(load_id, now, source, total, backup, job)
        return load_id

    def load_rows(self, rows: DataFrame, now: dt.datetime, source: str | None, job: str | None = None) -> tuple[int, int, DataFrame]:
        """Replace the current snapshot with already validated rows.

        Ids continue after the greatest stored id in (upload_id, source_row)
        order; copies of a sheet row (same upload and row) are written once.
        ``job`` names this load for good: if the log has a load of that name, nothing
        is written.  Returns (load_id, row count, written rows).
        """
        done = self.load_of(job)
        if done is None:
            numbered, total = number_rows_with_total(
                rows, [F.col("upload_id"), F.col("source_row")], name="id", distinct_on=["upload_id", "source_row"])
            done = self._write_load(numbered, total, now, source, job), total
        return *done, snapshot(self.ledger(), done[0]).select(*LEDGER_COLUMNS)

    # -------------------------------------------------------------- jobs
    def full_refresh(self, uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame,
                     batch_id: int, now: dt.datetime, source: str | None = None) -> DataFrame:
        """Load one batch of workbooks as the new snapshot, all or nothing.

        Of uploads sharing a file name the latest received wins.  Rejected
        uploads go to the quarantine table.  If no upload passes, nothing else
        is written and the result is empty; otherwise the result is the written
        rows (possibly none, when the passing workbooks hold no data).
        """
        candidates = latest_per_file_name(uploads.where(F.col("batch_id") == F.lit(batch_id)))
        sheet_headers, sheet_rows = restrict_to([sheet_headers, sheet_rows], candidates, "upload_id")
        verdicts = judge_uploads(candidates, sheet_headers, sheet_rows)
        return self.refresh_from_verdicts(verdicts, sheet_rows, batch_id, now, source)

    def refresh_from_verdicts(self, verdicts: DataFrame, sheet_rows: DataFrame, batch_id: int,
                              now: dt.datetime, source: str | None = None) -> DataFrame:
        """The writing half of ``full_refresh``, for uploads already judged.

        ``verdicts`` holds one row per upload of the batch as ``judge_uploads``
        gives it; only the accepted uploads' rows are read again.
        """
        self._write_quarantine(verdicts, batch_id)
        n_accepted = verdicts.where("accepted").count()
        if n_accepted == 0:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        (sheet_rows,) = restrict_to([sheet_rows], verdicts.where("accepted"), "upload_id")
        rows = accepted_rows(verdicts, sheet_rows, remove_copies=False)
        source = source or f"lote_{batch_id} ({n_accepted} arquivos)"
        return self.load_rows(rows, now, source)[2]

    def seed_if_empty(self, uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame,
                      upload_id: int, now: dt.datetime) -> DataFrame:
        """Load one default workbook when the current snapshot has no rows.

        Fires again after a load of zero rows.  A rejected default workbook
        raises an error, naming the reasons.
        """
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        if not self.current().isEmpty():
            return empty
        seed = uploads.where(F.col("upload_id") == F.lit(upload_id))
        info = seed.select("file_name", "batch_id").first()
        if info is None:
            return empty
        sheet_headers, sheet_rows = restrict_to([sheet_headers, sheet_rows], seed, "upload_id")
        verdicts = judge_uploads(seed, sheet_headers, sheet_rows)
        verdict = verdicts.select("accepted", "reasons", "missing", "bad_rows").first()
        if not verdict["accepted"]:
            detail = ", ".join(verdict["reasons"])
            if verdict["missing"]:
                detail += f" (missing columns: {', '.join(verdict['missing'])})"
            if verdict["bad_rows"]:
                detail += f" ({verdict['bad_rows']} invalid rows)"
            raise ValueError(f"default workbook {info['file_name']!r} rejected: {detail}")
        rows = accepted_rows(verdicts, sheet_rows, remove_copies=False)
        return self.load_rows(rows, now, f"{info['file_name']}{SEED_SUFFIX}")[2]

    def restore_backup(self, name: str, now: dt.datetime, source: str | None = None) -> DataFrame:
        """Make the snapshot in backup ``name`` current again, as a new load.

        Rows come from the backup file alone and are not judged again; they get new
        ids in the order of their old ones.  The snapshot being replaced is backed up.
        """
        numbered, total = number_rows_with_total(self.read_backup(name), [F.col("id")], name="id")
        load_id = self._write_load(numbered, total, now, source or name, None)
        return snapshot(self.ledger(), load_id).select(*LEDGER_COLUMNS)

    # -------------------------------------------------------------- many batches
    def judged_batches(self, uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame,
                       staging_dir: str) -> list[Batch]:
        """All batches in ascending order, judged together in one pass over the sheet rows.

        The cleaned rows of passing uploads are written once to a new folder in
        ``staging_dir``, partitioned by batch, so each load reads only its own.
        Rejected uploads go to the quarantine table.
        """
        verdicts = judge_uploads(latest_per_file_name(uploads), sheet_headers, sheet_rows)
        counts = verdicts.groupBy("batch_id").agg(
            F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).collect()
        arrived = {r[0]: r[1] for r in uploads.groupBy("batch_id").agg(F.max("received_at")).collect()}
        for row in counts:
            self._write_quarantine(verdicts, row["batch_id"])
        path = f"{staging_dir.rstrip('/')}/accepted-rows-{uuid.uuid4().hex}"
        batch_of = verdicts.where("accepted").select("upload_id", "batch_id")
        (sheet_rows,) = restrict_to([sheet_rows], batch_of, "upload_id")
        rows = accepted_rows(verdicts, sheet_rows, remove_copies=False).join(batch_of, "upload_id")
        rows.write.partitionBy("batch_id").parquet(path)
        staged = self.spark.read.schema(rows.schema).parquet(path)
        return [
            Batch(r["batch_id"], r["accepted"], r["rejected"], arrived[r["batch_id"]],
                  staged.where(F.col("batch_id") == F.lit(r["batch_id"])).drop("batch_id"))
            for r in sorted(counts, key=lambda r: r["batch_id"])]

    def replay_batches(self, uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame, staging_dir: str,
                       job: str = "replay", stop_after: int | None = None) -> DataFrame:
        """Load every batch in ascending order as successive full refreshes.

        Each batch's clock is its latest arrival.  Every load is recorded under ``job``
        and its batch, so a run that stopped anywhere is continued by running it again
        with the same arguments: batches that it recorded are not loaded again.
        ``stop_after`` ends the run after that many batches of the replay, and only
        their workbooks are judged; the result has one row per batch done so far.
        """
        if stop_after is not None:
            first = sorted(r[0] for r in uploads.select("batch_id").distinct().collect())[:stop_after]
            uploads = uploads.where(F.col("batch_id").isin(first))
            sheet_headers, sheet_rows = restrict_to([sheet_headers, sheet_rows], uploads, "upload_id")
        done = []
        for batch in self.judged_batches(uploads, sheet_headers, sheet_rows, staging_dir):
            load_id = total = None
            if batch.accepted:
                load_id, total, _ = self.load_rows(batch.rows, batch.arrived, batch.source, f"{job}/{batch.batch_id}")
            outcome = "loaded" if batch.accepted else "rejected"
            done.append((batch.batch_id, outcome, load_id, total, batch.accepted, batch.rejected))
        return self.spark.createDataFrame(done, REPLAY_SCHEMA)

    def refresh_at_once(self, uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame, staging_dir: str,
                        writers: int = 4, job: str | None = None) -> DataFrame:
        """Load every batch once, by several writers at the same time.

        The writers share nothing but the stored tables: each opens the store for
        itself, sorts and numbers its rows, and waits for its turn to write them.
        Every batch becomes a whole load, as if all had been loaded one by one in some
        order.  One row per batch: its load, the range of its ids and the load that was
        backed up before it.
        """
        job = job or f"refresh-{uuid.uuid4().hex}"
        batches = self.judged_batches(uploads, sheet_headers, sheet_rows, staging_dir)

        def write(share: list[Batch]) -> None:
            store = LedgerStore(self.spark, self.root, shared=True)
            for batch in share:
                store.load_rows(batch.rows, batch.arrived, batch.source, f"{job}/{batch.batch_id}")

        passed = [batch for batch in batches if batch.accepted]
        with ThreadPoolExecutor(max(writers, 1)) as pool:
            list(pool.map(write, [passed[i::writers] for i in range(writers)]))

        ids = self.ledger().groupBy("load_id").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        batch_id = F.substring_index("job", "/", -1).cast("bigint").alias("batch_id")
        loads = self.log().where(F.col("job").startswith(f"{job}/")).select(
            batch_id, "row_count", "load_id", F.regexp_extract("backup_name", r"_(\d+)\.csv$", 1).try_cast("bigint").alias("backup_of"))
        outcomes = self.spark.createDataFrame(
            [(batch.batch_id, "loaded" if batch.accepted else "rejected") for batch in batches], "batch_id bigint, outcome string")
        return outcomes.join(loads, "batch_id", "left").join(F.broadcast(ids), "load_id", "left").select(
            "batch_id", "outcome", "row_count", "load_id", "first_id", "last_id", "backup_of")
