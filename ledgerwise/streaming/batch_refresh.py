"""Keep the ledger current as workbooks arrive in a folder.

Upload records (the ``uploads`` schema) arrive as Parquet files in an arrivals
folder; the decoded sheet tables of those uploads are readable alongside.  A
Structured Streaming query reads the arrivals with a restartable checkpoint and
handles each micro-batch with ``foreachBatch``:

1. record the arrived uploads in the state folder (per epoch, so a replayed
   epoch rewrites its own records instead of adding copies);
2. judge only the newly arrived uploads (each upload is judged alone) and keep
   their verdicts; rejected ones go to the quarantine records;
3. over everything received so far, apply the same-name rule per batch and
   find the newest batch holding an accepted upload;
4. when that batch's set of accepted uploads differs from what was last
   loaded, refresh the ledger from it (backup, partition, audit row last),
   reusing the verdicts kept in step 2.

A late upload of an older batch never replaces a newer batch's snapshot; a late
upload of the newest batch reloads it.  The final snapshot depends only on the
set of received uploads, so a restart from the checkpoint ends in the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.joins import restrict_to
from ledgerwise.plans.ingest import judge_uploads, latest_per_file_name, quarantine
from ledgerwise.plans.store import LedgerStore
from ledgerwise.schema import UPLOADS_SCHEMA
from ledgerwise.sources.tables import path_exists, read_table, table_path

LOADED_SCHEMA = "batch_id bigint, upload_id bigint, epoch bigint"


class StreamingRefresh:
    """The per-micro-batch logic; ``start`` wires it to a file stream.

    ``tables_dir`` holds ``sheet_headers`` and ``sheet_rows``.  They are listed
    anew for every micro-batch, so they may grow while the stream runs.
    """

    def __init__(self, store: LedgerStore, tables_dir: str, state_dir: str):
        self.store = store
        self.spark = store.spark
        self.tables_dir = tables_dir
        self.state_dir = state_dir.rstrip("/")

    def _path(self, name: str) -> str:
        return table_path(self.state_dir, name)

    def received(self) -> DataFrame:
        if not path_exists(self.spark, self._path("received")):
            return self.spark.createDataFrame([], UPLOADS_SCHEMA)
        return self.spark.read.schema(UPLOADS_SCHEMA).parquet(self._path("received"))

    def _verdicts(self) -> DataFrame:
        """Verdict rows of every upload received so far (one small row each)."""
        return self.spark.read.parquet(self._path("verdicts")).drop("epoch")

    def _last_loaded(self) -> DataFrame:
        """Batch and uploads of the latest refresh."""
        if not path_exists(self.spark, self._path("loaded")):
            return self.spark.createDataFrame([], LOADED_SCHEMA).drop("epoch")
        loaded = self.spark.read.schema(LOADED_SCHEMA).parquet(self._path("loaded"))
        return loaded.where(F.col("epoch") == loaded.agg(F.max("epoch")).first()[0]).drop("epoch")

    def process(self, arrived: DataFrame, epoch_id: int) -> None:
        arrived = arrived.select(*[f.name for f in UPLOADS_SCHEMA.fields])
        arrived.write.mode("overwrite").parquet(f"{self._path('received')}/epoch={epoch_id}")
        fresh = self.spark.read.schema(UPLOADS_SCHEMA).parquet(f"{self._path('received')}/epoch={epoch_id}")
        sheets = [read_table(self.spark, self.tables_dir, t) for t in ("sheet_headers", "sheet_rows")]
        verdicts = judge_uploads(fresh, *restrict_to(sheets, fresh, "upload_id"))
        verdicts.write.mode("overwrite").parquet(f"{self._path('verdicts')}/epoch={epoch_id}")
        quarantine(verdicts).write.mode("overwrite").parquet(f"{self._path('quarantine')}/epoch={epoch_id}")

        effective = latest_per_file_name(self.received()).select("upload_id")
        judged = self._verdicts().join(effective, "upload_id", "left_semi")
        target = judged.where("accepted").agg(F.max("batch_id")).first()[0]
        if target is None:
            return
        chosen = judged.where((F.col("batch_id") == target) & F.col("accepted")).select("batch_id", "upload_id").distinct()
        last = self._last_loaded()
        if chosen.exceptAll(last).isEmpty() and last.exceptAll(chosen).isEmpty():
            return
        now = self.received().where(F.col("batch_id") == target).agg(F.max("received_at")).first()[0]
        # The batch's uploads were judged on arrival: reuse those verdicts.
        batch_verdicts = judged.where(F.col("batch_id") == target)
        self.store.refresh_from_verdicts(batch_verdicts, sheets[1], batch_id=target, now=now)
        chosen.write.mode("overwrite").parquet(f"{self._path('loaded')}/epoch={epoch_id}")

    def start(self, arrivals_dir: str, checkpoint_dir: str, files_per_trigger: int = 1,
              available_now: bool = True):
        """Start the stream over ``arrivals_dir``; returns the StreamingQuery."""
        stream = (
            self.spark.readStream.schema(UPLOADS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(arrivals_dir)
        )
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()


def final_snapshot(store: LedgerStore) -> DataFrame:
    """The current snapshot by source row, ids and load id left out."""
    rows = store.current_with_sources()
    return rows.select("upload_id", "source_row", "client_name", "debt_amount", "paid_amount",
                       "remaining_amount", "term", "status")


def run_until_caught_up(spark: SparkSession, refresh: StreamingRefresh, arrivals_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Process everything in the arrivals folder, then return the final snapshot."""
    query = refresh.start(arrivals_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return final_snapshot(refresh.store)
