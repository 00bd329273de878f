"""Checks of the stored tables: the keys and rules a Parquet table cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.schema import ACTIVE, LEDGER_COLUMNS, SETTLED


def duplicate_ids(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Ids stored on two or more rows, per table; every partition counts."""
    def repeated(df: DataFrame, key: str, table: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "copies")
        )
    return repeated(ledger, "id", "ledger").unionByName(repeated(loads, "load_id", "loads"))


def orphan_ledger_rows(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Ledger rows whose load is not recorded (null load ids included).

    An anti join against the load ids; the planner broadcasts the id list when
    its estimated size is under the broadcast threshold and shuffles otherwise.
    """
    recorded = loads.select("load_id").where(F.col("load_id").isNotNull()).distinct()
    return ledger.join(recorded, "load_id", "left_anti").select(*LEDGER_COLUMNS)


def load_count_reconcile(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Recorded row count of each load against the rows stored for it."""
    stored = ledger.groupBy("load_id").agg(F.count(F.lit(1)).alias("stored"))
    out = loads.select("load_id", F.col("row_count").alias("recorded")).join(stored, "load_id", "left")
    out = out.withColumn("stored", F.coalesce("stored", F.lit(0).cast("bigint")))
    return out.select("load_id", "recorded", "stored", (F.col("recorded") == F.col("stored")).alias("matches"))


def stored_ledger_audit(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Per stored load id: recorded?, rows, null names, bad statuses, repeated ids.

    Repeated ids are found with one aggregation keyed by id that also gathers the
    set of loads holding the id (bounded by the number of loads, however many
    copies there are), then counted per load.
    """
    per_load = ledger.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("client_name").isNull()).alias("null_names"),
        F.count_if(~F.coalesce(F.col("status").isin(SETTLED, ACTIVE), F.lit(False))).alias("bad_status"),
    )
    by_id = ledger.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("load_id")).alias("load_ids")
    ).where(F.col("n") > 1)
    repeated = (
        by_id.select(F.inline("load_ids"))
        .groupBy("load_id").agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    recorded = loads.select("load_id").where(F.col("load_id").isNotNull()).distinct().withColumn("recorded", F.lit(True))
    same_load = per_load["load_id"].eqNullSafe(repeated["load_id"])  # rows without a load are checked, too
    out = per_load.join(repeated, same_load, "left").drop(repeated["load_id"]).join(recorded, "load_id", "left")
    return out.select(
        "load_id",
        F.coalesce("recorded", F.lit(False)).alias("recorded"),
        "rows", "null_names", "bad_status",
        F.coalesce("repeated_ids", F.lit(0).cast("bigint")).alias("repeated_ids"),
    )
