"""Readers of the stored tables with fixed schemas.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
The ledger may be a single file or a directory partitioned by ``load_id``; both
read the same, and a literal ``load_id`` filter prunes partitions or row groups.

Whole tables are replaced by ``replace_tables``: the new rows go to a folder of their
own, and one row appended to ``versions.parquet`` per table makes them the ones that
every reader sees.  A replacement that stops part-way leaves the old rows in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwise.schema import LEDGER_COLUMNS, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


VERSIONS_SCHEMA = "number bigint, table_name string, folder string"


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def single_row(spark: SparkSession, values: list, schema: StructType) -> DataFrame:
    """One row in one partition, made without starting a Python worker.  Times go as text, free of time zones."""
    texts = [str(v) if isinstance(v, dt.datetime) else v for v in values]
    return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(texts, schema.fields, strict=True)])


def _newest_versions(spark: SparkSession, tables_dir: str) -> dict[str, tuple[int, str]]:
    """Number and folder of the newest version of every replaced table (a row per replacement)."""
    path = table_path(tables_dir, "versions")
    if not path_exists(spark, path):
        return {}
    rows = spark.read.schema(VERSIONS_SCHEMA).parquet(path).collect()
    return {row["table_name"]: (row["number"], row["folder"]) for row in sorted(rows, key=lambda row: row["number"])}


def current_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the table's rows lie: in its newest version, or in ``<name>.parquet`` if it was never replaced."""
    newest = _newest_versions(spark, tables_dir).get(name)
    return table_path(f"{tables_dir.rstrip('/')}/{newest[1]}" if newest else tables_dir, name)


def replace_tables(spark: SparkSession, tables_dir: str, tables: dict[str, DataFrame]) -> None:
    """Make ``tables`` the current rows of the tables of these names, all at once.

    They may be computed from the present rows, which are kept.
    """
    number = 1 + max((n for n, _ in _newest_versions(spark, tables_dir).values()), default=0)
    folder = f"version-{number}-{uuid.uuid4().hex}"
    for name, rows in tables.items():
        rows.write.parquet(table_path(f"{tables_dir.rstrip('/')}/{folder}", name))
    pointers = spark.createDataFrame([(number, name, folder) for name in tables], VERSIONS_SCHEMA)
    pointers.coalesce(1).write.mode("append").parquet(table_path(tables_dir, "versions"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no schema merge)."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(current_path(spark, tables_dir, name))
    return df.select(*[f.name for f in schema.fields])


def current_load_id(loads: DataFrame) -> int | None:
    """Greatest recorded load id, or None before any load.

    The load log, never the ledger, decides: a partition written by a load that
    was never recorded stays invisible, and a recorded load of zero rows is
    current even though it has no partition.
    """
    return loads.agg(F.max("load_id")).first()[0]


def recorded_load_ids(loads: DataFrame, n: int) -> list[int]:
    """The ``n`` greatest recorded load ids, greatest first (a tiny top-k); a load recorded twice counts once."""
    rows = loads.select("load_id").where(F.col("load_id").isNotNull()).distinct().orderBy(F.desc("load_id")).limit(n)
    return [r[0] for r in rows.collect()]


def snapshot(ledger: DataFrame, load_id: int | None) -> DataFrame:
    """Ledger rows of one load; empty when ``load_id`` is None."""
    if load_id is None:
        return ledger.where(F.lit(False))
    return ledger.where(F.col("load_id") == F.lit(load_id))


def current_snapshot(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows of the current snapshot: the partition of the greatest recorded load."""
    return snapshot(ledger, current_load_id(loads)).select(*LEDGER_COLUMNS)


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_snapshot(read_table(spark, tables_dir, "ledger"), read_table(spark, tables_dir, "loads"))
