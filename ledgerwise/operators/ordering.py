"""Global order and dense numbering without a single-partition window.

``number_rows`` sorts with Spark's range-partitioned sort (sampled boundaries
split even a hot key across tasks), pins that sorted layout with a reliable
checkpoint in the cluster's checkpoint folder, counts rows per partition (one
small row per partition) and adds each partition's running offset.  The offsets
table is bounded by the number of partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.schema import ACTIVE, LEDGER_COLUMNS
from ledgerwise.session import checkpoint_root

# Bits below the partition index in monotonically_increasing_id().
_ROW_BITS = 33


def number_rows_with_total(df: DataFrame, order: list[Column], name: str = "position",
                           start: int = 1, distinct_on: list[str] | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = start, start+1, ... following ``order`` (which must be total),
    and return the number of rows too.

    ``distinct_on`` keeps one row of each group of copies sharing those columns;
    when ``order`` sorts on exactly those columns, the sort's range exchange
    already clusters the copies, so removing them costs no extra shuffle.

    The result keeps the sorted layout: partition i holds positions before
    partition i+1, each partition in order.  Only one count per partition
    reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order)
    if distinct_on:
        copies = Window.partitionBy(*distinct_on).orderBy(*order)
        ordered = ordered.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    ranked = (
        ordered
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r[0], r[1]) for r in ranked.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offsets_df = spark.createDataFrame(offsets, "_part int, _offset bigint")
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    out = ranked.join(F.broadcast(offsets_df), "_part")
    out = out.withColumn(name, F.lit(start).cast("bigint") + F.col("_offset") + local)
    return out.drop("_part", "_row", "_offset").sortWithinPartitions(name), total


def number_rows(df: DataFrame, order: list[Column], name: str = "position", start: int = 1,
                distinct_on: list[str] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``; see ``number_rows_with_total``."""
    return number_rows_with_total(df, order, name, start, distinct_on)[0]


def report_order_columns() -> list[Column]:
    """Status ascending (plain string order: 'NAO' before 'SIM'), remaining
    descending, then id ascending.  Always on the numeric amount."""
    return [F.col("status").asc_nulls_first(), F.col("remaining_amount").desc_nulls_last(), F.col("id").asc_nulls_first()]


def report_order(snapshot: DataFrame) -> DataFrame:
    numbered = number_rows(snapshot.select(*LEDGER_COLUMNS), report_order_columns())
    return numbered.select("position", *LEDGER_COLUMNS)


def top_outstanding_debts(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k active debts with the largest remaining amount.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k rows
    per partition; the final numbering runs over k rows only.
    """
    top = (
        snapshot.where(F.col("status") == ACTIVE)
        .orderBy(F.col("remaining_amount").desc_nulls_last(), F.col("id").asc_nulls_first())
        .limit(k)
    )
    w = Window.orderBy(F.col("remaining_amount").desc_nulls_last(), F.col("id").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "id", "client_name", "debt_amount", "paid_amount", "remaining_amount",
    )


def load_history(loads: DataFrame) -> DataFrame:
    """The audit log newest id first.  One row per load: a small, bounded table."""
    w = Window.orderBy(F.col("load_id").desc_nulls_last())
    return loads.select(F.row_number().over(w).cast("bigint").alias("position"), *loads.columns)


def latest_load(loads: DataFrame) -> DataFrame:
    """The load with the greatest id (by id, not by time), without its backup name."""
    return loads.orderBy(F.col("load_id").desc_nulls_last()).limit(1).select("load_id", "loaded_at", "source", "row_count")
