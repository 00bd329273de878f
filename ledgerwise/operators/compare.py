"""Multiset comparisons of snapshots.

Both sides are tagged, unioned and counted per distinct row in one aggregation
(copies of a hot row collapse in the partial aggregation), so no row-by-row
``exceptAll`` replication happens and nulls compare equal, as in grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.schema import CONTENT_COLUMNS, LEDGER_COLUMNS


def _side_counts(left: DataFrame, right: DataFrame, columns: list[str], lname: str, rname: str) -> DataFrame:
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*columns).agg(
        F.sum("_l").cast("bigint").alias(lname), F.sum("_r").cast("bigint").alias(rname)
    )


def snapshot_content_equal(current: DataFrame, replica: DataFrame) -> DataFrame:
    """One row: equal, and the row copies found on only one side."""
    counts = _side_counts(current, replica, LEDGER_COLUMNS, "c", "r")
    diff = counts.agg(
        F.coalesce(F.sum(F.greatest(F.col("c") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_current"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("c"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_replica"),
    )
    return diff.select(
        ((F.col("only_current") == 0) & (F.col("only_replica") == 0)).alias("equal"),
        "only_current", "only_replica",
    )


def one_sided_rows(left: DataFrame, right: DataFrame) -> tuple[int, int]:
    """How many rows, copies counted, each of two tables with the same columns has and the other lacks."""
    counts = _side_counts(left, right, left.columns, "left", "right")
    extra = lambda a, b: F.coalesce(F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))), F.lit(0))
    return tuple(counts.agg(extra("left", "right"), extra("right", "left")).first())


def snapshots_equal(current: DataFrame, replica: DataFrame) -> bool:
    return bool(snapshot_content_equal(current, replica).first()["equal"])


def snapshot_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Distinct debt contents whose number of copies differs between two snapshots."""
    counts = _side_counts(previous, current, CONTENT_COLUMNS, "previous_copies", "current_copies")
    return counts.where(F.col("previous_copies") != F.col("current_copies"))


def repeated_debt_copies(snapshot: DataFrame) -> DataFrame:
    """One row per (debt content, id) for contents present two or more times.

    The long form holds any number of copies without building one large value;
    ``repeated_debt_rows`` folds it into one row per content.
    """
    counted = snapshot.groupBy(*CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    s, c = snapshot.alias("s"), counted.alias("c")
    same = None
    for k in CONTENT_COLUMNS:
        eq = F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}"))
        same = eq if same is None else same & eq
    return s.join(c, same, "inner").select(*[F.col(f"s.{k}") for k in CONTENT_COLUMNS], "c.copies", "s.id")


def repeated_debt_rows(snapshot: DataFrame) -> DataFrame:
    """Debt contents listed two or more times, with the ids of their copies ascending."""
    grouped = snapshot.groupBy(*CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.collect_list("id").alias("ids")
    )
    return grouped.where(F.col("copies") >= 2).select(*CONTENT_COLUMNS, "copies", F.sort_array("ids").alias("ids"))
