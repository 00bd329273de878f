"""Joins of a large table with a per-sheet or per-upload table.

Such tables have one row per workbook, far fewer than the rows they describe,
but they still grow with the data.  ``broadcast_if_small`` broadcasts one only
after counting it (a bounded count that stops past the limit); beyond the
limit the join stays an ordinary shuffle join, where adaptive execution splits
partitions skewed by one very large upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-sheet table shipped to every task (a few tens of bytes per row).
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, written: bool = False) -> DataFrame:
    """Materialise ``df`` once (a reliable checkpoint, so the count and the join
    read the same rows and its lineage is cut), count it up to ``max_rows + 1``,
    and mark it for broadcast only within the bound.  ``written``: ``df`` comes
    from a checkpoint or table already, which needs no second copy."""
    df = df if written else df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Largest id list written into a filter as literals (pushed down to the scan).
LITERAL_IDS_MAX = 10_000


def restrict_to(frames: list[DataFrame], keys: DataFrame, column: str,
                max_literals: int = LITERAL_IDS_MAX) -> list[DataFrame]:
    """Rows of each of ``frames`` whose ``column`` is among the values of ``keys[column]``.

    A short list (read once) becomes a literal ``IN`` filter that reaches the
    Parquet scans, where row groups whose statistics exclude every id are
    skipped; a longer one is a left-semi join.
    """
    ids = [r[0] for r in keys.select(column).distinct().limit(max_literals + 1).collect()]
    if len(ids) <= max_literals:
        ids = [i for i in ids if i is not None]
        cond = F.col(column).isin(ids) if ids else F.lit(False)
        return [df.where(cond) for df in frames]
    distinct_keys = keys.select(column).distinct()
    return [df.join(distinct_keys, column, "left_semi") for df in frames]
