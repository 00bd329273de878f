"""Status option and client-name search, the filters behind every KPI and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.schema import ACTIVE, SETTLED, STATUS_OPTIONS


def status_condition(option: str):
    """Predicate of a status option, or None for 'all' (no filter at all)."""
    if option not in STATUS_OPTIONS:
        raise ValueError(f"status option must be one of {STATUS_OPTIONS}, got {option!r}")
    if option == "active":
        return F.col("status") == F.lit(ACTIVE)
    if option == "settled":
        return F.col("status") == F.lit(SETTLED)
    return None


def search_pattern(q: str) -> str:
    """Unanchored, case-insensitive under Unicode case rules, accent-sensitive."""
    return "(?iU)" + q


def check_pattern(spark: SparkSession, q: str) -> None:
    """Fail fast on an invalid search pattern, before any job touches the data.

    The pattern is compiled by the same regex engine the filter uses; the
    optimizer folds this one-row expression, so no data is read.
    """
    if q:
        spark.range(1).select(F.lit("").rlike(search_pattern(q))).collect()


def search_condition(q: str | None):
    """Predicate of a name search, or None when the search is empty.  Null names never match."""
    if not q:
        return None
    return F.coalesce(F.col("client_name").rlike(search_pattern(q)), F.lit(False))


def combined_condition(option: str = "all", q: str | None = None):
    conds = [c for c in (status_condition(option), search_condition(q)) if c is not None]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def filter_by_status(df: DataFrame, option: str = "all") -> DataFrame:
    cond = status_condition(option)
    return df if cond is None else df.where(cond)


def search_client_name(df: DataFrame, q: str | None) -> DataFrame:
    if q:
        check_pattern(df.sparkSession, q)
    cond = search_condition(q)
    return df if cond is None else df.where(cond)


def filter_combined(df: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return search_client_name(filter_by_status(df, option), q)
