"""Dashboard figures: totals, counts, shares and payment progress.

Every figure of one dashboard comes from a single ``agg`` call, which Spark runs
as a partial aggregation on each partition and a final one after a single
one-row exchange; hot clients or loads cost nothing extra.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerwise.functions import percent_paid, term_date
from ledgerwise.operators.filters import check_pattern, combined_condition
from ledgerwise.schema import ACTIVE, SETTLED, STATUS_OPTIONS, TOTAL_TYPE



def _zero() -> Column:
    return F.lit(0).cast(TOTAL_TYPE)


def _where(cond: Column | None, value: Column) -> Column:
    return value if cond is None else F.when(cond, value)


def _true(cond: Column | None) -> Column:
    return F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))


def kpi_aggregates(cond: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates over the rows passing ``cond``: counts and exact decimal totals."""
    ok = _true(cond)
    return [
        F.count_if(ok).alias(f"{prefix}total_count"),
        F.coalesce(F.sum(_where(cond, F.col("debt_amount"))).cast(TOTAL_TYPE), _zero()).alias(f"{prefix}total_debt"),
        F.coalesce(F.sum(_where(cond, F.col("paid_amount"))).cast(TOTAL_TYPE), _zero()).alias(f"{prefix}total_paid"),
        F.coalesce(F.sum(_where(cond, F.col("remaining_amount"))).cast(TOTAL_TYPE), _zero()).alias(f"{prefix}total_remaining"),
        F.count_if(ok & (F.col("status") == SETTLED)).alias(f"{prefix}settled_count"),
        F.count_if(ok & (F.col("status") == ACTIVE)).alias(f"{prefix}active_count"),
    ]


def share(count: Column, total: Column) -> Column:
    """count / total * 100, null when total is 0."""
    return F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0)


def derived_columns(prefix: str = "") -> list[Column]:
    p = prefix
    return [
        percent_paid(F.col(f"{p}total_debt"), F.col(f"{p}total_paid")).alias("pct_paid"),
        share(F.col(f"{p}settled_count"), F.col(f"{p}total_count")).alias("settled_share"),
        share(F.col(f"{p}active_count"), F.col(f"{p}total_count")).alias("active_share"),
    ]


AGGREGATE_COLUMNS = ["total_count", "total_debt", "total_paid", "total_remaining", "settled_count", "active_count"]


def dashboard_kpis(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    """One row: base count before filters and every KPI after them, in one pass."""
    check_pattern(snapshot.sparkSession, q or "")
    cond = combined_condition(option, q)
    agg = snapshot.agg(F.count(F.lit(1)).alias("base_count"), *kpi_aggregates(cond))
    return agg.select("base_count", *AGGREGATE_COLUMNS, *derived_columns())


def ledger_totals(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return dashboard_kpis(snapshot, option, q).select("total_debt", "total_paid", "total_remaining")


def status_counts(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return dashboard_kpis(snapshot, option, q).select("total_count", "settled_count", "active_count")


def overall_percent_paid(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return dashboard_kpis(snapshot, option, q).select("pct_paid")


def status_shares(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return dashboard_kpis(snapshot, option, q).select("settled_share", "active_share")


def base_count(snapshot: DataFrame) -> DataFrame:
    return snapshot.agg(F.count(F.lit(1)).alias("rows"))


def ledger_is_empty(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    """Emptiness of the snapshot and of the filtered rows, from one aggregate.

    Counting (rather than ``isEmpty``) keeps both answers in one lazy job.
    """
    check_pattern(snapshot.sparkSession, q or "")
    cond = _true(combined_condition(option, q))
    agg = snapshot.agg(F.count(F.lit(1)).alias("n"), F.count_if(cond).alias("m"))
    return agg.select((F.col("n") == 0).alias("snapshot_empty"), (F.col("m") == 0).alias("filtered_empty"))


def kpis_status_matrix(snapshot: DataFrame, q: str | None = None) -> DataFrame:
    """KPIs for the options all, active and settled at once: one scan, one aggregate."""
    check_pattern(snapshot.sparkSession, q or "")
    aggs = []
    for option in STATUS_OPTIONS:
        aggs += kpi_aggregates(combined_condition(option, q), prefix=f"{option}__")
    wide = snapshot.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(option).alias("option"),
            *[F.col(f"{option}__{c}").alias(c) for c in AGGREGATE_COLUMNS],
        )
        for option in STATUS_OPTIONS
    ])
    long = wide.select(F.inline(rows))
    return long.select("option", *AGGREGATE_COLUMNS, *derived_columns())


def kpis_per_load(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Unfiltered KPIs of every recorded load (zeros for a load with no rows).

    The ledger is aggregated per load first (partial aggregation absorbs a hot
    load), so the join only meets one row per load on each side.
    """
    per_load = ledger.groupBy("load_id").agg(*kpi_aggregates())
    joined = loads.select("load_id", "loaded_at").join(per_load, "load_id", "left")
    filled = joined.select(
        "load_id", "loaded_at",
        F.coalesce("total_count", F.lit(0).cast("bigint")).alias("total_count"),
        *[F.coalesce(c, _zero()).alias(c) for c in ("total_debt", "total_paid", "total_remaining")],
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("settled_count", "active_count")],
    )
    return filled.select("*", percent_paid(F.col("total_debt"), F.col("total_paid")).alias("pct_paid"))


def kpis_by_client(snapshot: DataFrame) -> DataFrame:
    """The KPIs of every exact client name; null names share one row."""
    return snapshot.groupBy("client_name").agg(*kpi_aggregates()).select(
        "client_name", F.col("total_count").alias("debts"), *AGGREGATE_COLUMNS[1:],
        percent_paid(F.col("total_debt"), F.col("total_paid")).alias("pct_paid"))


def overdue_debts(snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Active debts whose term is a date before ``as_of``, with the days since."""
    due = snapshot.where(F.col("status") == ACTIVE).withColumn("term_date", term_date(F.col("term")))
    return due.where(F.col("term_date") < F.lit(as_of)).select(
        "id", "client_name", "debt_amount", "paid_amount", "remaining_amount", "term_date",
        F.date_diff(F.lit(as_of), "term_date").alias("days_overdue"))


def receivables_by_due_month(snapshot: DataFrame) -> DataFrame:
    """Active debts by month of their term date, with a running total; those without a date share a row.

    The running total is a window over one row per month.
    """
    month = F.trunc(term_date(F.col("term")), "month")
    months = snapshot.where(F.col("status") == ACTIVE).groupBy(month.alias("due_month")).agg(
        F.count(F.lit(1)).alias("debts"), F.sum("remaining_amount").cast(TOTAL_TYPE).alias("total_remaining"))
    dated = Window.partitionBy(F.col("due_month").isNull()).orderBy("due_month")
    running = F.sum("total_remaining").over(dated).cast(TOTAL_TYPE)
    return months.withColumn("cumulative_remaining", F.when(F.col("due_month").isNotNull(), running))


def client_balance_history(ledger: DataFrame, loads: DataFrame) -> DataFrame:
    """Every client's remaining amount in each recorded load and in the load before it.

    Totals per load and client are formed first; each then counts for its own load
    and, as the previous amount, for the next one.  The order of the loads is a
    window over one row per load.
    """
    steps = loads.select("load_id").where("load_id IS NOT NULL").distinct().withColumn(
        "next_id", F.lead("load_id").over(Window.orderBy("load_id")))
    held = ledger.groupBy("load_id", "client_name").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("remaining_amount").cast(TOTAL_TYPE), _zero()).alias("total"))
    own = F.struct("load_id", F.col("n").alias("debts"), F.col("total").alias("remaining"), _zero().alias("previous"))
    later = F.struct(F.col("next_id").alias("load_id"), F.lit(0).cast("bigint").alias("debts"), _zero().alias("remaining"),
                     F.col("total").alias("previous"))
    moves = held.join(steps, "load_id").select("client_name", F.inline(F.array(own, later))).where("load_id IS NOT NULL")
    summed = moves.groupBy("load_id", "client_name").agg(
        F.sum("debts").alias("debts"), F.sum("remaining").cast(TOTAL_TYPE).alias("remaining"),
        F.sum("previous").cast(TOTAL_TYPE).alias("previous_remaining"))
    return summed.withColumn("change", (F.col("remaining") - F.col("previous_remaining")).cast(TOTAL_TYPE))


@F.pandas_udf(StringType())
def client_key(names: pd.Series) -> pd.Series:
    """A name without accents, case and surplus spaces."""
    def key(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return " ".join(letters.upper().split())
    return names.map(key)


def client_spellings(snapshot: DataFrame) -> DataFrame:
    """Clients whose name is written in several ways, one row per exact name.

    Names are aggregated first, so Python sees each exact name once.
    """
    names = snapshot.where("client_name IS NOT NULL").groupBy("client_name").agg(
        F.count(F.lit(1)).alias("debts"), F.coalesce(F.sum("remaining_amount").cast(TOTAL_TYPE), _zero()).alias("total_remaining"))
    keyed = names.withColumn("client_key", client_key("client_name")).where("client_key <> ''")
    return keyed.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("client_key"))).where("spellings > 1").select(
        "client_key", "client_name", "spellings", "debts", "total_remaining")
