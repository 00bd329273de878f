"""One function per named job.

Each takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset per table), reads what it needs, and returns a lazy
DataFrame.  Parameters have defaults so that every job runs over the whole
tables as they are: status option 'all' and an empty search unless the job is
about a search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions import (
    escape_markup as escape_markup_col,
    format_brl,
    format_percent as format_percent_col,
    format_term as format_term_col,
    percent_paid,
    status_label as status_label_col,
    strip_upper as strip_upper_col,
    term_date,
    term_note,
)
from ledgerwise.operators import compare, constraints, filters, kpis, ordering
from ledgerwise.plans import imports, ingest, reports, upkeep
from ledgerwise.session import work_dir
from ledgerwise.sources import sheets, workbooks
from ledgerwise.sources.tables import (
    read_current,
    read_table,
    recorded_load_ids,
    snapshot,
)

# Example search used by the search jobs when none is given: a regular
# expression, so 's.a.' also matches 'SxAx'.
DEFAULT_SEARCH = "s.a."


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _searched(spark: SparkSession, tables_dir: str, q: str) -> DataFrame:
    """The current snapshot for a search; an invalid pattern fails before any table is read."""
    filters.check_pattern(spark, q or "")
    return read_current(spark, tables_dir)


# ---------------------------------------------------------------- stored-table checks

def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.duplicate_ids(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


def orphan_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.orphan_ledger_rows(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


def stored_ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.stored_ledger_audit(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


def load_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.load_count_reconcile(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


# ---------------------------------------------------------------- snapshot comparisons

def snapshot_content_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.snapshot_content_equal(read_current(spark, tables_dir), _t(spark, tables_dir, "replica_ledger"))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, loads = _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads")
    ids = recorded_load_ids(loads, 2)
    current = snapshot(ledger, ids[0] if ids else None)
    previous = snapshot(ledger, ids[1] if len(ids) > 1 else None)
    return compare.snapshot_changes(previous, current)


def repeated_debt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.repeated_debt_rows(read_current(spark, tables_dir))


def repeated_debt_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.repeated_debt_copies(read_current(spark, tables_dir))


# ---------------------------------------------------------------- sheet cleaning

def trim_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.trim_headers(_t(spark, tables_dir, "sheet_headers"))


def missing_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.missing_required_columns(_t(spark, tables_dir, "sheet_headers"))


def duplicate_required_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.duplicate_required_headers(_t(spark, tables_dir, "sheet_headers"))


def null_like_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.null_like_cells(_t(spark, tables_dir, "sheet_rows"))


def blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.blank_rows(_t(spark, tables_dir, "sheet_rows"))


def rename_and_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.rename_and_prune(_t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows"))


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.normalize_status_rows(_t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows"))


def coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.coerce_amount_rows(_t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows"))


def serialize_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.serialize_term_rows(_t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows"))


def row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.row_violations(_t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows"))


# ---------------------------------------------------------------- ingest

def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_workbooks(
        _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows")
    )


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.upload_quarantine(
        _t(spark, tables_dir, "uploads"), _t(spark, tables_dir, "sheet_headers"), _t(spark, tables_dir, "sheet_rows")
    )


def amounts_lost_on_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts typed as Brazilian text in accepted workbooks, which the import reads as 0."""
    return ingest.amounts_lost_on_import(*(_t(spark, tables_dir, t) for t in ("uploads", "sheet_headers", "sheet_rows")))


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids for every accepted sheet row, after the greatest stored id, in
    (upload_id, source_row) order.  Copies of a sheet row are dropped inside the
    numbering sort, so the rows are shuffled once."""
    uploads, headers, rows = (_t(spark, tables_dir, t) for t in ("uploads", "sheet_headers", "sheet_rows"))
    verdicts = ingest.judge_uploads(uploads, headers, rows)
    accepted = ingest.accepted_rows(verdicts, rows, remove_copies=False).select("upload_id", "source_row")
    start = (_t(spark, tables_dir, "ledger").agg(F.max("id")).first()[0] or 0) + 1
    numbered = ordering.number_rows(accepted, [F.col("upload_id"), F.col("source_row")], name="id", start=start,
                                    distinct_on=["upload_id", "source_row"])
    return numbered.select("upload_id", "source_row", "id")


# ---------------------------------------------------------------- current snapshot

def current_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_current(spark, tables_dir)
    return cur.select(
        "id", "client_name", "debt_amount", "paid_amount", "remaining_amount",
        term_date(F.col("term")).alias("term_date"), term_note(F.col("term")).alias("term_note"),
        F.when(F.col("status") == "NAO", F.lit("NÃO")).otherwise(F.col("status")).alias("status"),
    )


def parse_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _t(spark, tables_dir, "ledger")
    return ledger.select("id", "load_id", "term", term_date(F.col("term")).alias("term_date"),
                         term_note(F.col("term")).alias("term_note"))


def format_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _t(spark, tables_dir, "ledger")
    return ledger.select("id", "load_id", format_term_col(F.col("term")).alias("term_text"))


def filter_by_status(spark: SparkSession, tables_dir: str, option: str = "active") -> DataFrame:
    return filters.filter_by_status(read_current(spark, tables_dir), option)


def search_client_name(spark: SparkSession, tables_dir: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return filters.search_client_name(_searched(spark, tables_dir, q), q)


def filter_combined(spark: SparkSession, tables_dir: str, option: str = "active", q: str = DEFAULT_SEARCH) -> DataFrame:
    return filters.filter_combined(_searched(spark, tables_dir, q), option, q)


def dashboard_kpis(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.dashboard_kpis(_searched(spark, tables_dir, q), option, q)


def ledger_totals(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.ledger_totals(_searched(spark, tables_dir, q), option, q)


def status_counts(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.status_counts(_searched(spark, tables_dir, q), option, q)


def overall_percent_paid(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.overall_percent_paid(_searched(spark, tables_dir, q), option, q)


def status_shares(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.status_shares(_searched(spark, tables_dir, q), option, q)


def base_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.base_count(read_current(spark, tables_dir))


def ledger_is_empty(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return kpis.ledger_is_empty(_searched(spark, tables_dir, q), option, q)


def kpis_status_matrix(spark: SparkSession, tables_dir: str, q: str = "") -> DataFrame:
    return kpis.kpis_status_matrix(_searched(spark, tables_dir, q), q)


def kpis_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpis_per_load(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


def row_percent_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_current(spark, tables_dir)
    return cur.select("id", percent_paid(F.col("debt_amount"), F.col("paid_amount")).alias("pct_paid"))


def format_currency_brl(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_current(spark, tables_dir)
    return cur.select(
        "id", format_brl(F.col("debt_amount")).alias("debt_text"), format_brl(F.col("paid_amount")).alias("paid_text"),
        format_brl(F.col("remaining_amount")).alias("remaining_text"),
    )


def status_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_current(spark, tables_dir)
    s = F.col("status")
    return cur.select("id", status_label_col(s, "upper").alias("upper"), status_label_col(s, "title").alias("title"),
                      status_label_col(s, "symbol").alias("symbol"))


def strip_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current(spark, tables_dir).select("id", strip_upper_col(F.col("client_name")).alias("value"))


def escape_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_current(spark, tables_dir).select("id", escape_markup_col(F.col("client_name")).alias("client"))


def format_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = read_current(spark, tables_dir)
    pct = percent_paid(F.col("debt_amount"), F.col("paid_amount"))
    return cur.select("id", format_percent_col(pct, 0).alias("pct0"), format_percent_col(pct, 1).alias("pct1"))


# ---------------------------------------------------------------- order and history

def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.report_order(read_current(spark, tables_dir))


def top_outstanding_debts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ordering.top_outstanding_debts(read_current(spark, tables_dir), k)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.load_history(_t(spark, tables_dir, "loads"))


def latest_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.latest_load(_t(spark, tables_dir, "loads"))




# ---------------------------------------------------------------- reports

def detail_report(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "") -> DataFrame:
    return reports.detail_report(_searched(spark, tables_dir, q), option, q)


def export_spreadsheet(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "",
                       out_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Write the spreadsheet export dataset (under ``out_root``, by default a new
    folder in the checkpoint root) and return its rows."""
    out_root = out_root or work_dir(spark, "exports")
    _, rows = reports.write_export(_searched(spark, tables_dir, q), out_root, option, q, now)
    return rows


def printed_report_rows(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "",
                        out_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Write the printable report (rows and summary) and return its rows."""
    out_root = out_root or work_dir(spark, "exports")
    return reports.write_documents(_searched(spark, tables_dir, q), out_root, option, q, now)[1]


def report_summary(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "",
                   now: dt.datetime | None = None) -> DataFrame:
    return reports.report_summary(_searched(spark, tables_dir, q), option, q, now)


def export_documents(spark: SparkSession, tables_dir: str, option: str = "all", q: str = "",
                     out_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    out_root = out_root or work_dir(spark, "exports")
    return reports.export_documents(_searched(spark, tables_dir, q), out_root, option, q, now)


# ---------------------------------------------------------------- collection follow-up

def kpis_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, totals and payment progress of the current ledger for each exact client name."""
    return kpis.kpis_by_client(read_current(spark, tables_dir))


def overdue_debts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Active debts whose end date is before ``as_of`` (default: the day of the current load)."""
    if as_of is None:
        newest = ordering.latest_load(_t(spark, tables_dir, "loads")).first()
        as_of = newest["loaded_at"].date() if newest else dt.date.today()
    return kpis.overdue_debts(read_current(spark, tables_dir), as_of)


def receivables_by_due_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining amounts of active debts by the month in which they fall due."""
    return kpis.receivables_by_due_month(read_current(spark, tables_dir))


def client_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each client's remaining amount moved from one recorded load to the next."""
    return kpis.client_balance_history(_t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads"))


def client_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients of the current ledger whose debts are split over several spellings of the name."""
    return kpis.client_spellings(read_current(spark, tables_dir))


def client_statements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one statement of debts per client of the current ledger (by default to a new folder in the
    checkpoint root) and return all their lines."""
    return reports.client_statements(read_current(spark, tables_dir), out_dir or work_dir(spark, "statements"))


def repair_stored_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a copy of the stored ledger that meets the table's rules; what was left out is kept beside it."""
    ledger, loads = _t(spark, tables_dir, "ledger"), _t(spark, tables_dir, "loads")
    return upkeep.repair_ledger(ledger, loads, out_dir or work_dir(spark, "repair"))


# ---------------------------------------------------------------- raw workbooks

def decode_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and data cells of the sheet RESUMO of every raw workbook, and the error of every unreadable one."""
    files = _t(spark, tables_dir, "workbook_files").select(F.col("file_id").cast("string").alias("path"), "content")
    return workbooks.decode_files(files).select(
        F.col("path").cast("bigint").alias("file_id"), "sheet", "sheet_names", "source_row", "cells", "kinds", "error")


def import_workbook_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The result of importing every raw workbook; cleaned rows and problems are written to ``out_dir``."""
    return imports.import_workbook_files(_t(spark, tables_dir, "workbook_files"), out_dir or work_dir(spark, "import"))
