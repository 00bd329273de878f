"""Report datasets of the filtered current ledger.

Every report shares one order: status ascending (plain string order, so active
'NAO' before settled 'SIM'), remaining amount descending, then id; positions
count from 1 in that order.  Sorting happens on the numeric amounts, before
any formatting.  Formatting is native column expressions, so a report is a
sort followed by one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import (
    escape_markup,
    format_brl,
    format_percent,
    format_term,
    percent_paid,
    status_label,
)
from ledgerwise.operators import kpis
from ledgerwise.operators.filters import filter_combined
from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.operators.ordering import number_rows, report_order_columns
from ledgerwise.schema import LEDGER_COLUMNS

EXPORT_PREFIX = "dividas_fornecedores_"


def ordered_rows(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    """Filtered rows with their report ``position``."""
    rows = filter_combined(snapshot.select(*LEDGER_COLUMNS), option, q)
    return number_rows(rows, report_order_columns())


def detail_report(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    """On-screen detail table: escaped names, money, progress, term and status symbol."""
    r = ordered_rows(snapshot, option, q)
    return r.select(
        "position", "id",
        escape_markup(F.col("client_name")).alias("client"),
        format_brl(F.col("debt_amount")).alias("debt_text"),
        format_brl(F.col("paid_amount")).alias("paid_text"),
        format_brl(F.col("remaining_amount")).alias("remaining_text"),
        format_percent(percent_paid(F.col("debt_amount"), F.col("paid_amount")), 0).alias("pct_text"),
        format_term(F.col("term")).alias("term_text"),
        status_label(F.col("status"), "symbol").alias("status_label"),
    )


def spreadsheet_columns(ordered: DataFrame) -> DataFrame:
    """Spreadsheet rows: plain names, numeric amounts, term text, upper-case status."""
    return ordered.select(
        "position",
        F.col("client_name").alias("client"),
        "debt_amount", "paid_amount", "remaining_amount",
        format_term(F.col("term")).alias("term_text"),
        status_label(F.col("status"), "upper").alias("status_text"),
    )


def printed_texts() -> list[Column]:
    """Money, term and status of a debt as the printable report shows them."""
    return [
        format_brl(F.col("debt_amount")).alias("debt_text"),
        format_brl(F.col("paid_amount")).alias("paid_text"),
        format_brl(F.col("remaining_amount")).alias("remaining_text"),
        format_term(F.col("term")).alias("term_text"),
        status_label(F.col("status"), "title").alias("status_text"),
    ]


def printed_columns(ordered: DataFrame) -> DataFrame:
    """Printable rows: plain names, money and dates formatted, title-case status."""
    return ordered.select("position", F.col("client_name").alias("client"), *printed_texts())


def export_spreadsheet(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return spreadsheet_columns(ordered_rows(snapshot, option, q))


def printed_report_rows(snapshot: DataFrame, option: str = "all", q: str | None = None) -> DataFrame:
    return printed_columns(ordered_rows(snapshot, option, q))


def report_summary(snapshot: DataFrame, option: str = "all", q: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """The formatted heading of the report, from the dashboard KPIs and the run time."""
    return kpis.dashboard_kpis(snapshot, option, q).select(*summary_texts(now))


def summary_texts(now: dt.datetime | None = None) -> list[Column]:
    """The figures of ``dashboard_kpis`` as the heading of a report shows them."""
    now = now or dt.datetime.now()
    def share(c: str):
        return F.when(F.col("total_count") > 0, format_percent(F.col(c), 0))

    return [
        format_brl(F.col("total_debt")).alias("total_debt_text"),
        format_brl(F.col("total_paid")).alias("total_paid_text"),
        format_brl(F.col("total_remaining")).alias("total_remaining_text"),
        *[F.col(c) for c in ("total_count", "settled_count", "active_count")],
        format_percent(F.col("pct_paid"), 1).alias("pct_paid_text"),
        share("settled_share").alias("settled_share_text"),
        share("active_share").alias("active_share_text"),
        # Formatted here from the wall-clock value, so no session time zone applies.
        F.lit(now.strftime("%d/%m/%Y às %H:%M")).alias("generated_at"),
    ]


def export_name(now: dt.datetime) -> str:
    return EXPORT_PREFIX + now.strftime("%Y%m%d_%H%M")


def write_ordered(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write rows keeping their order: part files follow position, each part sorted.

    ``rows`` come from ``number_rows`` (range-partitioned by position), so no
    extra shuffle is needed to write them in order.
    """
    writer = rows.sortWithinPartitions("position").write.mode("errorifexists")
    if fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False).csv(path)
    else:
        writer.parquet(path)


def write_export(snapshot: DataFrame, out_root: str, option: str = "all", q: str | None = None,
                 now: dt.datetime | None = None) -> tuple[str, DataFrame]:
    """Write the spreadsheet export dataset named after the run time; return its path and rows."""
    now = now or dt.datetime.now()
    rows = export_spreadsheet(snapshot, option, q)
    path = f"{out_root.rstrip('/')}/{export_name(now)}"
    write_ordered(rows, path)
    return path, rows


def write_documents(snapshot: DataFrame, out_root: str, option: str = "all", q: str | None = None,
                    now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the two documents of an export; return their description and the printed rows.

    * the spreadsheet dataset (Parquet, amounts numeric), and
    * the printable report: a folder with ``summary`` (one row) and ``rows``
      (the printed rows in order), both plain UTF-8 CSV with a header.

    The rows are sorted once for both.  The description has one row per written part:
    document, path, rows.
    """
    spark = snapshot.sparkSession
    now = now or dt.datetime.now()
    base = out_root.rstrip("/")
    ordered = ordered_rows(snapshot, option, q)
    sheet_path = f"{base}/{export_name(now)}"
    write_ordered(spreadsheet_columns(ordered), sheet_path)
    printed_path = f"{base}/relatorio_{now.strftime('%Y%m%d_%H%M')}"
    printed = printed_columns(ordered)
    write_ordered(printed, f"{printed_path}/rows", fmt="csv")
    summary = report_summary(snapshot, option, q, now)
    summary.coalesce(1).write.mode("errorifexists").options(header=True, escape='"').csv(f"{printed_path}/summary")
    counts = [
        ("spreadsheet", sheet_path, spark.read.parquet(sheet_path).count()),
        ("report_rows", f"{printed_path}/rows", spark.read.options(header=True, multiLine=True, escape='"').csv(f"{printed_path}/rows").count()),
        ("report_summary", f"{printed_path}/summary", 1),
    ]
    return spark.createDataFrame(counts, "document string, path string, rows bigint"), printed


def export_documents(snapshot: DataFrame, out_root: str, option: str = "all", q: str | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    return write_documents(snapshot, out_root, option, q, now)[0]


def client_statements(snapshot: DataFrame, path: str, now: dt.datetime | None = None) -> DataFrame:
    """Write a statement of debts for every client, and return its lines.

    Clients are told apart by ``kpis.client_key``; rows without a name get no statement.
    Each client's document is the folder ``document=<hash of the key>`` under ``path``,
    so any name will do.  It holds plain text: the client's own summary, then one line
    per debt in report order.  All debts are sorted once by client and report order,
    with ranges that split a client with very many debts over several tasks; such a
    document has several part files in order.
    """
    named = snapshot.withColumn("client_key", kpis.client_key("client_name")).where("client_key <> ''")
    ordered = number_rows(named, [F.col("client_key"), *report_order_columns()])
    clients = broadcast_if_small(ordered.groupBy("client_key").agg(F.min("position").alias("first"), *kpis.kpi_aggregates()))
    lines = ordered.join(clients.select("client_key", "first"), "client_key").select(
        "client_key", (F.col("position") - F.col("first") + 1).alias("line"), "client_name", *printed_texts())

    summary = clients.select("client_key", *kpis.AGGREGATE_COLUMNS, *kpis.derived_columns()).select("client_key", *summary_texts(now))
    head = [F.concat(F.lit(f"{label}: "), F.col(column).cast("string")) for label, column in [
        ("Cliente", "client_key"), ("Gerado em", "generated_at"), ("Valor total", "total_debt_text"), ("Valor pago", "total_paid_text"),
        ("Valor restante", "total_remaining_text"), ("Percentual pago", "pct_paid_text"), ("Dívidas", "total_count"),
        ("Quitadas", "settled_count"), ("Ativas", "active_count")]]
    debt = ["line", "client_name", "debt_text", "paid_text", "remaining_text", "term_text", "status_text"]
    document = F.sha2("client_key", 256).alias("document")
    written = summary.select(document, F.lit(0).cast("bigint").alias("line"), F.concat_ws("\n", *head).alias("value")).unionByName(
        lines.select(document, "line", F.concat_ws(" | ", *debt).alias("value")))
    written.repartitionByRange("document", "line").sortWithinPartitions("document", "line").select("document", "value") \
        .write.partitionBy("document").text(path)
    return lines
