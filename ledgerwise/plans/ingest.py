"""Judge uploaded workbooks and clean the rows of those that pass.

Each upload is judged alone.  It passes when its sheet list names ``RESUMO``
exactly, that sheet's trimmed headers carry each required name exactly once,
and every kept row is valid (name present, status SIM or NAO, amounts in
range).  Blank rows after the last non-blank row are dropped; interior blank
rows are kept and fail the upload.

Plan shape: the verdict comes from one pass over the raw rows, aggregated per
upload (partial aggregation absorbs one upload holding a large share of rows;
bad and blank rows keep their own groups so their copies count once), joined
to the small per-upload header layout.  The cleaned output re-reads the rows of
accepted uploads and removes copies with one shuffle keyed on
(upload_id, sheet, source_row), or inside the id sort of a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.cleaning import OUTER_WHITESPACE, coerce_amount, strip_ws
from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.schema import AMOUNT_FIELDS, AMOUNT_TYPE, DATA_SHEET, REQUIRED_HEADERS, REQUIRED_NAMES
from ledgerwise.sources.sheets import (
    FIELDS,
    clean_fields,
    extracted_fields,
    is_blank,
    row_rule_flags,
    sheet_layout,
)

INGEST_COLUMNS = [
    "upload_id", "source_row", "client_name", "debt_amount", "paid_amount",
    "remaining_amount", "term", "status",
]
ROW_REASONS = ["missing_name", "bad_status", "amount_out_of_range"]


def upload_headers(uploads: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Per upload: whether the data sheet exists and whether its headers pass."""
    layout = sheet_layout(sheet_headers.where(F.col("sheet") == DATA_SHEET)).drop("sheet")
    info = uploads.select(
        "upload_id", "batch_id", "file_name",
        F.coalesce(F.array_contains("sheet_names", DATA_SHEET), F.lit(False)).alias("has_sheet"),
    ).join(layout, "upload_id", "left")
    all_missing = F.array(*[F.lit(n) for n in REQUIRED_NAMES])
    missing = F.when(F.col("has_sheet"), F.coalesce(F.col("missing"), all_missing))
    duplicated = F.col("has_sheet") & F.coalesce(F.col("duplicated"), F.lit(False))
    info = info.withColumn("missing", missing).withColumn("duplicated", duplicated)
    return info.withColumn(
        "headers_ok", F.col("has_sheet") & (F.size("missing") == 0) & ~F.col("duplicated")
    )


def _data_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(F.col("sheet") == DATA_SHEET)


def _field_rows(layout: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Data-sheet rows of uploads with passing headers, with blank flag and raw fields."""
    rows = _data_rows(sheet_rows).join(broadcast_if_small(layout), "upload_id", "inner")
    return rows.select("upload_id", "source_row", is_blank().alias("blank"), *extracted_fields(rows))


def _bad(flags: dict) -> F.Column:
    bad_any = F.lit(False)
    for cond in flags.values():
        bad_any = bad_any | cond
    return bad_any


def row_stats(headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per upload with passing headers, in one pass over its rows: last non-blank
    row, first blank row, which row rules non-blank rows break, and the exact
    number of distinct kept rows breaking a rule.

    The pass groups by (upload, row number of a bad or blank row): every clean
    row falls in one group per upload, which partial aggregation folds before
    the shuffle, while the rare bad or blank rows keep a group each, so their
    copies count once.  The per-upload figures then come from that small result.
    """
    layout = headers.where("headers_ok").select("upload_id", *[f"pos_{f}" for f in FIELDS])
    rows = _field_rows(layout, sheet_rows)
    names = list(row_rule_flags())
    # Each rule is evaluated once, in a projection; the aggregate reads booleans.
    rows = rows.select("upload_id", "source_row", "blank",
                       *[cond.alias(f"rule_{name}") for name, cond in row_rule_flags().items()])
    blank = F.col("blank")
    nonblank = ~blank
    bad = nonblank & _bad({name: F.col(f"rule_{name}") for name in names})
    rows = rows.withColumn("bad", bad)
    groups = rows.groupBy("upload_id", F.when(blank | F.col("bad"), F.col("source_row")).alias("special")).agg(
        F.max(F.when(nonblank, F.col("source_row"))).alias("last_row"),
        F.min(F.when(blank, F.col("source_row"))).alias("first_blank"),
        F.bool_or("bad").alias("bad_row"),
        *[F.bool_or(nonblank & F.col(f"rule_{name}")).alias(f"any_{name}") for name in names],
    ).checkpoint(eager=True)  # small, and read three times below: the scan runs once
    per_upload = groups.groupBy("upload_id").agg(
        F.max("last_row").alias("last_row"),
        F.min("first_blank").alias("first_blank"),
        *[F.bool_or(f"any_{name}").alias(f"any_{name}") for name in names],
    )
    special = groups.where(F.col("special").isNotNull()).select("upload_id", "special", "bad_row") \
        .join(per_upload.select("upload_id", "last_row"), "upload_id")
    counted = special.groupBy("upload_id").agg(
        F.count_if(F.col("bad_row") | (F.col("special") < F.col("last_row"))).alias("bad_rows")
    )
    return per_upload.join(counted, "upload_id", "left").withColumn(
        "bad_rows", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint")
    )


def judge_uploads(uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One row per upload: verdict, reasons, missing columns, bad row count, and
    what cleaning its rows needs (field positions, last kept row).  One pass
    over the sheet rows."""
    headers = upload_headers(uploads, sheet_headers)
    stats = row_stats(headers, sheet_rows)
    v = headers.join(stats, "upload_id", "left")
    interior_blank = F.coalesce(F.col("first_blank") < F.col("last_row"), F.lit(False))
    checked = F.col("headers_ok")
    row_reason = {
        "missing_name": F.coalesce(F.col("any_missing_name"), F.lit(False)) | interior_blank,
        "bad_status": F.coalesce(F.col("any_bad_status"), F.lit(False)) | interior_blank,
        "amount_out_of_range": F.coalesce(F.col("any_amount_out_of_range"), F.lit(False)),
    }
    reasons = [
        F.when(~F.col("has_sheet"), F.lit("no_sheet")),
        F.when(F.col("has_sheet") & (F.size("missing") > 0), F.lit("missing_columns")),
        F.when(F.col("duplicated"), F.lit("duplicate_header")),
        *[F.when(checked & cond, F.lit(name)) for name, cond in row_reason.items()],
    ]
    v = v.withColumn("reasons", F.array_sort(F.array_compact(F.array(*reasons))))
    v = v.withColumn("accepted", F.size("reasons") == 0)
    v = v.withColumn("bad_rows", F.when(checked, F.coalesce(F.col("bad_rows"), F.lit(0))).cast("bigint"))
    # One small row per upload, read again by every later step: materialise it
    # once so the pass over the sheet rows behind it runs once.
    return v.checkpoint(eager=True)


def accepted_cells(verdicts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Raw cells and kinds of the required fields in every kept row of accepted uploads, copies included."""
    keep = verdicts.where("accepted").select("upload_id", "last_row", *[f"pos_{f}" for f in FIELDS])
    rows = _data_rows(sheet_rows).join(broadcast_if_small(keep, written=True), "upload_id", "inner").where(F.col("source_row") <= F.col("last_row"))
    return rows.select("upload_id", "source_row", *extracted_fields(rows))


def accepted_rows(verdicts: DataFrame, sheet_rows: DataFrame, remove_copies: bool = True) -> DataFrame:
    """Cleaned kept rows of accepted uploads.

    Copies of a sheet row are removed unless ``remove_copies`` is False, for
    callers that sort by (upload_id, source_row) anyway and drop them there.
    """
    rows = accepted_cells(verdicts, sheet_rows).select("upload_id", "source_row", *clean_fields())
    return rows.dropDuplicates(["upload_id", "source_row"]) if remove_copies else rows


def ingest_workbooks(uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    verdicts = judge_uploads(uploads, sheet_headers, sheet_rows)
    return accepted_rows(verdicts, sheet_rows).select(*INGEST_COLUMNS)


def quarantine(verdicts: DataFrame) -> DataFrame:
    """Rejected uploads with their reasons."""
    return verdicts.where(~F.col("accepted")).select(
        "upload_id", "batch_id", "file_name", "reasons",
        F.col("missing").alias("missing_columns"), "bad_rows",
    )


def upload_quarantine(uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    return quarantine(judge_uploads(uploads, sheet_headers, sheet_rows))


def latest_per_file_name(uploads: DataFrame) -> DataFrame:
    """Of uploads sharing a file name (within a batch), keep the latest received
    (ties: the greater upload id).  An aggregation, so a name sent many times
    collapses map-side."""
    pick = uploads.groupBy("batch_id", "file_name").agg(
        F.max_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id")
    )
    return uploads.join(pick.select("upload_id"), "upload_id", "left_semi")


# An amount as written in Brazil: 'R$' and a minus sign at will, digits plain or in groups of three, cents after a comma.
_BLANK = f"[{OUTER_WHITESPACE}]*"
BRAZILIAN_AMOUNT = rf"^(?:R\$)?{_BLANK}(-?(?:[0-9]{{1,12}}|[0-9]{{1,3}}(?:\.[0-9]{{3}}){{1,3}})(?:,[0-9]{{1,2}})?)$"


def amounts_lost_on_import(uploads: DataFrame, sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Amount cells of accepted uploads that count as 0 although their text shows another amount.

    One row per cell: ``upload_id, source_row, field`` (its header), the text and the
    amount that it means.
    """
    raw = accepted_cells(judge_uploads(uploads, sheet_headers, sheet_rows), sheet_rows)
    header_of = {field: name for name, field in REQUIRED_HEADERS}
    cells = raw.select("upload_id", "source_row", F.inline(F.array(*[
        F.struct(F.lit(header_of[f]).alias("field"), F.col(f"c_{f}").alias("cell"), F.col(f"k_{f}").alias("kind"))
        for f in AMOUNT_FIELDS])))
    shown = F.regexp_extract(strip_ws(F.col("cell")), BRAZILIAN_AMOUNT, 1)
    meant = F.translate(shown, ",.", ".").try_cast(AMOUNT_TYPE).alias("meant_amount")
    lost = cells.where(~F.coalesce(F.col("kind") == "e", F.lit(False)) & (coerce_amount(F.col("cell"), F.col("kind")) == 0))
    return lost.select("upload_id", "source_row", "field", "cell", meant).where("meant_amount <> 0").dropDuplicates(
        ["upload_id", "source_row", "field"])
