"""Header and cell operations over the decoded sheet tables.

``sheet_headers`` has one row per header cell; ``sheet_rows`` one row per data
row with its cells and cell kinds as arrays aligned by position.  A sheet's
*layout* (one small row per sheet, built from its headers) says at which
position each required field sits; rows meet their layout in an equi-join on
(upload_id, sheet) that the planner broadcasts while the layouts are small and
shuffles (with skew splitting) beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions import (
    amount_out_of_range,
    cell_is_empty,
    coerce_amount,
    is_null_like_text,
    normalize_status,
    serialize_term,
    strip_ws,
)
from ledgerwise.operators.joins import broadcast_if_small
from ledgerwise.schema import AMOUNT_FIELDS, FIELD_OF_HEADER, REQUIRED_HEADERS, REQUIRED_NAMES

ROW_KEY = ["upload_id", "sheet", "source_row"]
SHEET_KEY = ["upload_id", "sheet"]
FIELDS = [field for _, field in REQUIRED_HEADERS]


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows repeating (upload_id, sheet, source_row) are copies: keep one.

    Hash-partitioned on all three keys, so a large upload spreads over tasks.
    """
    return sheet_rows.dropDuplicates(ROW_KEY)


def trim_headers(sheet_headers: DataFrame) -> DataFrame:
    """Header text without outer Unicode whitespace; case kept; null gives ''."""
    return sheet_headers.select(
        "upload_id", "sheet", "position",
        F.coalesce(strip_ws(F.col("header")), F.lit("")).alias("header_trimmed"),
    )


def sheet_layout(sheet_headers: DataFrame) -> DataFrame:
    """One row per (upload_id, sheet): for each required field, how many
    positions carry its header (``n_<field>``) and its position when exactly one
    does (``pos_<field>``), plus ``missing`` (absent names in contract order)."""
    # Copies of a header cell count once; the header table is small, so
    # removing them first keeps the counts below simple per-group sums.
    th = trim_headers(sheet_headers.dropDuplicates(["upload_id", "sheet", "position"]))
    aggs = []
    for name, field in REQUIRED_HEADERS:
        hit = F.col("header_trimmed") == F.lit(name)
        aggs.append(F.count_if(hit).alias(f"n_{field}"))
        aggs.append(F.min(F.when(hit, F.col("position"))).alias(f"_first_{field}"))
    layout = th.groupBy(*SHEET_KEY).agg(*aggs)
    cols = [F.col(c) for c in SHEET_KEY]
    for _, field in REQUIRED_HEADERS:
        cols.append(F.col(f"n_{field}"))
        cols.append(F.when(F.col(f"n_{field}") == 1, F.col(f"_first_{field}")).alias(f"pos_{field}"))
    cols.append(F.array_compact(F.array(*[
        F.when(F.col(f"n_{field}") == 0, F.lit(name)) for name, field in REQUIRED_HEADERS
    ])).alias("missing"))
    cols.append(F.exists(F.array(*[F.col(f"n_{f}") for f in FIELDS]), lambda n: n >= 2).alias("duplicated"))
    return layout.select(*cols)


def has_fields(*fields: str) -> Column:
    """True for a layout where each of ``fields`` sits at exactly one position."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f"pos_{f}").isNotNull()
    return cond


def missing_required_columns(sheet_headers: DataFrame) -> DataFrame:
    layout = sheet_layout(sheet_headers)
    return layout.where(F.size("missing") > 0).select(*SHEET_KEY, "missing")


def duplicate_required_headers(sheet_headers: DataFrame) -> DataFrame:
    th = trim_headers(sheet_headers).where(F.col("header_trimmed").isin(*REQUIRED_NAMES))
    grouped = th.groupBy("upload_id", "sheet", F.col("header_trimmed").alias("name")).agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )
    return grouped.where(F.size("positions") >= 2)


def field_cell(field: str) -> Column:
    """Cell text of a field (null when the field has no position or the row is short)."""
    pos = F.col(f"pos_{field}")
    return F.when(pos.isNotNull(), F.get(F.col("cells"), pos - 1))


def field_kind(field: str) -> Column:
    pos = F.col(f"pos_{field}")
    return F.when(pos.isNotNull(), F.get(F.col("kinds"), pos - 1))


def with_layout(rows: DataFrame, layout: DataFrame, *fields: str) -> DataFrame:
    """Rows of sheets whose layout places every one of ``fields`` exactly once."""
    keep = layout.where(has_fields(*fields)).select(*SHEET_KEY, *[f"pos_{f}" for f in FIELDS])
    return rows.join(broadcast_if_small(keep), SHEET_KEY, "inner")


def rename_and_prune(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Raw text of the six required fields by header, extra columns dropped."""
    rows = with_layout(sheet_rows, sheet_layout(sheet_headers), *FIELDS)
    return distinct_rows(rows.select(*ROW_KEY, *[field_cell(f).alias(f) for f in FIELDS]))


def normalize_status_rows(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    rows = with_layout(sheet_rows, sheet_layout(sheet_headers), "status")
    raw, kind = field_cell("status"), field_kind("status")
    return distinct_rows(rows.select(*ROW_KEY, raw.alias("raw"), normalize_status(raw, kind).alias("status")))


def coerce_amount_rows(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The amounts of every sheet that has all amount headers; a repeated header counts as an empty cell."""
    layout = sheet_layout(sheet_headers).where(" AND ".join(f"n_{f} > 0" for f in AMOUNT_FIELDS))
    rows = with_layout(sheet_rows, layout)
    return distinct_rows(rows.select(
        *ROW_KEY, *[coerce_amount(field_cell(f), field_kind(f)).alias(f) for f in AMOUNT_FIELDS]))


def serialize_term_rows(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    rows = with_layout(sheet_rows, sheet_layout(sheet_headers), "term")
    return distinct_rows(rows.select(*ROW_KEY, serialize_term(field_cell("term"), field_kind("term")).alias("term")))


def null_like_cells(sheet_rows: DataFrame) -> DataFrame:
    """Error cells and text cells that only stand for a missing value."""
    cells = sheet_rows.select(
        *ROW_KEY, F.posexplode(F.arrays_zip(F.col("cells").alias("value"), F.col("kinds").alias("kind")))
    )
    cells = cells.select(*ROW_KEY, (F.col("pos") + 1).cast("int").alias("position"), "col.value", "col.kind")
    error = F.coalesce(F.col("kind") == "e", F.lit(False))
    texty = is_null_like_text(F.col("value"), F.col("kind"))
    return cells.where(F.col("value").isNotNull() & (error | texty)).select(
        *ROW_KEY, "position",
        F.when(error, F.lit("error_cell")).otherwise(F.lit("null_like_text")).alias("cause"),
        "value",
    ).dropDuplicates([*ROW_KEY, "position"])


def is_blank() -> Column:
    """Every cell null (an empty list is blank).  Built from code-generated
    array functions rather than a lambda."""
    return F.size(F.array_compact(F.coalesce(F.col("cells"), F.array().cast("array<string>")))) == 0


def sheet_ends(sheet_rows: DataFrame) -> DataFrame:
    """Last non-blank source row of each sheet (partial aggregation; copies harmless)."""
    return sheet_rows.groupBy(*SHEET_KEY).agg(
        F.max(F.when(~is_blank(), F.col("source_row"))).alias("last_row")
    )


def blank_rows(sheet_rows: DataFrame) -> DataFrame:
    """Blank rows, 'trailing' after the last non-blank row of their sheet, else 'interior'."""
    blanks = distinct_rows(sheet_rows.where(is_blank()).select(*ROW_KEY))
    ends = broadcast_if_small(sheet_ends(sheet_rows))
    out = blanks.join(ends, SHEET_KEY, "left")
    trailing = F.col("last_row").isNull() | (F.col("source_row") > F.col("last_row"))
    return out.select(*ROW_KEY, F.when(trailing, "trailing").otherwise("interior").alias("placement"))


def with_left_out_rows(sheet_rows: DataFrame) -> DataFrame:
    """``sheet_rows`` plus a blank row for every row number missing before a non-blank row.

    Spreadsheet files usually leave blank rows out.  A sheet has at most 1,048,576 rows,
    which bounds the window over one sheet; rows after the last non-blank one stay out.
    """
    filled = sheet_rows.where(~is_blank()).select(*SHEET_KEY, "source_row").distinct()
    before = F.lag("source_row", 1, 1).over(Window.partitionBy(*SHEET_KEY).orderBy("source_row"))
    gaps = filled.withColumn("before", before).where("source_row > before + 1").select(
        *SHEET_KEY, F.explode(F.sequence(F.col("before") + 1, F.col("source_row") - 1)).alias("source_row"))
    blank = F.array().cast("array<string>")
    left_out = gaps.join(sheet_rows.select(*ROW_KEY), ROW_KEY, "left_anti").select("*", blank.alias("cells"), blank.alias("kinds"))
    return sheet_rows.unionByName(left_out)


def extracted_fields(rows: DataFrame) -> list[Column]:
    """Raw cell and kind of each field as columns ``c_<field>`` / ``k_<field>``."""
    cols = []
    for f in FIELDS:
        cols.append(field_cell(f).alias(f"c_{f}"))
        cols.append(field_kind(f).alias(f"k_{f}"))
    return cols


def row_rule_flags() -> dict[str, Column]:
    """Rules that reject an upload, over columns made by ``extracted_fields``."""
    status = normalize_status(F.col("c_status"), F.col("k_status"))
    oor = F.lit(False)
    for f in AMOUNT_FIELDS:
        oor = oor | amount_out_of_range(F.col(f"c_{f}"), F.col(f"k_{f}"))
    return {
        "missing_name": cell_is_empty(F.col("c_client_name"), F.col("k_client_name")),
        "bad_status": ~F.coalesce(status.isin("SIM", "NAO"), F.lit(False)),
        "amount_out_of_range": oor,
    }


def row_violations(sheet_headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows breaking a rule that rejects their whole upload.

    Over sheets with all six headers once, copies counted once, trailing blank
    rows left out.
    """
    layout = sheet_layout(sheet_headers)
    rows = with_layout(sheet_rows, layout, *FIELDS)
    ends = broadcast_if_small(sheet_ends(sheet_rows))
    rows = rows.join(ends, SHEET_KEY, "left").where(F.col("source_row") <= F.col("last_row"))
    rows = rows.select(*ROW_KEY, *extracted_fields(rows))
    flags = row_rule_flags()
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return distinct_rows(rows.select(*ROW_KEY, rules.alias("rules")).where(F.size("rules") > 0))


def clean_fields() -> list[Column]:
    """Stored values of a row from columns made by ``extracted_fields``."""
    return [
        F.col("c_client_name").alias("client_name"),
        *[coerce_amount(F.col(f"c_{f}"), F.col(f"k_{f}")).alias(f) for f in AMOUNT_FIELDS],
        serialize_term(F.col("c_term"), F.col("k_term")).alias("term"),
        normalize_status(F.col("c_status"), F.col("k_status")).alias("status"),
    ]


__all__ = [
    "FIELD_OF_HEADER", "ROW_KEY", "SHEET_KEY", "FIELDS", "distinct_rows", "trim_headers",
    "sheet_layout", "missing_required_columns", "duplicate_required_headers", "rename_and_prune",
    "normalize_status_rows", "coerce_amount_rows", "serialize_term_rows", "null_like_cells",
    "blank_rows", "sheet_ends", "row_violations", "extracted_fields", "row_rule_flags", "clean_fields",
    "with_layout", "is_blank", "with_left_out_rows",
]
