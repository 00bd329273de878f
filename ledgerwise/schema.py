"""Table schemas and the fixed vocabulary of the spreadsheet contract."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 6)
TOTAL_TYPE = T.DecimalType(38, 6)

# Header texts of the six required sheet columns, in the order errors list them,
# paired with the raw column each one feeds.
REQUIRED_HEADERS = [
    ("Nome do cliente", "client_name"),
    ("VALOR DIVIDA", "debt_amount"),
    ("VALOR PAGO", "paid_amount"),
    ("VALOR RESTANTE", "remaining_amount"),
    ("TERMINO DA DIVIDA", "term"),
    ("QUITADO", "status"),
]
REQUIRED_NAMES = [h for h, _ in REQUIRED_HEADERS]
FIELD_OF_HEADER = dict(REQUIRED_HEADERS)
AMOUNT_FIELDS = ["debt_amount", "paid_amount", "remaining_amount"]

# Name of the sheet that carries the debts.
DATA_SHEET = "RESUMO"

# Stored status values: settled and active.
SETTLED = "SIM"
ACTIVE = "NAO"

# Status options of the dashboard filter.
STATUS_OPTIONS = ("all", "active", "settled")

# Cell texts a spreadsheet reader treats as a missing value (the default
# missing-value markers of the pandas Excel reader).
NULL_LIKE_TEXTS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Amounts at or beyond this magnitude reject the upload (they do not fit the
# stored decimal(18,6) with room for totals).
AMOUNT_LIMIT = 10**12

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("debt_amount", AMOUNT_TYPE),
    T.StructField("paid_amount", AMOUNT_TYPE),
    T.StructField("remaining_amount", AMOUNT_TYPE),
    T.StructField("term", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_id", T.LongType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
CONTENT_COLUMNS = ["client_name", "debt_amount", "paid_amount", "remaining_amount", "term", "status"]

LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("backup_name", T.StringType()),
])
LOADS_COLUMNS = [f.name for f in LOADS_SCHEMA.fields]

UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sent_by", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
])

SHEET_HEADERS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("header", T.StringType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
])

WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "replica_ledger": LEDGER_SCHEMA,
    "loads": LOADS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "sheet_headers": SHEET_HEADERS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
}
