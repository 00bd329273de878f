"""Build made-up uploads / sheet_headers / sheet_rows tables for tests."""

from __future__ import annotations

import datetime as dt

from ledgerwise.schema import SHEET_HEADERS_SCHEMA, SHEET_ROWS_SCHEMA, UPLOADS_SCHEMA

HEADERS = ["Nome do cliente", "VALOR DIVIDA", "VALOR PAGO", "VALOR RESTANTE", "TERMINO DA DIVIDA", "QUITADO"]

# Fixture A as spreadsheet cells: (text, kind) per column; None is an empty cell.
SHEET_A = [
    [("Alfa Têxtil S.A.", "s"), ("1000", "n"), ("250", "n"), ("750", "n"), ("2026-03-31 00:00:00", "d"), ("NÃO", "s")],
    [("JOÃO Costura", "s"), ("1234.56", "n"), ("1234.56", "n"), ("0", "n"), ("2025-12-01 00:00:00", "d"), (" sim ", "s")],
    [("Beta & Filhos <ME>", "s"), ("800", "n"), ("100", "n"), ("700", "n"), ("SUSPENSA", "s"), ("não", "s")],
    [("joão costura", "s"), ("0", "n"), ("50", "n"), ("-50", "n"), None, ("SIM", "s")],
    [("Gama SxAx", "s"), ("1.234,56", "s"), None, ("750", "n"), ("23/02/2026", "s"), ("NAO", "s")],
    [("Delta", "s"), ("200", "n"), ("300", "n"), ("0", "n"), ("2026-02-30", "s"), ("NÃO", "s")],
    [("Delta", "s"), ("400", "n"), ("-40", "n"), ("440", "n"), ("2026-01-15", "s"), ("nao", "s")],
]


class Uploads:
    """Accumulates uploads; each ``add`` is one workbook with one data sheet."""

    def __init__(self):
        self.uploads, self.headers, self.rows = [], [], []

    def add(self, upload_id, rows, headers=HEADERS, batch_id=1, file_name=None, sheet="RESUMO",
            sheet_names=None, received_at=None, first_row=2):
        file_name = file_name or f"file_{upload_id}.xlsx"
        received_at = received_at or dt.datetime(2026, 1, 1) + dt.timedelta(minutes=upload_id)
        names = sheet_names if sheet_names is not None else [sheet]
        self.uploads.append((upload_id, batch_id, file_name, received_at, None, 1000, names))
        for pos, h in enumerate(headers, start=1):
            self.headers.append((upload_id, sheet, pos, h))
        for i, cells in enumerate(rows):
            self.rows.append((upload_id, sheet, first_row + i,
                              [None if c is None else c[0] for c in cells],
                              [None if c is None else c[1] for c in cells]))
        return self

    def tables(self, spark):
        return (spark.createDataFrame(self.uploads, UPLOADS_SCHEMA),
                spark.createDataFrame(self.headers, SHEET_HEADERS_SCHEMA),
                spark.createDataFrame(self.rows, SHEET_ROWS_SCHEMA))
