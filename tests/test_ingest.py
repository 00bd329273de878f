"""Judging and cleaning workbooks: accepted, borderline and rejected uploads."""

from __future__ import annotations

from decimal import Decimal

from sheets_builder import HEADERS, SHEET_A, Uploads

from ledgerwise.plans import ingest
from ledgerwise.sources import sheets

BLANK = [None] * 6


def verdicts(spark, u):
    v = ingest.judge_uploads(*u.tables(spark))
    return {r["upload_id"]: r for r in v.collect()}


def test_fixture_a_is_accepted_and_cleaned(spark):
    u = Uploads().add(1, SHEET_A + [BLANK, BLANK])
    rows = ingest.ingest_workbooks(*u.tables(spark)).orderBy("source_row").collect()
    assert [r["source_row"] for r in rows] == list(range(2, 9))
    assert [r["status"] for r in rows] == ["NAO", "SIM", "NAO", "SIM", "NAO", "NAO", "NAO"]
    assert [r["term"] for r in rows] == ["2026-03-31", "2025-12-01", "SUSPENSA", "", "23/02/2026", "2026-02-30",
                                         "2026-01-15"]
    assert rows[4]["debt_amount"] == Decimal("0") and rows[4]["paid_amount"] == Decimal("0")
    assert rows[0]["client_name"] == "Alfa Têxtil S.A."


def test_borderline_and_rejected_uploads(spark):
    padded = [" VALOR PAGO " if h == "VALOR PAGO" else h for h in HEADERS]
    lower = ["valor pago" if h == "VALOR PAGO" else h for h in HEADERS]
    two_missing = [h for h in HEADERS if h not in ("VALOR PAGO", "QUITADO")]
    extra = ["OBSERVACAO"] + HEADERS[::-1]
    extra_rows = [[("nota", "s")] + r[::-1] for r in SHEET_A]
    numeric_header = HEADERS + ["2025"]
    dup = HEADERS + ["QUITADO\n"]
    bad_status = [r[:] for r in SHEET_A]
    bad_status[2][5] = ("TALVEZ", "s")
    combining = [r[:] for r in SHEET_A]
    combining[0][5] = ("NA\u0303O", "s")  # NÃO written with a combining tilde
    null_like_name = [r[:] for r in SHEET_A]
    null_like_name[3][0] = ("N/A", "s")
    interior_blank = SHEET_A[:3] + [BLANK] + SHEET_A[3:]
    huge = [r[:] for r in SHEET_A]
    huge[1][1] = ("1e30", "n")
    u = (Uploads()
         .add(1, SHEET_A, headers=padded)
         .add(2, SHEET_A, headers=lower)
         .add(3, SHEET_A, headers=two_missing)
         .add(4, extra_rows, headers=extra)
         .add(5, [r + [None] for r in SHEET_A], headers=numeric_header)
         .add(6, [r + [("SIM", "s")] for r in SHEET_A], headers=dup)
         .add(7, bad_status)
         .add(8, combining)
         .add(9, null_like_name)
         .add(10, interior_blank)
         .add(11, huge)
         .add(12, SHEET_A, sheet="Resumo")
         .add(13, [], headers=HEADERS))
    v = verdicts(spark, u)
    assert v[1]["accepted"] and v[4]["accepted"] and v[5]["accepted"] and v[13]["accepted"]
    assert v[2]["reasons"] == ["missing_columns"] and v[2]["missing"] == ["VALOR PAGO"]
    assert v[3]["missing"] == ["VALOR PAGO", "QUITADO"]
    assert v[6]["reasons"] == ["duplicate_header"] and v[6]["bad_rows"] is None
    assert v[7]["reasons"] == ["bad_status"] and v[7]["bad_rows"] == 1
    assert v[8]["reasons"] == ["bad_status"]
    assert v[9]["reasons"] == ["missing_name"]
    assert v[10]["reasons"] == ["bad_status", "missing_name"] and v[10]["bad_rows"] == 1
    assert v[11]["reasons"] == ["amount_out_of_range"]
    assert v[12]["reasons"] == ["no_sheet"] and v[12]["missing"] is None
    rows = ingest.ingest_workbooks(*u.tables(spark))
    counts = {r["upload_id"]: r["count"] for r in rows.groupBy("upload_id").count().collect()}
    assert counts == {1: 7, 4: 7, 5: 7}
    extra_row = rows.where("upload_id = 4 AND source_row = 2").first()
    assert extra_row["client_name"] == "Alfa Têxtil S.A." and extra_row["remaining_amount"] == Decimal("750")


def test_copies_of_a_row_count_once(spark):
    u = Uploads().add(1, SHEET_A)
    u.rows.append(u.rows[0])
    u2 = Uploads().add(2, [[("x", "s"), ("1", "n"), ("1", "n"), ("0", "n"), None, ("TALVEZ", "s")]])
    u2.rows.append(u2.rows[0])
    u.uploads += u2.uploads
    u.headers += u2.headers
    u.rows += u2.rows
    tables = u.tables(spark)
    assert ingest.ingest_workbooks(*tables).count() == 7
    assert verdicts(spark, u)[2]["bad_rows"] == 1


def test_sheet_level_checks(spark):
    u = (Uploads().add(1, SHEET_A + [BLANK], headers=HEADERS + [" QUITADO"])
         .add(2, [BLANK] + SHEET_A[:1] + [BLANK, BLANK], headers=[None, "VALOR DIVIDA", "valor pago"]))
    uploads, headers, rows = u.tables(spark)
    dup = sheets.duplicate_required_headers(headers).collect()
    assert [(r["upload_id"], r["name"], r["positions"]) for r in dup] == [(1, "QUITADO", [6, 7])]
    miss = {r["upload_id"]: r["missing"] for r in sheets.missing_required_columns(headers).collect()}
    assert miss == {2: ["Nome do cliente", "VALOR PAGO", "VALOR RESTANTE", "TERMINO DA DIVIDA", "QUITADO"]}
    blanks = {(r["upload_id"], r["source_row"]): r["placement"] for r in sheets.blank_rows(rows).collect()}
    assert blanks == {(1, 9): "trailing", (2, 2): "interior", (2, 4): "trailing", (2, 5): "trailing"}
    trimmed = sheets.trim_headers(headers).where("upload_id = 2 AND position = 1").first()
    assert trimmed["header_trimmed"] == ""


def test_null_like_cells(spark):
    row = [("N/A", "s"), ("#DIV/0!", "e"), (" N/A", "s"), ("n.a.", "s"), ("", "s"), ("NaN", "n")]
    u = Uploads().add(1, [row])
    got = {(r["position"], r["cause"]) for r in sheets.null_like_cells(u.tables(spark)[2]).collect()}
    assert got == {(1, "null_like_text"), (2, "error_cell"), (5, "null_like_text")}


def test_same_file_name_keeps_latest(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    u = (Uploads().add(1, SHEET_A, file_name="a.xlsx", received_at=t)
         .add(2, SHEET_A[:2], file_name="a.xlsx", received_at=t + dt.timedelta(days=1))
         .add(3, SHEET_A[:1], file_name="a.xlsx", received_at=t + dt.timedelta(days=1))
         .add(4, SHEET_A[:1], file_name="a.xlsx", batch_id=2, received_at=t))
    kept = {r["upload_id"] for r in ingest.latest_per_file_name(u.tables(spark)[0]).collect()}
    assert kept == {3, 4}
