"""A small valid sheet and its stored form, made up for the tests.

Rows cover: a padded flag, a zero debt with a negative balance, locale text in
an amount, an overpaid active row, a negative payment, a repeated name, text
terms (including an impossible date), escaping and an exact 12.5% tie.
"""

from __future__ import annotations

from decimal import Decimal

from ledgerwise.schema import LEDGER_SCHEMA, LOADS_SCHEMA

# (id, client_name, debt, paid, remaining, term, status) as stored after cleaning.
LEDGER_ROWS = [
    (1, "Alfa Têxtil S.A.", "1000", "250", "750", "2026-03-31", "NAO"),
    (2, "JOÃO Costura", "1234.56", "1234.56", "0", "2025-12-01", "SIM"),
    (3, "Beta & Filhos <ME>", "800", "100", "700", "SUSPENSA", "NAO"),
    (4, "joão costura", "0", "50", "-50", "", "SIM"),
    (5, "Gama SxAx", "0", "0", "750", "23/02/2026", "NAO"),
    (6, "Delta", "200", "300", "0", "2026-02-30", "NAO"),
    (7, "Delta", "400", "-40", "440", "2026-01-15", "NAO"),
]


def ledger_df(spark, load_id: int = 1, rows=LEDGER_ROWS):
    data = [
        (i, n, Decimal(d), Decimal(p), Decimal(r), t, s, load_id) for i, n, d, p, r, t, s in rows
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def loads_df(spark, ids=(1,)):
    import datetime as dt
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 1, i), f"carga {i}", 7, None) for i in ids], LOADS_SCHEMA
    )


def write_tables(spark, folder: str, ledger=None, loads=None) -> str:
    (ledger if ledger is not None else ledger_df(spark)).write.parquet(f"{folder}/ledger.parquet")
    (loads if loads is not None else loads_df(spark)).write.parquet(f"{folder}/loads.parquet")
    return folder
