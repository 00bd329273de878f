"""Helpers shared by the tests: a local session and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["uploads", "sheet_headers", "sheet_rows", "ledger", "loads", "replica_ledger"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("dec", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"only in Spark ({sum((a - b).values())}): {only_a}\nonly in SQL ({sum((b - a).values())}): {only_b}"
