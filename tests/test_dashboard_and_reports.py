"""KPIs, filters, order and report rows of a small ledger, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixture_a import ledger_df

from ledgerwise.operators import filters, kpis, ordering
from ledgerwise.plans import reports


def D(x):
    return Decimal(x)


KPI_CASES = [
    # option, q, total, debt, paid, remaining, settled, active, pct, settled%, active%
    ("all", "", 7, "3634.56", "1894.56", "2590", 2, 5, 1894.56 / 3634.56 * 100, 28.571428571428573, 71.42857142857143),
    ("active", "", 5, "2400", "610", "2640", 0, 5, 25.416666666666664, 0.0, 100.0),
    ("settled", "", 2, "1234.56", "1284.56", "-50", 2, 0, 100.0, 100.0, 0.0),
    ("all", "joão", 2, "1234.56", "1284.56", "-50", 2, 0, 100.0, 100.0, 0.0),
    ("all", "s.a.", 2, "1000", "250", "1500", 0, 2, 25.0, 0.0, 100.0),
    ("active", "^delta$", 2, "600", "260", "440", 0, 2, 43.333333333333336, 0.0, 100.0),
    ("all", "joao", 0, "0", "0", "0", 0, 0, 0.0, None, None),
]


@pytest.mark.parametrize("case", KPI_CASES, ids=[f"{c[0]}-{c[1] or 'none'}" for c in KPI_CASES])
def test_dashboard_kpis(spark, case):
    option, q, total, debt, paid, rem, settled, active, pct, s_share, a_share = case
    row = kpis.dashboard_kpis(ledger_df(spark), option, q).first()
    assert row["base_count"] == 7
    assert (row["total_count"], row["settled_count"], row["active_count"]) == (total, settled, active)
    assert (row["total_debt"], row["total_paid"], row["total_remaining"]) == (D(debt), D(paid), D(rem))
    assert row["pct_paid"] == pytest.approx(pct)
    assert row["settled_share"] == (None if s_share is None else pytest.approx(s_share))
    assert row["active_share"] == (None if a_share is None else pytest.approx(a_share))


def test_status_matrix_matches_single_dashboards(spark):
    df = ledger_df(spark)
    matrix = {r["option"]: r.asDict() for r in kpis.kpis_status_matrix(df, "delta").collect()}
    for option in ("all", "active", "settled"):
        single = kpis.dashboard_kpis(df, option, "delta").first().asDict()
        single.pop("base_count")
        got = {k: v for k, v in matrix[option].items() if k != "option"}
        assert got == single
    assert matrix["all"]["total_count"] >= matrix["active"]["total_count"] + matrix["settled"]["total_count"]


def test_invalid_search_fails_before_work(spark):
    with pytest.raises(Exception):
        kpis.dashboard_kpis(ledger_df(spark), "all", "(")


def test_filters_commute(spark):
    df = ledger_df(spark)
    a = filters.search_client_name(filters.filter_by_status(df, "active"), "delta").collect()
    b = filters.filter_by_status(filters.search_client_name(df, "delta"), "active").collect()
    assert sorted(a) == sorted(b) and len(a) == 2


def test_null_names_never_match(spark):
    df = ledger_df(spark, rows=[(1, None, "1", "1", "0", "", "SIM"), (2, "null", "1", "0", "1", "", "NAO")])
    assert [r["id"] for r in filters.search_client_name(df, "null").collect()] == [2]


def test_empty_snapshot_gives_zeros(spark):
    row = kpis.dashboard_kpis(ledger_df(spark).limit(0)).first()
    assert row["base_count"] == 0 and row["total_count"] == 0 and row["total_debt"] == D("0")
    assert row["pct_paid"] == 0.0 and row["settled_share"] is None


EXPECTED_DETAIL = [
    (1, 1, "Alfa Têxtil S.A.", "R$ 1.000,00", "R$ 250,00", "R$ 750,00", "25%", "31/03/2026", "● Ativa"),
    (2, 5, "Gama SxAx", "R$ 0,00", "R$ 0,00", "R$ 750,00", "0%", "23/02/2026", "● Ativa"),
    (3, 3, "Beta &amp; Filhos &lt;ME&gt;", "R$ 800,00", "R$ 100,00", "R$ 700,00", "12%", "SUSPENSA", "● Ativa"),
    (4, 7, "Delta", "R$ 400,00", "R$ -40,00", "R$ 440,00", "0%", "15/01/2026", "● Ativa"),
    (5, 6, "Delta", "R$ 200,00", "R$ 300,00", "R$ 0,00", "100%", "2026-02-30", "● Ativa"),
    (6, 2, "JOÃO Costura", "R$ 1.234,56", "R$ 1.234,56", "R$ 0,00", "100%", "01/12/2025", "✓ Quitada"),
    (7, 4, "joão costura", "R$ 0,00", "R$ 50,00", "R$ -50,00", "100%", "-", "✓ Quitada"),
]


def test_detail_report_in_order(spark):
    rows = reports.detail_report(ledger_df(spark)).orderBy("position").collect()
    assert [tuple(r) for r in rows] == EXPECTED_DETAIL


def test_export_and_printed_rows(spark, scratch):
    now = dt.datetime(2026, 5, 4, 13, 7, 59)
    path, rows = reports.write_export(ledger_df(spark), scratch, "all", "", now)
    assert path.endswith("dividas_fornecedores_20260504_1307")
    written = spark.read.parquet(path).collect()
    assert [r["position"] for r in written] == list(range(1, 8))
    assert [r["status_text"] for r in written] == ["ATIVA"] * 5 + ["QUITADA"] * 2
    assert written[2]["client"] == "Beta & Filhos <ME>" and written[2]["debt_amount"] == D("800")
    printed = reports.printed_report_rows(ledger_df(spark), "settled").orderBy("position").collect()
    assert [tuple(r) for r in printed] == [
        (1, "JOÃO Costura", "R$ 1.234,56", "R$ 1.234,56", "R$ 0,00", "01/12/2025", "Quitada"),
        (2, "joão costura", "R$ 0,00", "R$ 50,00", "R$ -50,00", "-", "Quitada"),
    ]


def test_report_summary(spark):
    now = dt.datetime(2026, 5, 4, 9, 5)
    row = reports.report_summary(ledger_df(spark), "all", "", now).first()
    assert tuple(row) == ("R$ 3.634,56", "R$ 1.894,56", "R$ 2.590,00", 7, 2, 5, "52.1%", "29%", "71%",
                          "04/05/2026 às 09:05")
    empty = reports.report_summary(ledger_df(spark), "all", "joao", now).first()
    assert empty["settled_share_text"] is None and empty["pct_paid_text"] == "0.0%"


def test_top_outstanding(spark):
    rows = ordering.top_outstanding_debts(ledger_df(spark), 3).collect()
    assert [(r["rank"], r["id"]) for r in rows] == [(1, 1), (2, 5), (3, 3)]


def test_number_rows_dense_and_independent_of_partitioning(spark):
    from pyspark.sql import functions as F
    base = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), (F.col("id") * 7919 % 5000).alias("r"))
    for parts in (1, 3, 17):
        df, total = ordering.number_rows_with_total(base.repartition(parts), [F.col("k"), F.col("r")], "n", start=11)
        rows = df.orderBy("n").collect()
        assert total == 5000
        assert [r["n"] for r in rows] == list(range(11, 5011))
        assert [(r["k"], r["r"]) for r in rows] == sorted((r["k"], r["r"]) for r in rows)


def test_numbering_spreads_a_hot_key(spark):
    """One upload holding a third of all rows does not end up in one task."""
    from pyspark.sql import functions as F
    n = 30_000
    rows = spark.range(0, n).select(
        F.when(F.col("id") < n // 3, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("upload_id"),
        F.col("id").alias("source_row"),
    ).repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # keep the 8 range partitions visible at this small size
    try:
        numbered = ordering.number_rows(rows, [F.col("upload_id"), F.col("source_row")], name="id")
        sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set(key, "true")
    assert sum(sizes) == n and len(sizes) >= 4
    assert max(sizes) <= 2 * n / len(sizes)


def test_export_documents_round_trip(spark, scratch):
    now = dt.datetime(2026, 7, 8, 9, 10)
    docs = {r["document"]: r for r in reports.export_documents(ledger_df(spark), scratch, "all", "", now).collect()}
    assert {k: v["rows"] for k, v in docs.items()} == {"spreadsheet": 7, "report_rows": 7, "report_summary": 1}
    sheet = spark.read.parquet(docs["spreadsheet"]["path"]).orderBy("position").collect()
    assert [tuple(r) for r in sheet] == [tuple(r) for r in reports.export_spreadsheet(ledger_df(spark)).orderBy("position").collect()]
    printed = spark.read.options(header=True, multiLine=True, escape='"').schema(
        "position bigint, client string, debt_text string, paid_text string, remaining_text string, "
        "term_text string, status_text string").csv(docs["report_rows"]["path"]).orderBy("position").collect()
    assert [tuple(r) for r in printed] == [tuple(r) for r in reports.printed_report_rows(ledger_df(spark)).orderBy("position").collect()]
    summary = spark.read.options(header=True, escape='"').csv(docs["report_summary"]["path"]).first()
    assert summary["generated_at"] == "08/07/2026 às 09:10" and summary["total_debt_text"] == "R$ 3.634,56"
