"""Column functions on small rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerwise import functions as L


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_upper_unicode_whitespace(spark):
    values = [" sim ", "Sim", "SIM\t", "não\u001c", " nao ", "straße", None, "a  b"]
    got = [r[0] for r in one_col(spark, values).select(L.strip_upper(F.col("v"))).collect()]
    assert got == ["SIM", "SIM", "SIM", "NÃO", "NAO", "STRASSE", None, "A  B"]


def test_strip_is_idempotent(spark):
    df = one_col(spark, ["\t x \n", "  ", "　y　", "z"])
    once = df.select(L.strip_ws(F.col("v")).alias("v"))
    twice = once.select(L.strip_ws(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_normalize_status(spark):
    cells = [("SIM", "s"), (" sim ", "s"), ("não", "s"), ("NAO ", "s"), ("NÃO", "s"),
             ("TALVEZ", "s"), ("TRUE", "b"), ("N/A", "s"), ("#N/A", "e"), (None, None), ("  ", "s")]
    df = spark.createDataFrame(cells, "c string, k string")
    got = [r[0] for r in df.select(L.normalize_status(F.col("c"), F.col("k"))).collect()]
    assert got == ["SIM", "SIM", "NAO", "NAO", "NÃO", "TALVEZ", "TRUE", None, None, None, ""]


def test_coerce_amount(spark):
    cells = [("750", "n"), ("1234.56", "n"), ("0.30000000000000004", "n"), ("1.234,56", "s"),
             ("R$ 10,00", "s"), (" 300.00 ", "s"), ("-", "s"), ("a combinar", "s"), ("NaN", "s"),
             ("inf", "s"), ("1e-7", "n"), ("2.0000005", "s"), ("-2.0000005", "s"), (None, None),
             ("#DIV/0!", "e"), ("10d", "s"), ("0x1p3", "s"), (".5", "s")]
    df = spark.createDataFrame(cells, "c string, k string")
    got = [str(r[0]) for r in df.select(L.coerce_amount(F.col("c"), F.col("k"))).collect()]
    assert got == ["750.000000", "1234.560000", "0.300000", "0.000000", "0.000000", "300.000000",
                   "0.000000", "0.000000", "0.000000", "0.000000", "0.000000", "2.000001", "-2.000001",
                   "0.000000", "0.000000", "0.000000", "0.000000", "0.500000"]


def test_amount_out_of_range(spark):
    cells = [("1e+30", "n"), ("999999999999.99", "s"), ("1000000000000", "s"), ("-1e12", "s"),
             ("Infinity", "s"), ("-INF", "s"), ("inf ", "s"), ("NaN", "s"), ("1.234,56", "s"),
             (None, None), ("1e400", "s")]
    df = spark.createDataFrame(cells, "c string, k string")
    got = [r[0] for r in df.select(L.amount_out_of_range(F.col("c"), F.col("k"))).collect()]
    assert got == [True, False, True, True, True, True, True, False, False, False, True]


def test_serialize_term(spark):
    cells = [("2026-03-31 00:00:00", "d"), ("2026-03-31 14:30:00", "d"), ("23/02/2026", "s"),
             ("2026-02-30", "s"), (None, None), ("NaN", "s"), ("#VALUE!", "e"), (" nota ", "s")]
    df = spark.createDataFrame(cells, "c string, k string")
    got = [r[0] for r in df.select(L.serialize_term(F.col("c"), F.col("k"))).collect()]
    assert got == ["2026-03-31", "2026-03-31", "23/02/2026", "2026-02-30", "", "", "", " nota "]


def test_term_parse_and_format(spark):
    terms = ["2026-03-31", "2026-3-1", "2026-02-30", "23/02/2026", "2026-03-31 14:30:00", "", "SUSPENSA",
             "12026-01-01", "2026-003-01", "0000-01-01", "9999-12-31"]
    df = one_col(spark, terms)
    rows = df.select(L.term_date(F.col("v")).cast("string"), L.term_note(F.col("v")),
                     L.format_term(F.col("v"))).collect()
    assert [r[0] for r in rows] == ["2026-03-31", "2026-03-01", None, None, None, None, None, None, None,
                                    None, "9999-12-31"]
    assert [r[1] for r in rows] == [None, None, "2026-02-30", "23/02/2026", "2026-03-31 14:30:00", None,
                                    "SUSPENSA", "12026-01-01", "2026-003-01", "0000-01-01", None]
    assert [r[2] for r in rows] == ["31/03/2026", "01/03/2026", "2026-02-30", "23/02/2026",
                                    "2026-03-31 14:30:00", "-", "SUSPENSA", "12026-01-01", "2026-003-01",
                                    "0000-01-01", "31/12/9999"]


def test_format_brl_binary_rounding(spark):
    df = spark.createDataFrame([(v,) for v in [1234.56, -40.0, 0.0, None, 2.675, 0.125, 1e11, float("nan")]],
                               "v double")
    got = [r[0] for r in df.select(L.format_brl(F.col("v"))).collect()]
    assert got == ["R$ 1.234,56", "R$ -40,00", "R$ 0,00", "R$ 0,00", "R$ 2,67", "R$ 0,12",
                   "R$ 100.000.000.000,00", "R$ 0,00"]


def test_percent_paid_and_format(spark):
    pairs = [(1000.0, 250.0), (800.0, 100.0), (0.0, 50.0), (0.0, 0.0), (200.0, 300.0), (400.0, -40.0),
             (-10.0, 5.0), (1000.0, 5.0)]
    df = spark.createDataFrame(pairs, "d double, p double")
    pct = L.percent_paid(F.col("d"), F.col("p"))
    rows = df.select(pct, L.format_percent(pct, 0), L.format_percent(pct, 1)).collect()
    assert [r[0] for r in rows] == [25.0, 12.5, 100.0, 0.0, 100.0, 0.0, 100.0, 0.5]
    assert [r[1] for r in rows] == ["25%", "12%", "100%", "0%", "100%", "0%", "100%", "0%"]
    assert [r[2] for r in rows] == ["25.0%", "12.5%", "100.0%", "0.0%", "100.0%", "0.0%", "100.0%", "0.5%"]


def test_percent_paid_stays_in_range(spark):
    import random
    rnd = random.Random(7)
    pairs = [(rnd.uniform(-1e6, 1e6), rnd.uniform(-1e6, 1e6)) for _ in range(500)] + [(0.0, -1.0), (1e-300, 1e300)]
    df = spark.createDataFrame(pairs, "d double, p double")
    lo, hi = df.select(F.min(L.percent_paid(F.col("d"), F.col("p"))), F.max(L.percent_paid(F.col("d"), F.col("p")))).first()
    assert 0.0 <= lo and hi <= 100.0


def test_status_label_and_escape(spark):
    df = spark.createDataFrame([("SIM", "Beta & Filhos <ME>"), ("NAO", "a \"b\" 'c'"), ("TALVEZ", "&lt;"),
                                (None, None)], "s string, n string")
    rows = df.select(L.status_label(F.col("s"), "upper"), L.status_label(F.col("s"), "title"),
                     L.status_label(F.col("s"), "symbol"), L.escape_markup(F.col("n"))).collect()
    assert [tuple(r) for r in rows] == [
        ("QUITADA", "Quitada", "✓ Quitada", "Beta &amp; Filhos &lt;ME&gt;"),
        ("ATIVA", "Ativa", "● Ativa", "a &quot;b&quot; &#x27;c&#x27;"),
        ("ATIVA", "Ativa", "● Ativa", "&amp;lt;"),
        ("ATIVA", "Ativa", "● Ativa", None),
    ]
