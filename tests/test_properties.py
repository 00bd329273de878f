"""Properties: cleaning is idempotent and matches Python's strip, counts add up,
and results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from fixture_a import ledger_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise import functions as L
from ledgerwise.operators import kpis

TEXT = st.text(alphabet=st.sampled_from(list("aãAÃ sSnN\t\n  　\u001c\u001f.,-_x1")), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(L.strip_ws(F.col("v")).alias("v"))
    got = [r[0] for r in once.collect()]
    assert got == [v.strip() for v in values]
    twice = [r[0] for r in once.select(L.strip_upper(F.col("v"))).collect()]
    thrice = [r[0] for r in once.select(L.strip_upper(L.strip_upper(F.col("v")))).collect()]
    assert twice == thrice


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["SIM", "NAO", "TALVEZ"]),
                          st.integers(-10**6, 10**6), st.integers(-10**6, 10**6)), min_size=0, max_size=40),
       st.integers(1, 9))
def test_kpis_add_up_and_ignore_partitioning(spark, rows, parts):
    data = [(i, f"c{i % 3}", str(Decimal(d) / 100), str(Decimal(p) / 100), str(Decimal(d - p) / 100), "", s)
            for i, (s, d, p) in enumerate(rows)]
    df = ledger_df(spark, rows=data) if data else ledger_df(spark).limit(0)
    a = kpis.dashboard_kpis(df).first()
    b = kpis.dashboard_kpis(df.repartition(parts)).first()
    assert a == b
    assert a["settled_count"] + a["active_count"] + sum(1 for r in rows if r[0] == "TALVEZ") == a["total_count"]
    assert 0.0 <= a["pct_paid"] <= 100.0
    assert a["total_debt"] == sum((Decimal(d) / 100 for _, d, _ in rows), Decimal(0))
