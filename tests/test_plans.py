"""Physical plans: ledger jobs stay JVM-side, read one load with a pushed filter,
and read only the columns they need."""

from __future__ import annotations

import os

import pytest

from ledgerwise import jobs

LEDGER_JOBS = ["dashboard_kpis", "kpis_status_matrix", "report_order", "detail_report", "format_currency_brl",
               "row_percent_paid", "top_outstanding_debts", "snapshot_changes", "kpis_per_load", "ingest_workbooks",
               "upload_quarantine", "row_violations"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_current_snapshot_filter_reaches_the_scan(spark, data_root):
    import re

    plan = plan_of(jobs.dashboard_kpis(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,24)]" in plan
    schemas = re.findall(r"ReadSchema: (struct<\S*)", plan)
    assert schemas and all("term:" not in s and "struct<id:" not in s for s in schemas)
