"""Plan shape: built-in expressions only, pruned scans with pushed filters."""

from __future__ import annotations

from martflow.plans import fact_jobs
from support import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_or_cartesian(spark):
    plan = plan_text(fact_jobs.sales_fact(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_fact_scan_reads_only_needed_columns(spark):
    plan = plan_text(fact_jobs.sales_fact(spark, data_dir("sf0.001")))
    lines_scan = [line for line in plan.splitlines()
                  if "FileScan parquet" in line and "order_lines" in line]
    assert lines_scan, plan
    for line in lines_scan:
        schema = line.split("ReadSchema:")[1]
        assert "LineTotal" not in schema and "TotalDue" not in schema
        assert "PushedFilters" in line and "IsNotNull(CustomerID)" in line
