"""Paths taken only by heavy or hot data: chunked copy expansion and shuffle joins."""

from __future__ import annotations
from martflow.plans import fact_jobs
from support import data_dir


def test_fact_without_broadcasts_matches(spark):
    root = data_dir("sf0.01")
    expected = sorted(map(tuple, fact_jobs.sales_fact(spark, root).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact_jobs.sales_fact(spark, root)
        text = plan._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, plan.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    assert got == expected
