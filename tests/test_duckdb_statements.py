"""Every job with a DuckDB statement of its rules beside it must return the same rows."""

from __future__ import annotations

import glob
import importlib
import os

import pytest

from support import assert_same_rows, data_dir, duck

PLANS = os.path.join(os.path.dirname(__file__), "..", "martflow", "plans")
MODULES = ["fact_jobs", "sales_reports", "customer_reports", "history_reports",
           "landing_reports", "catalog_reports"]


def load_sql(name: str) -> str:
    with open(os.path.join(PLANS, f"{name}.sql")) as fh:
        text = fh.read()
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        inner = text[start + 2:end]
        text = text[:start] + load_sql(inner) + text[end + 2:]
    return text


def job(name: str):
    for module in MODULES:
        try:
            mod = importlib.import_module(f"martflow.plans.{module}")
        except ImportError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


SQL_NAMES = sorted(n for n in (os.path.basename(p)[:-4]
                               for p in glob.glob(os.path.join(PLANS, "*.sql"))) if job(n))


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_statement(spark, name, scale):
    root = data_dir(scale)
    got = job(name)(spark, root)
    expected = duck(root).execute(load_sql(name)).fetchall()
    assert_same_rows(got, expected)
