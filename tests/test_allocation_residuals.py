"""Residuals of cent-rounded shares stay within half a cent per fact row."""

from __future__ import annotations

from decimal import Decimal

import pytest

from martflow.plans import fact_jobs
from support import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_residual_bound_and_orders(spark, scale):
    root = data_dir(scale)
    rows = fact_jobs.allocation_residuals(spark, root).collect()
    orders = {r.OrderId for r in fact_jobs.sales_fact(spark, root).select("OrderId").distinct().collect()}
    assert {r.OrderId for r in rows} == orders
    for r in rows:
        for value in (r.tax_residual, r.freight_residual):
            if value is not None:
                assert abs(value) <= Decimal("0.005") * r.fact_rows
