"""Invariants of allocation, keys, merges and signatures, on generated inputs."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from martflow.operators.fact import allocate_per_order

D = decimal.Decimal


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 99999), st.integers(0, 9999)),
                min_size=1, max_size=30))
def test_shares_add_back_within_half_cent_per_row(spark, rows):
    data = [(order, i, D(tax) / 100, D(fr) / 100, D(1)) for i, (order, tax, fr) in enumerate(rows)]
    # Every row of an order carries that order's first tax and freight, as headers do.
    first = {}
    data = [(o, i, *first.setdefault(o, (t, f)), v) for o, i, t, f, v in data]
    df = spark.createDataFrame(data, "o bigint, i bigint, tax decimal(18,2), fr decimal(18,2), v decimal(30,4)")
    out = allocate_per_order(df, "o", "tax", "fr", "v")
    per_order = out.groupBy("o").agg(F.count("*").alias("n"), F.sum(F.round("_tax8", 2)).alias("st"),
                                     F.first("tax").alias("tax")).collect()
    for r in per_order:
        assert abs(r.st - r.tax) <= D("0.005") * r.n
