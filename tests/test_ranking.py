"""Global positions, ranks and running totals agree with a single-machine computation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martflow.operators.ranking import add_prior_max, add_rank, add_running_totals


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40))
def test_rank_and_running_sum(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    ranked = add_rank(df, [F.desc("v")], ["v"], name="rk", partitions=3)
    got = {r.id: r.rk for r in ranked.collect()}
    for i, v in rows:
        assert got[i] == 1 + sum(1 for _, w in rows if w > v)
    dense = {r.id: r.rk for r in add_rank(df, [F.desc("v")], ["v"], name="rk", dense=True,
                                           partitions=3).collect()}
    for i, v in rows:
        assert dense[i] == 1 + len({w for _, w in rows if w > v})
    totals = add_running_totals(df, [F.asc("v"), F.asc("id")], sums={"cum": F.col("v")},
                                position="pos", partitions=3).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    expect = {i: (n + 1, sum(w for _, w in ordered[:n + 1])) for n, (i, _) in enumerate(ordered)}
    assert {r.id: (r.pos, r.cum) for r in totals} == expect


def test_positions_move_each_row_once(spark):
    values = [3, None, 1, 3, 2, None, 7, 3]
    df = spark.createDataFrame([(v, str(v)) for v in values], "v bigint, text string")
    placed = add_running_totals(df, [F.desc_nulls_last("v")], position="pos", partitions=3)
    # Only the row counts of the partitions are moved after the rows are sorted.
    assert placed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(_pid") == 1
    found = sorted((r.pos, r.v, r.text) for r in placed.collect())
    ordered = [7, 3, 3, 3, 2, 1, None, None]
    assert found == [(n, v, str(v)) for n, v in enumerate(ordered, 1)]
    assert add_running_totals(df.limit(0), [F.asc("v")], position="pos").count() == 0


def test_prior_max(spark):
    rows = [(1, 5), (2, 3), (3, 9), (4, 1), (5, 7)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = {r.id: r.pm for r in add_prior_max(df, [F.asc("id")], "v", "pm", partitions=2).collect()}
    assert got == {1: None, 2: 5, 3: 5, 4: 9, 5: 9}
