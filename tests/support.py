"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    return v


def canon_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same_rows(spark_df, expected_rows, columns=None):
    cols = columns or spark_df.columns
    got = canon_rows([tuple(r) for r in spark_df.select(*cols).collect()])
    exp = canon_rows(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: {g} != {e}"
