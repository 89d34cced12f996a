"""Customer name agreement against a plain-Python reading of the rule."""

from __future__ import annotations

import unicodedata

from martflow.plans import customer_reports
from support import data_dir


def norm(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def expected(first, last, full):
    if first is None or last is None or full is None:
        return None, None
    joined = f"{first} {last}"
    return full == joined, norm(full) == norm(joined)


def test_name_quality_on_tables(spark):
    root = data_dir("odd")
    rows = spark.read.parquet(f"{root}/customers.parquet").collect()
    want = sorted(((r.CustomerID, *expected(r.FirstName, r.LastName, r.FullName)) for r in rows), key=str)
    got = sorted(map(tuple, customer_reports.customer_name_quality(spark, root).collect()), key=str)
    assert got == want


def test_name_quality_edge_cases(spark, tmp_dir):
    # Names made up for the test: padding, case, reversed order, decomposed accents.
    data = [(1, "Ana", "Lee", "Ana Lee"), (2, "Ana", "Lee", "  ANA   lee "), (3, "Ana", "Lee", "Lee, Ana"),
            (4, "Zoé", "Roy", "Zoé Roy"), (5, None, "Roy", "Roy")]
    spark.createDataFrame(data, "CustomerID bigint, FirstName string, LastName string, FullName string") \
        .write.parquet(f"{tmp_dir}/customers.parquet")
    got = {r.CustomerID: (r.exact_match, r.normalized_match)
           for r in customer_reports.customer_name_quality(spark, tmp_dir).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, False), 4: (False, True), 5: (None, None)}
