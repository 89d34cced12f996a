"""Landing-file jobs against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from martflow.plans import landing_reports
from martflow.schemas import LANDING_LINES_DDL, STAGING_TABLES
from martflow.sources import staging
from support import data_dir

INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")
ISO_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
US_RE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
BOOLS = {"1", "0", "true", "false", "t", "f", "yes", "no", "y", "n"}


def py_fields(line: str, dialect: str) -> list[str]:
    if dialect == "plain":
        return line.split(",")
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def py_converts(text: str, ddl_type: str) -> bool:
    if text in ("", "\\N") or ddl_type == "string":
        return True
    if ddl_type == "bigint":
        return bool(INT_RE.match(text)) and -2**63 <= int(text) < 2**63
    if ddl_type == "boolean":
        return text.strip().lower() in BOOLS
    if ddl_type == "date":
        try:
            if ISO_RE.match(text):
                dt.date.fromisoformat(text)
                return True
            m = US_RE.match(text)
            if m:
                dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
                return True
        except ValueError:
            return False
        return False
    precision, scale = map(int, ddl_type[len("decimal("):-1].split(","))
    try:
        value = Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return len(value.as_tuple().digits) - (-value.as_tuple().exponent) <= precision - scale


def py_reason(line: str, table: str) -> str | None:
    _, dialect, ddl = STAGING_TABLES[table]
    columns = [c.strip().split(" ", 1) for c in ddl.split(", ")]
    fields = py_fields(line, dialect)
    if len(fields) != len(columns):
        return "FIELD_COUNT"
    for value, (name, dtype) in zip(fields, columns):
        if not py_converts(value, dtype):
            return f"BAD_VALUE:{name.strip('`')}"
    return None


def py_quarantine(rows) -> set:
    tables = {f"{fname}.csv": t for t, (fname, _, _) in STAGING_TABLES.items()}
    out = set()
    for r in rows:
        base = r.file_path.rsplit("/", 1)[-1].lower()
        line = r.line.lstrip("\ufeff").rstrip("\r")
        if base not in tables or r.line_no <= 1 or line == "":
            continue
        reason = py_reason(line, tables[base])
        if reason:
            out.add((r.file_path, r.modified_at, r.line_no, reason))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python_reading(spark, scale):
    root = data_dir(scale)
    got = {tuple(r) for r in landing_reports.quarantine_bad_landing_lines(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/landing_lines.parquet").collect()
    assert got == py_quarantine(rows)


def test_quarantine_splits_each_line_once(spark):
    """The landing lines are made up, with missing values, copies and files that no table takes."""
    day = dt.datetime(2025, 1, 1)
    rows = [("/up/VendorProduct.CSV", day, n, line) for n, line in enumerate(
                ["a,b", "1,2", "1,x", "1,x,3", "", "\r", "\\N,", None, "\ufeffx,1\r"], 1)]
    rows += [("/up/vendors.csv", day, 2, '1,"a,b",,"3",yes'), ("/up/vendors.csv", None, 3, '1,"a,b",,"x",yes'),
             ("/up/vendorproduct.txt", day, 2, "x"), ("/up/other.csv", day, 2, "x"), (None, day, 2, "x"),
             ("/up/vendorproduct.csv", day, None, "x"), ("vendorproduct.csv", day, 2, "x"), ("vendorproduct.csv", day, 2, "x")]
    bad = staging.quarantine_lines(spark.createDataFrame(rows, LANDING_LINES_DDL))
    assert sorted((tuple(r) for r in bad.collect()), key=str) == sorted([
        ("/up/VendorProduct.CSV", day, 3, "BAD_VALUE:VendorID"),
        ("/up/VendorProduct.CSV", day, 4, "FIELD_COUNT"), ("/up/VendorProduct.CSV", day, 9, "BAD_VALUE:ProductID"),
        ("/up/vendors.csv", None, 3, "BAD_VALUE:CreditRating"),
        ("vendorproduct.csv", day, 2, "FIELD_COUNT"), ("vendorproduct.csv", day, 2, "FIELD_COUNT")], key=str)
    assert bad._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_products_load_matches_python_reading(spark):
    root = data_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/landing_lines.parquet").collect()
    versions = {(r.file_path, r.modified_at) for r in rows
                if "Data" in r.file_path and r.file_path.rsplit("/", 1)[-1].lower() == "products.csv"}
    winner = max(versions, key=lambda v: (v[1], v[0]))
    lines = sorted((r.line_no, r.line.lstrip("\ufeff").rstrip("\r")) for r in rows
                   if (r.file_path, r.modified_at) == winner and r.line_no > 1)
    data = [line for _, line in lines if line]
    bad = [line for line in data if py_reason(line, "Products")]
    got = landing_reports.load_staging_products(spark, root)
    if bad:
        assert got.count() == 0
    else:
        names = sorted(py_fields(line, "quoted")[2] for line in data)
        assert sorted(r.ProductName for r in got.collect()) == names


def test_file_filter_rule(spark):
    root = data_dir("sf0.01")
    for r in landing_reports.landing_file_filter(spark, root).collect():
        expected = "Data" in r.file_path and r.file_path.lower().endswith(".csv")
        assert r.wanted == expected
        assert r.file_name == r.file_path.rsplit("/", 1)[-1]


def test_file_versions_and_winners_match_python_reading(spark):
    root = data_dir("sf0.01")
    rows = spark.read.parquet(f"{root}/landing_lines.parquet").collect()
    versions: dict[str, dict] = {}
    for r in rows:
        versions.setdefault(r.file_path, {}).setdefault(r.modified_at, []).append(r)
    got = {r.file_path: r for r in landing_reports.landing_file_versions(spark, root).collect()}
    assert set(got) == set(versions)
    for path, by_time in versions.items():
        last = max(by_time)
        r = got[path]
        assert (r.versions, r.first_modified, r.last_modified, r.last_lines, r.rewritten) == (
            len(by_time), min(by_time), last, len(by_time[last]), len(by_time) > 1)

    winners: dict[str, tuple] = {}
    for path, by_time in versions.items():
        if "Data" in path and path.lower().endswith(".csv"):
            name = path.rsplit("/", 1)[-1]
            candidate = (max(by_time), path)
            winners[name] = max(winners.get(name, candidate), candidate)
    want = set()
    for name, (when, path) in winners.items():
        for r in versions[path][when]:
            line = r.line.rstrip("\r")
            if r.line_no > 1 and line:
                want.add((name, path, when, r.line_no, line))
    got_lines = {tuple(r) for r in landing_reports.reload_modified_files(spark, root).collect()}
    assert got_lines == want


def test_a_second_reload_reads_only_files_changed_since(spark, tmp_dir):
    """The landing lines are made up: one file changes between the calls."""
    def land(versions: dict[str, int], mode: str) -> None:
        rows = [(f"/up/Data/{name}", dt.datetime(2025, 1, day), n, f"{name} {day} {n}")
                for name, day in versions.items() for n in (1, 2, 3)]
        spark.createDataFrame(rows, LANDING_LINES_DDL).write.mode(mode).parquet(f"{tmp_dir}/landing_lines.parquet")

    def reload() -> set:
        return {r.line for r in landing_reports.reload_modified_files(spark, tmp_dir, f"{tmp_dir}/seen").collect()}

    land({"a.csv": 1, "b.csv": 1}, "errorifexists")
    assert reload() == {"a.csv 1 2", "a.csv 1 3", "b.csv 1 2", "b.csv 1 3"}
    assert reload() == set()
    land({"b.csv": 2}, "append")
    assert reload() == {"b.csv 2 2", "b.csv 2 3"}
