"""Merge, hash, load, audit and stream behaviour on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

import golden
from martflow.operators import audit
from martflow.schemas import LANDING_LINES_DDL, STAGING_SOURCE_TABLES
from martflow.sources import staging
from martflow.streaming import landing_stream

NOW1 = "2024-02-01 00:00:00"
NOW2 = "2024-02-01 01:00:00"


def _staged(spark, tmp_dir, files=None):
    root = os.path.join(tmp_dir, "staging")
    staging.import_staging_tables(spark, golden.landing_frame(spark, files), root)
    return {src: staging.read_staging(spark, root, stg) for stg, src in STAGING_SOURCE_TABLES.items()}


def _by_seq(df):
    return {r.SeqNo: r for r in df.collect()}


def test_bad_file_leaves_table_as_it_was(spark, tmp_dir):
    root = os.path.join(tmp_dir, "staging")
    staging.import_staging_tables(spark, golden.landing_frame(spark), root)
    # An order line with one field too many, made up for the test.
    bad = dict(golden.FILES)
    bad["orders.csv"] = golden.FILES["orders.csv"] + "\n8,11,2024-03-04,,,1,1,1.00,0.00,0.00,1.00,100,1,1.00,0.00,1.00,9"
    later = dt.datetime(2025, 1, 2)
    report = staging.import_staging_tables(spark, golden.landing_frame(spark, bad, when=later), root)
    status = {r.table_name: r.status for r in report.collect()}
    assert status["Orders"] == "REJECTED"
    assert staging.read_staging(spark, root, "Orders").count() == 9


def test_bad_date_rejects_and_missing_file_is_reported(spark, tmp_dir):
    root = os.path.join(tmp_dir, "staging")
    files = {k: v for k, v in golden.FILES.items() if k != "customers.csv"}
    files["orders.csv"] = files["orders.csv"].replace("2024-06-29", "2024-13-45")
    report = staging.import_staging_tables(spark, golden.landing_frame(spark, files), root)
    status = {r.table_name: r.status for r in report.collect()}
    assert status["Orders"] == "REJECTED"
    assert status["Customers"] == "MISSING"


def test_quoted_vendor_name_breaks_plain_format(spark):
    lines = spark.createDataFrame(
        [("/x/Data/vendors.csv", dt.datetime(2025, 1, 1), 2, '1,"Acme, Inc.",ACME01,1,1')],
        LANDING_LINES_DDL)
    parsed_plain = staging.parse_lines(lines, "Customers").first()
    assert parsed_plain._reason == "FIELD_COUNT"
    parsed_quoted = staging.parse_lines(lines, "Vendors").first()
    assert parsed_quoted._reason is None and parsed_quoted.VendorName == "Acme, Inc."


def test_header_only_file_loads_empty_table(spark, tmp_dir):
    root = os.path.join(tmp_dir, "staging")
    files = dict(golden.FILES)
    files["customers.csv"] = "CustomerID,FirstName,LastName,FullName"
    report = staging.import_staging_tables(spark, golden.landing_frame(spark, files), root)
    status = {r.table_name: (r.status, r.rows_loaded) for r in report.collect()}
    assert status["Customers"] == ("LOADED", 0)
    customers = staging.read_staging(spark, root, "Customers")
    assert customers.count() == 0 and customers.columns == ["CustomerID", "FirstName", "LastName", "FullName"]


def _landing_files(spark, folder, batches):
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, LANDING_LINES_DDL).coalesce(1).write.parquet(
            os.path.join(folder, f"arrival-{k}"))


def test_stream_takes_only_data_csv_files_once(spark, tmp_dir):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    src = os.path.join(tmp_dir, "src")
    _landing_files(spark, src, [
        [("/up/Data/x.CSV", t1, 1, "h"), ("/up/Data/x.CSV", t1, 2, "a\r"),
         ("/up/other/y.csv", t1, 1, "h"), ("/up/other/y.csv", t1, 2, "b"),
         ("/up/Data/z.txt", t1, 1, "h"), ("/up/Data/z.txt", t1, 2, "c")],
        [("/up/Data/x.CSV", t2, 1, "h"), ("/up/Data/x.CSV", t2, 2, "new")],
    ])
    work = os.path.join(tmp_dir, "work")
    out = landing_stream.stream_landing_files(spark, src, work)
    assert [(r.file_name, r.line) for r in out.collect()] == [("x.CSV", "a")]
    again = landing_stream.stream_landing_files(spark, src, work)
    assert again.count() == 1
