"""From landing CSV text to the fact, checked against hand-computed values."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import golden
from martflow.plans.inputs import fact_from_tables
from martflow.schemas import STAGING_SOURCE_TABLES
from martflow.sources import staging


def _fact(spark, tmp_dir):
    root = os.path.join(tmp_dir, "staging")
    report = staging.import_staging_tables(spark, golden.landing_frame(spark), root)
    tables = {src: staging.read_staging(spark, root, stg) for stg, src in STAGING_SOURCE_TABLES.items()}
    return report, fact_from_tables(tables)


def test_import_reports_every_table_loaded(spark, tmp_dir):
    report, _ = _fact(spark, tmp_dir)
    rows = {r.table_name: (r.status, r.rows_loaded) for r in report.collect()}
    assert rows["Orders"] == ("LOADED", 9)
    assert rows["Products"] == ("LOADED", 4)
    assert all(status == "LOADED" for status, _ in rows.values())


def test_fact_calendar_and_shipment(spark, tmp_dir):
    _, fact = _fact(spark, tmp_dir)
    got = {tuple(r) for r in fact.select(
        "OrderId", "DayType", "Day", "QuarterYear", "MonthName", "MonthYear", "WeekName",
        "DeliveryTAT", "ShipmentStatus").distinct().collect()}
    assert got == set(golden.EXPECTED_CALENDAR)


def test_dropped_lines_and_discount_rounding(spark, tmp_dir):
    _, fact = _fact(spark, tmp_dir)
    details = {r.SalesOrderDetailID for r in fact.collect()}
    assert details == {1, 2, 4, 5, 6, 7}
    disc = fact.where(F.col("SalesOrderDetailID") == 4).first().UnitPriceDiscount
    assert str(disc) == "0.03"
