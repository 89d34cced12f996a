"""Calendar labels derived from a date column, and time-zone conversion.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Names are English (Spark formats dates with the US locale).  Examples are for
Monday 2024-01-08.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark numbers days Sunday = 1 .. Saturday = 7; these are Monday to Friday.
WEEKDAY_NUMBERS = (2, 3, 4, 5, 6)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_type(d: Column | str, weekdays: tuple[int, ...] = WEEKDAY_NUMBERS) -> Column:
    """'Weekday' for Monday to Friday, otherwise 'Weekend'."""
    return F.when(F.dayofweek(_c(d)).isin(*weekdays), F.lit("Weekday")).otherwise(F.lit("Weekend"))


def day_name(d: Column | str) -> Column:
    """'Monday'."""
    return F.date_format(_c(d), "EEEE")


def day_short(d: Column | str) -> Column:
    """'Mon'."""
    return F.date_format(_c(d), "EEE")


def quarter_label(d: Column | str) -> Column:
    """'Q1'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def quarter_year(d: Column | str) -> Column:
    """'2024-Q1'."""
    return F.concat(F.year(_c(d)).cast("string"), F.lit("-Q"), F.quarter(_c(d)).cast("string"))


def month_number(d: Column | str) -> Column:
    return F.month(_c(d)).cast("bigint")


def month_name(d: Column | str) -> Column:
    """'Jan 2024'."""
    return F.date_format(_c(d), "MMM yyyy")


def month_year(d: Column | str) -> Column:
    """'2024-1': the month is not zero-padded."""
    return F.concat(F.year(_c(d)).cast("string"), F.lit("-"), F.month(_c(d)).cast("string"))


def week_of_month(d: Column | str) -> Column:
    """Seven-day block of the month, 1 to 5 (not the ISO week)."""
    return F.ceil(F.dayofmonth(_c(d)) / F.lit(7)).cast("bigint")


def week_name(d: Column | str) -> Column:
    """'Wk-2'."""
    return F.concat(F.lit("Wk-"), week_of_month(d).cast("string"))


def year_number(d: Column | str) -> Column:
    return F.year(_c(d)).cast("bigint")


def delivery_tat(order: Column | str, ship: Column | str) -> Column:
    """Days from order to shipment; negative when shipped before the order date."""
    return F.datediff(_c(ship), _c(order)).cast("bigint")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The eleven calendar columns of the fact, in table order."""
    return {
        "DayType": day_type(d),
        "Day": day_name(d),
        "DayShort": day_short(d),
        "Quarter": quarter_label(d),
        "QuarterYear": quarter_year(d),
        "Month": month_number(d),
        "MonthName": month_name(d),
        "MonthYear": month_year(d),
        "Week": week_of_month(d),
        "WeekName": week_name(d),
        "Year": year_number(d),
    }


def local_time(ts: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """Re-express a zone-less wall-clock timestamp recorded in ``source_zone`` in ``zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), _c(ts))
