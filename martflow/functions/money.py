"""Exact decimal arithmetic for line values and allocated tax and freight.

Every amount stays a decimal until it is stored.  Intermediate precisions are
chosen so Spark never has to drop scale: an unconstrained sum of a decimal
quotient would fall back to six places and change results.  Money is rounded
half away from zero to cents only when stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale at which an order's tax and freight are split over its rows.
SHARE_SCALE = 8
SHARE_TYPE = "decimal(28,8)"
LINE_VALUE_TYPE = "decimal(30,4)"
EXTENDED_TYPE = "decimal(35,8)"
CENTS_TYPE = "decimal(18,2)"
REPORT_CENTS_TYPE = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def order_value(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """qty x (price - price x discount), exact.  The discount is a fraction."""
    q = _c(qty).cast("decimal(20,0)")
    p = _c(price)
    return (q * (p - p * _c(discount))).cast(LINE_VALUE_TYPE)


def line_revenue(qty: Column | str = "OrderQty", price: Column | str = "UnitPrice",
                 discount: Column | str = "UnitPriceDiscount") -> Column:
    """A line's revenue, qty x price x (1 - discount), exact at four places."""
    q = _c(qty).cast("decimal(20,0)")
    return (q * _c(price) * (F.lit(1) - _c(discount))).cast(LINE_VALUE_TYPE)


def gross_value(qty: Column | str = "OrderQty", price: Column | str = "UnitPrice") -> Column:
    return (_c(qty).cast("decimal(20,0)") * _c(price)).cast(LINE_VALUE_TYPE)


def equal_share(amount: Column | str, n: Column | str) -> Column:
    """amount / n rounded half away from zero to eight places; NULL when n is 0 or NULL."""
    n_col = _c(n)
    quotient = _c(amount) / F.when(n_col > 0, n_col).cast("decimal(20,0)")
    return F.round(quotient, SHARE_SCALE).cast(SHARE_TYPE)


def extended_amount(value: Column | str, tax: Column | str, freight: Column | str) -> Column:
    """Line value plus both shares, added before any rounding to cents."""
    return (_c(value) + _c(tax) + _c(freight)).cast(EXTENDED_TYPE)


def to_cents(amount: Column | str, type_name: str = CENTS_TYPE) -> Column:
    """Round half away from zero to two places and store as ``type_name``."""
    return F.round(_c(amount), 2).cast(type_name)


def exact_sum(amount: Column | str) -> Column:
    """Sum that keeps the input scale (Spark widens precision by ten digits)."""
    return F.sum(_c(amount))
