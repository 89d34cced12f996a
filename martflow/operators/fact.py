"""The sales fact: order lines x customer x product x category x vendor.

Grain: one row per order line per vendor of its product.  All joins are inner
equi-joins, so a NULL or unmatched key drops the line and repeated dimension
rows multiply it.

Plan shape.  The product side (products, subcategories, categories, the
product-vendor bridge and vendors) is joined first: it is dimension-sized,
so the fact-sized order lines meet only two joins (customer and
product-vendor), each a broadcast when the side is proven small and a shuffle
join otherwise.  Tax and freight are split equally over an order's fact rows;
the order-level numbers (row count and SubTotal) come from the order lines and
two small multiplicity tables, aggregated per order with map-side combining,
and are joined back on the order id.  So the fact-sized joins run once, and
one hot order never lands whole in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import calendar, labels, money
from martflow.schemas import BUSINESS_COLUMNS


def product_vendor_dimension(products: DataFrame, subcategories: DataFrame,
                             categories: DataFrame, vendor_product: DataFrame,
                             vendors: DataFrame) -> DataFrame:
    """Products with subcategory, category and each of their vendors (one row per pair)."""
    subcats = (
        subcategories.select("SubCategoryID", "CategoryID", "SubCategoryName"))
    cats = categories.select("CategoryID", "CategoryName")
    vend = (vendors.select(
        "VendorID", "VendorName",
        F.col("AccountNumber").alias("VendorAccountNumber"),
        F.col("CreditRating").alias("VendorCreditRating"),
        F.col("ActiveFlag").alias("VendorActiveFlag")))
    prods = products.select(
        F.col("ProductID").alias("ProductId"), "ProductName", "ModelName", "MakeFlag",
        "StandardCost", "ListPrice", "SubCategoryID")
    bridge = vendor_product.select(F.col("ProductID").alias("ProductId"), "VendorID")
    return (prods
            .join(subcats, "SubCategoryID")
            .join(cats, "CategoryID")
            .join(bridge, "ProductId")
            .join(vend, "VendorID")
            .drop("SubCategoryID", "CategoryID"))


def join_fact_rows(lines: DataFrame, customers: DataFrame, product_vendor: DataFrame) -> DataFrame:
    """Order lines joined to customer names and the product-vendor dimension."""
    cust = (customers.select(
        F.col("CustomerID").alias("CustomerId"), F.col("FullName").alias("CustomerName")))
    l = lines.select(
        F.col("SalesOrderID").alias("OrderId"), "SalesOrderDetailID", "OrderDate", "OrderQty",
        "UnitPrice", "UnitPriceDiscount", "ShipDate", "DueDate",
        F.col("CustomerID").alias("CustomerId"), F.col("ProductID").alias("ProductId"),
        "TaxAmt", "Freight")
    return (l.join(cust, "CustomerId")
            .join(product_vendor, "ProductId"))


def allocate_per_order(rows: DataFrame, order_col: str, tax_col: str, freight_col: str,
                       value_col: str, count_col: str | None = None) -> DataFrame:
    """Add TaxAmount, FreightAmount, ExtendedAmount (scale 8) and SubTotal per order.

    n is the number of rows of the order (or of rows whose ``count_col`` is not
    NULL).  Each row gets tax / n and freight / n rounded to eight places;
    ExtendedAmount adds them to the row value; SubTotal sums ExtendedAmount over
    the order, skipping NULLs.  The order numbers are computed from groups of
    equal (order, tax, freight), which Spark pre-aggregates before the shuffle.
    """
    counted = F.col(count_col) if count_col else F.lit(1)
    groups = (rows.groupBy(order_col, tax_col, freight_col)
              .agg(F.count(counted).alias("_c"),
                   F.count(value_col).alias("_cv"),
                   F.sum(value_col).alias("_s")))
    totals = _totals_from_groups(groups, order_col, tax_col, freight_col)
    return with_shares(rows, totals, order_col, tax_col, freight_col, value_col)


def derive_fact_columns(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Calendar, shipment and money columns, then the stored column types.

    ``carry`` names extra input columns (such as the order's TaxAmt) to keep
    after the business columns, for reports that check the fact against them.
    """
    d = F.col("OrderDate")
    derived = {
        **calendar.calendar_columns(d),
        "DeliveryTAT": calendar.delivery_tat("OrderDate", "ShipDate"),
        "ShipmentStatus": labels.shipment_status("ShipDate", "DueDate"),
        "ProductType": labels.product_type("MakeFlag"),
        "OrderValue": money.to_cents("_value"),
        "TaxAmount": money.to_cents("_tax8"),
        "FreightAmount": money.to_cents("_freight8"),
        "ExtendedAmount": money.to_cents("_ext8"),
        "SubTotal": money.to_cents("_subtotal8"),
    }
    out = rows.withColumns(derived)
    typed = [F.col(name).cast(dtype).alias(name) for name, dtype in BUSINESS_COLUMNS]
    return out.select(F.col("SalesOrderDetailID").cast("bigint"), *typed, *carry)


def order_totals(lines: DataFrame, customers: DataFrame, product_vendor: DataFrame) -> DataFrame:
    """Per order: its fact-row count ``_n`` and the sum of its rows' ExtendedAmount ``_subtotal8``.

    Computed from the order lines and two multiplicity tables (fact rows per
    customer id and per product id), so the fact-sized joins run only once, in
    :func:`join_fact_rows`.  A line yields customer-count x product-count fact
    rows, all with the line's value, tax and freight.
    """
    per_product = product_vendor.groupBy("ProductId").agg(F.count("*").alias("_pm"))
    per_customer = customers.groupBy(F.col("CustomerID").alias("CustomerId")).agg(
        F.count("*").alias("_cm"))
    value = money.order_value("OrderQty", "UnitPrice", "UnitPriceDiscount")
    l = lines.select(F.col("SalesOrderID").alias("OrderId"), F.col("CustomerID").alias("CustomerId"),
                     F.col("ProductID").alias("ProductId"), "TaxAmt", "Freight",
                     value.alias("_value"))
    fan = F.col("_pm").cast("decimal(20,0)")
    by_customer = (l.join(per_product, "ProductId")
                   .groupBy("OrderId", "CustomerId", "TaxAmt", "Freight")
                   .agg(F.sum("_pm").alias("_k"),
                        F.sum(F.when(F.col("_value").isNotNull(), F.col("_pm"))).alias("_kv"),
                        F.sum(fan * F.col("_value")).cast("decimal(38,4)").alias("_ks")))
    cm = F.col("_cm")
    groups = (by_customer.join(per_customer, "CustomerId")
              .groupBy("OrderId", "TaxAmt", "Freight")
              .agg(F.sum(F.col("_k") * cm).alias("_c"),
                   F.sum(F.col("_kv") * cm).alias("_cv"),
                   F.sum(F.col("_ks") * cm.cast("decimal(20,0)")).cast("decimal(38,4)").alias("_s")))
    return _totals_from_groups(groups, "OrderId", "TaxAmt", "Freight")


def _totals_from_groups(groups: DataFrame, order_col: str, tax_col: str,
                        freight_col: str) -> DataFrame:
    """Order totals from groups of equal (order, tax, freight) with row count ``_c``,
    rows with a value ``_cv`` and value sum ``_s``."""
    per_order = Window.partitionBy(order_col)
    groups = groups.withColumn("_n", F.sum("_c").over(per_order))
    tax_share = money.equal_share(F.col(tax_col), F.col("_n"))
    freight_share = money.equal_share(F.col(freight_col), F.col("_n"))
    # Casts keep every intermediate within 38 digits so Spark never trims the scale below 8.
    shares_of_group = (F.col("_cv").cast("decimal(11,0)")
                       * (tax_share + freight_share).cast("decimal(26,8)")).cast("decimal(30,8)")
    part = F.when(tax_share.isNotNull() & freight_share.isNotNull() & (F.col("_cv") > 0),
                  (F.col("_s").cast(money.LINE_VALUE_TYPE) + shares_of_group)
                  .cast(money.EXTENDED_TYPE))
    return (groups.groupBy(order_col)
            .agg(F.max("_n").alias("_n"), F.sum(part).alias("_subtotal8")))


def with_shares(rows: DataFrame, totals: DataFrame, order_col: str, tax_col: str,
                freight_col: str, value_col: str) -> DataFrame:
    """Join order totals back and add each row's tax and freight share and extended amount."""
    out = rows.join(totals, order_col)
    tax8 = money.equal_share(F.col(tax_col), F.col("_n"))
    freight8 = money.equal_share(F.col(freight_col), F.col("_n"))
    return (out.withColumn("_tax8", tax8)
            .withColumn("_freight8", freight8)
            .withColumn("_ext8", money.extended_amount(F.col(value_col), F.col("_tax8"),
                                                       F.col("_freight8"))))


def build_sales_fact(lines: DataFrame, customers: DataFrame, products: DataFrame,
                     subcategories: DataFrame, categories: DataFrame,
                     vendor_product: DataFrame, vendors: DataFrame,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """SalesOrderDetailID plus the fact's 41 business columns, one row per line per vendor."""
    pv = product_vendor_dimension(products, subcategories, categories, vendor_product, vendors)
    rows = join_fact_rows(lines, customers, pv)
    rows = rows.withColumn("_value", money.order_value("OrderQty", "UnitPrice",
                                                       "UnitPriceDiscount"))
    totals = order_totals(lines, customers, pv)
    rows = with_shares(rows, totals, "OrderId", "TaxAmt", "Freight", "_value")
    return derive_fact_columns(rows, carry)
