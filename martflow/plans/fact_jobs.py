"""Jobs that build the sales fact or check how order lines become fact rows.

Each job takes the session and the folder holding the warehouse tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import calendar, labels, money, quality
from martflow.functions.signature import row_hash, row_signature
from martflow.operators.fact import allocate_per_order, product_vendor_dimension
from martflow.plans.inputs import fact_from_tables, fact_inputs
from martflow.schemas import BUSINESS_NAMES
from martflow.session import scratch_root
from martflow.sources.tables import read_table, write_table

# Date against which the validation jobs judge order dates.
VALIDATION_TODAY = "2025-07-01"


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact as a lazy plan (for jobs that aggregate it further)."""
    return fact_from_tables(fact_inputs(spark, root))


def build_sales_fact(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build and write the sales fact (SalesOrderDetailID and the 41 business columns)."""
    path = out_path or scratch_root(spark, "sales_fact")
    write_table(sales_fact(spark, root), path)
    return spark.read.parquet(path)


def allocate_tax_freight(spark: SparkSession, root: str) -> DataFrame:
    """Each order's tax and freight split equally over its lines, with line and order totals."""
    lines = read_table(spark, root, "order_lines").withColumn(
        "_value", money.order_value("OrderQty", "UnitPrice", "UnitPriceDiscount"))
    rows = allocate_per_order(lines, "SalesOrderID", "TaxAmt", "Freight", "_value",
                              count_col="ProductID")
    return rows.select(
        "SalesOrderID", "SalesOrderDetailID",
        money.to_cents("_value").alias("OrderValue"),
        money.to_cents("_tax8").alias("TaxAmount"),
        money.to_cents("_freight8").alias("FreightAmount"),
        money.to_cents("_ext8").alias("ExtendedAmount"),
        money.to_cents("_subtotal8").alias("SubTotal"))


def order_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The fact's calendar labels for every distinct order date."""
    dates = read_table(spark, root, "order_lines").select("OrderDate").distinct()
    return dates.select("OrderDate", *[c.alias(n) for n, c in
                                       calendar.calendar_columns("OrderDate").items()])


def shipment_status(spark: SparkSession, root: str) -> DataFrame:
    """Early / Normal / Late against the due date, and days from order to shipment."""
    lines = read_table(spark, root, "order_lines")
    return lines.select(
        "SalesOrderID", "SalesOrderDetailID",
        calendar.delivery_tat("OrderDate", "ShipDate").alias("DeliveryTAT"),
        labels.shipment_status("ShipDate", "DueDate").alias("ShipmentStatus"))


def validate_dates(spark: SparkSession, root: str, today: str = VALIDATION_TODAY) -> DataFrame:
    """Each line with the messages of the date rules it breaks ('' when valid)."""
    lines = read_table(spark, root, "order_lines")
    return lines.select("SalesOrderID", "SalesOrderDetailID",
                        quality.validation_results(today).alias("ValidationResults"))


def date_rule_report(rows: DataFrame, today: str | None) -> DataFrame:
    """Violations per date rule over ``rows``: always one row per rule, zeros included."""
    conds = quality.rule_conditions(today)
    counts = rows.agg(*[F.count_if(c).alias(name) for name, c in conds.items()])
    return counts.unpivot([], list(conds), "rule_name", "violations").select(
        "rule_name", F.col("violations").cast("bigint"))


def validation_report(spark: SparkSession, root: str, today: str = VALIDATION_TODAY) -> DataFrame:
    """Order lines breaking each date rule, as a report rather than a blocking check."""
    return date_rule_report(read_table(spark, root, "order_lines"), today)


def with_row_hash(fact: DataFrame) -> DataFrame:
    """Add the signature and EDH_ROW_HASH_NBR computed over the business columns."""
    sig = row_signature(fact.schema, BUSINESS_NAMES)
    return fact.withColumn("signature", sig).withColumn("EDH_ROW_HASH_NBR",
                                                        row_hash(F.col("signature")))


def row_signature_hash(spark: SparkSession, root: str) -> DataFrame:
    """Signature and integer hash of every fact row."""
    fact = with_row_hash(sales_fact(spark, root))
    return fact.select("SalesOrderDetailID", "VendorID", "signature", "EDH_ROW_HASH_NBR")


def _product_stage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per product id: the first join stage it fails ('product' ... 'vendor'), NULL if none."""
    prods = tables["products"].select("ProductID", "SubCategoryID")
    subs = (tables["product_subcategories"].select("SubCategoryID", "CategoryID")
            .withColumn("_sub_hit", F.lit(True)))
    cats = (tables["product_categories"].select("CategoryID").distinct()
            .withColumn("_cat_hit", F.lit(True)))
    reach = (prods.join(subs, "SubCategoryID", "left")
             .join(cats, "CategoryID", "left")
             .groupBy("ProductID")
             .agg(F.max(F.coalesce(F.col("_sub_hit"), F.lit(False))).alias("_sub"),
                  F.max(F.coalesce(F.col("_cat_hit"), F.lit(False))).alias("_cat")))
    vendors = tables["vendor_accounts"].select("VendorID").distinct()
    vended = (tables["vendor_product"].select("ProductID", "VendorID")
              .join(vendors, "VendorID", "left_semi")
              .select("ProductID").distinct().withColumn("_vend", F.lit(True)))
    stage = (F.when(~F.col("_sub"), F.lit("subcategory"))
             .when(~F.col("_cat"), F.lit("category"))
             .when(F.col("_vend").isNull(), F.lit("vendor")))
    return reach.join(vended, "ProductID", "left").select("ProductID", stage.alias("stage"))


DROP_REASONS = ["customer", "product", "subcategory", "category", "vendor"]


def lines_dropped_by_joins(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that never reach the fact, counted by the first join they fail."""
    tables = fact_inputs(spark, root)
    custs = tables["customers"].select("CustomerID").distinct().withColumn("_cust", F.lit(True))
    stage = _product_stage(tables).withColumn("_prod", F.lit(True))
    lines = (tables["order_lines"].select("CustomerID", "ProductID")
             .join(custs, "CustomerID", "left")
             .join(stage, "ProductID", "left"))
    reason = (F.when(F.col("_cust").isNull(), F.lit("customer"))
              .when(F.col("_prod").isNull(), F.lit("product"))
              .otherwise(F.col("stage")))
    counts = (lines.select(reason.alias("reason")).where(F.col("reason").isNotNull())
              .groupBy("reason").count())
    reasons = spark.createDataFrame([(r,) for r in DROP_REASONS], "reason string")
    return (reasons.join(F.broadcast(counts), "reason", "left")
            .select("reason", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("lines")))


def vendor_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """How many fact rows each order line turns into, and how many lines do so."""
    tables = fact_inputs(spark, root)
    pv = product_vendor_dimension(tables["products"], tables["product_subcategories"],
                                  tables["product_categories"], tables["vendor_product"],
                                  tables["vendor_accounts"])
    per_product = pv.groupBy(F.col("ProductId").alias("ProductID")).agg(
        F.count("*").alias("_pv"))
    per_customer = tables["customers"].groupBy("CustomerID").agg(F.count("*").alias("_cm"))
    lines = (tables["order_lines"].select("CustomerID", "ProductID")
             .join(per_customer, "CustomerID", "left")
             .join(per_product, "ProductID", "left"))
    k = (F.coalesce(F.col("_cm"), F.lit(0)) * F.coalesce(F.col("_pv"), F.lit(0))).cast("bigint")
    return (lines.groupBy(k.alias("fact_rows_per_line"))
            .agg(F.count("*").cast("bigint").alias("lines")))


def allocation_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: stored tax and freight shares summed, minus the order's header values."""
    fact = fact_from_tables(fact_inputs(spark, root), carry=("TaxAmt", "Freight"))

    def residual(share: str, header: str):
        consistent = ((F.count(header) == F.count("*"))
                      & (F.min(header) == F.max(header)))
        return F.when(consistent, F.sum(share) - F.min(header)).cast("decimal(28,2)")

    return fact.groupBy("OrderId").agg(
        F.count("*").cast("bigint").alias("fact_rows"),
        residual("TaxAmount", "TaxAmt").alias("tax_residual"),
        residual("FreightAmount", "Freight").alias("freight_residual"))


def vendor_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Sales value flowing through vendors of each credit rating, active and inactive."""
    fact = sales_fact(spark, root)
    return fact.groupBy("VendorCreditRating", "VendorActiveFlag").agg(
        F.countDistinct("VendorID").cast("bigint").alias("vendors"),
        F.count("*").cast("bigint").alias("fact_rows"),
        F.sum("OrderValue").cast("decimal(38,2)").alias("order_value"))


def vendor_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's early, on-time, late and unknown fact rows, and mean days to ship."""
    fact = sales_fact(spark, root)
    status = F.col("ShipmentStatus")
    return fact.groupBy("VendorID").agg(
        F.max("VendorName").alias("VendorName"),
        F.count("*").cast("bigint").alias("fact_rows"),
        F.count_if(status == "Early").cast("bigint").alias("early"),
        F.count_if(status == "Normal").cast("bigint").alias("normal"),
        F.count_if(status == "Late").cast("bigint").alias("late"),
        F.count_if(status.isNull()).cast("bigint").alias("unknown"),
        F.avg("DeliveryTAT").cast("double").alias("avg_delivery_tat"))


def products_without_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Products no known vendor supplies, with how many order lines named them."""
    tables = fact_inputs(spark, root)
    vendors = tables["vendor_accounts"].select("VendorID").distinct()
    supplied = (tables["vendor_product"].select("ProductID", "VendorID")
                .join(vendors, "VendorID", "left_semi").select("ProductID"))
    orphans = (tables["products"].select("ProductID").distinct()
               .join(supplied, "ProductID", "left_anti"))
    sold = tables["order_lines"].groupBy("ProductID").agg(F.count("*").alias("_n"))
    return (orphans.join(sold, "ProductID", "left")
            .select("ProductID", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
                    .alias("lines_sold")))
