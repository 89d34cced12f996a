"""Sales, product and order reports over the order-line extract.

Revenue rule shared by these reports: a line's revenue is
OrderQty x UnitPrice x (1 - UnitPriceDiscount), exact; exact repeated rows of
the extract count once (a re-export that differs in any column counts
separately); sums are rounded half away from zero to cents at the end.

Repeated rows are removed with a group-by over all columns, which Spark
combines map-side, so a row copied many times never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions import calendar, money
from martflow.operators.ranking import add_rank
from martflow.session import scratch_root
from martflow.sources.tables import read_table, write_table

ORDER_LINE_COLUMNS = [
    "SalesOrderID", "SalesOrderDetailID", "OrderDate", "DueDate", "ShipDate", "EmployeeID",
    "CustomerID", "SubTotal", "TaxAmt", "Freight", "TotalDue", "ProductID", "OrderQty",
    "UnitPrice", "UnitPriceDiscount", "LineTotal",
]


def distinct_lines(lines: DataFrame, multiplicity: str | None = None) -> DataFrame:
    """The distinct rows over the 16 order columns, NULL equal to NULL.

    With ``multiplicity`` set, each distinct row also carries how often it occurred.
    """
    if multiplicity:
        return lines.groupBy(*ORDER_LINE_COLUMNS).agg(F.count("*").alias(multiplicity))
    return lines.select(*ORDER_LINE_COLUMNS).distinct()


def revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their exact revenue in ``_rev``."""
    lines = distinct_lines(read_table(spark, root, "order_lines"))
    return lines.withColumn("_rev", money.line_revenue())


def cents(col: Column | str) -> Column:
    return money.to_cents(col, money.REPORT_CENTS_TYPE)


def category_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (ProductID, CategoryName) pairs reachable through products and subcategories."""
    prods = read_table(spark, root, "products").select("ProductID", "SubCategoryID")
    subs = read_table(spark, root, "product_subcategories").select("SubCategoryID", "CategoryID")
    cats = read_table(spark, root, "product_categories").select("CategoryID", "CategoryName")
    return (prods.join(subs, "SubCategoryID")
            .join(cats, "CategoryID")
            .select("ProductID", "CategoryName").distinct())


def subcategory_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (ProductID, SubCategoryName) pairs reachable through products."""
    prods = read_table(spark, root, "products").select("ProductID", "SubCategoryID")
    subs = read_table(spark, root, "product_subcategories").select("SubCategoryID",
                                                                  "SubCategoryName")
    return (prods.join(subs, "SubCategoryID")
            .select("ProductID", "SubCategoryName").distinct())


def lines_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line once per category name it reaches, or once with a NULL name."""
    reach = category_reach(spark, root)
    return revenue_lines(spark, root).join(reach, "ProductID", "left")


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenue per calendar month of order date."""
    lines = revenue_lines(spark, root)
    return lines.groupBy(calendar.year_number("OrderDate").alias("Year"),
                         calendar.month_number("OrderDate").alias("Month")).agg(
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        F.count("*").cast("bigint").alias("lines"),
        cents(F.sum("_rev")).alias("revenue"))


def running_revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with the running year-to-date total."""
    lines = revenue_lines(spark, root)
    monthly = lines.groupBy(calendar.year_number("OrderDate").alias("Year"),
                            calendar.month_number("OrderDate").alias("Month")).agg(
        F.sum("_rev").alias("_m"))
    ytd = Window.partitionBy("Year").orderBy("Month").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    return monthly.select("Year", "Month", cents("_m").alias("revenue"),
                          cents(F.sum("_m").over(ytd)).alias("ytd_revenue"))


def weekday_weekend_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per year by the order date's day type."""
    lines = revenue_lines(spark, root)
    return lines.groupBy(calendar.year_number("OrderDate").alias("Year"),
                         calendar.day_type("OrderDate").alias("DayType")).agg(
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        cents(F.sum("_rev")).alias("revenue"))


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Products by revenue with units and orders, densely ranked by revenue."""
    lines = revenue_lines(spark, root).where(F.col("ProductID").isNotNull())
    per_product = lines.groupBy("ProductID").agg(
        F.sum("OrderQty").cast("bigint").alias("units"),
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        F.sum("_rev").alias("_r"))
    ranked = add_rank(per_product, [F.desc("_r")], ["_r"], name="revenue_rank", dense=True)
    return ranked.select("ProductID", "units", "orders", cents("_r").alias("revenue"),
                         F.col("revenue_rank").cast("bigint"))


def gross_margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue against standard cost of the units sold, per product."""
    lines = revenue_lines(spark, root)
    per_product = lines.groupBy("ProductID").agg(
        F.sum("OrderQty").alias("_units"), F.sum("_rev").alias("_r"))
    costs = read_table(spark, root, "products").groupBy("ProductID").agg(
        F.min("StandardCost").alias("_cost_each"))
    joined = per_product.join(costs, "ProductID")
    cost = (F.col("_units").cast("decimal(20,0)") * F.col("_cost_each")).cast("decimal(32,2)")
    margin = F.col("_r") - cost
    return joined.select(
        "ProductID", F.col("_units").cast("bigint").alias("units"),
        cents("_r").alias("revenue"), cents(cost).alias("cost"), cents(margin).alias("margin"),
        F.when((F.col("_r") != 0) & cost.isNotNull(),
               margin.cast("double") / F.col("_r").cast("double")).alias("margin_pct"))


def revenue_by_category_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by category and quarter, with per-category subtotals and a grand total."""
    lines = revenue_lines(spark, root)
    reach = category_reach(spark, root)
    by_cat = lines.join(reach, "ProductID", "left")
    qy = calendar.quarter_year("OrderDate")
    cq = by_cat.groupBy("CategoryName", qy.alias("QuarterYear")).agg(
        F.count("*").alias("lines"), F.sum("_rev").alias("_r"))
    cat = by_cat.groupBy("CategoryName").agg(F.count("*").alias("lines"), F.sum("_rev").alias("_r"))
    total = lines.agg(F.count("*").alias("lines"), F.sum("_rev").alias("_r"))
    out = (cq.select(F.lit("category_quarter").alias("level"), "CategoryName", "QuarterYear",
                     "lines", "_r")
           .unionByName(cat.select(F.lit("category").alias("level"), "CategoryName",
                                   F.lit(None).cast("string").alias("QuarterYear"), "lines", "_r"))
           .unionByName(total.select(F.lit("all").alias("level"),
                                     F.lit(None).cast("string").alias("CategoryName"),
                                     F.lit(None).cast("string").alias("QuarterYear"),
                                     "lines", "_r")))
    return out.select("level", "CategoryName", "QuarterYear",
                      F.col("lines").cast("bigint"), cents("_r").alias("revenue"))


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each category's yearly revenue against the year before."""
    by_cat = lines_by_category(spark, root)
    yearly = by_cat.groupBy("CategoryName", calendar.year_number("OrderDate").alias("Year")).agg(
        F.sum("_rev").alias("_r"))
    prev = yearly.select(F.col("CategoryName").alias("_pc"), (F.col("Year") + 1).alias("_py"),
                         F.col("_r").alias("_pr"))
    joined = yearly.join(prev, F.col("CategoryName").eqNullSafe(F.col("_pc"))
                         & (F.col("Year") == F.col("_py")), "left")
    return joined.select(
        "CategoryName", "Year", cents("_r").alias("revenue"), cents("_pr").alias("prev_revenue"),
        F.when(F.col("_pr").isNotNull() & (F.col("_pr") != 0),
               F.col("_r").cast("double") / F.col("_pr").cast("double") - 1).alias("growth"))


def top_products_per_category(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The best-selling products by revenue in each category (ties at the cut kept)."""
    by_cat = lines_by_category(spark, root).where(F.col("CategoryName").isNotNull())
    per = by_cat.groupBy("CategoryName", "ProductID").agg(F.sum("_rev").alias("_r"))
    w = Window.partitionBy("CategoryName").orderBy(F.desc("_r"))
    ranked = per.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select(
        "CategoryName", "ProductID", cents("_r").alias("revenue"), "rank")


def discount_impact_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Gross value, revenue and discount given per product subcategory."""
    lines = revenue_lines(spark, root).withColumn("_gross", money.gross_value())
    reach = subcategory_reach(spark, root)
    by_sub = lines.join(reach, "ProductID", "left")
    agg = by_sub.groupBy("SubCategoryName").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count_if(F.col("UnitPriceDiscount") > 0).cast("bigint").alias("discounted_lines"),
        F.sum("_gross").alias("_g"), F.sum("_rev").alias("_r"))
    return agg.select("SubCategoryName", "lines", "discounted_lines", cents("_g").alias("gross"),
                      cents("_r").alias("revenue"),
                      cents(F.col("_g") - F.col("_r")).alias("discount_given"))


def _lines_with_employee(spark: SparkSession, root: str, how: str) -> DataFrame:
    emps = read_table(spark, root, "employees").select(
        "EmployeeID", "FullName", "Territory", "Country", "Group")
    return revenue_lines(spark, root).join(emps, "EmployeeID", how)


def territory_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by the selling employee's group, country and territory."""
    lines = _lines_with_employee(spark, root, "left")
    return lines.groupBy("Group", "Country", "Territory").agg(
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        cents(F.sum("_rev")).alias("revenue"))


def rep_sales_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sales representatives ranked by yearly revenue within their territory."""
    lines = _lines_with_employee(spark, root, "inner")
    per = lines.groupBy(calendar.year_number("OrderDate").alias("Year"), "Territory",
                        "EmployeeID").agg(F.max("FullName").alias("FullName"),
                                          F.sum("_rev").alias("_r"))
    w = Window.partitionBy("Year", "Territory").orderBy(F.desc("_r"))
    return per.select("Year", "Territory", "EmployeeID", "FullName", cents("_r").alias("revenue"),
                      F.rank().over(w).cast("bigint").alias("rank"))


def late_shipment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of distinct lines shipped after their due date."""
    lines = distinct_lines(read_table(spark, root, "order_lines"))
    judged = F.col("ShipDate").isNotNull() & F.col("DueDate").isNotNull()
    agg = lines.groupBy(calendar.year_number("OrderDate").alias("Year"),
                        calendar.month_number("OrderDate").alias("Month")).agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count_if(judged).cast("bigint").alias("judged"),
        F.count_if(judged & (F.col("ShipDate") > F.col("DueDate"))).cast("bigint").alias("late"))
    return agg.withColumn("late_share", F.when(F.col("judged") > 0,
                                               F.col("late") / F.col("judged")))


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have one distinct line, two, and so on."""
    lines = distinct_lines(read_table(spark, root, "order_lines"))
    sizes = lines.groupBy("SalesOrderID").agg(F.count("*").alias("lines_per_order"))
    dist = sizes.groupBy("lines_per_order").agg(F.count("*").alias("orders"))
    # One row per distinct order size: a handful of rows, so a global window is cheap here.
    total = F.sum("orders").over(Window.partitionBy())
    return dist.select(F.col("lines_per_order").cast("bigint"), F.col("orders").cast("bigint"),
                       (F.col("orders") / total).cast("double").alias("share"))


HEADER_FIELDS = ["OrderDate", "DueDate", "EmployeeID", "CustomerID", "SubTotal", "TaxAmt",
                 "Freight", "TotalDue"]


def order_header_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order: header amounts against the lines, and whether header fields agree."""
    versions = distinct_lines(read_table(spark, root, "order_lines"), multiplicity="_mult")

    def agrees(name: str) -> Column:
        c = F.col(name)
        return (F.count(c) == 0) | ((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)))

    consistent = agrees(HEADER_FIELDS[0])
    for name in HEADER_FIELDS[1:]:
        consistent = consistent & agrees(name)
    per = versions.groupBy("SalesOrderID").agg(
        F.sum("_mult").cast("bigint").alias("rows"),
        F.count("*").cast("bigint").alias("distinct_rows"),
        F.sum("LineTotal").cast("decimal(28,2)").alias("line_total"),
        consistent.alias("header_consistent"),
        *[F.min(c).alias(f"_h_{c}") for c in ["SubTotal", "TaxAmt", "Freight", "TotalDue"]])
    ok = F.col("header_consistent")
    return per.select(
        "SalesOrderID", "rows", "distinct_rows", "line_total", "header_consistent",
        F.when(ok, F.col("_h_SubTotal") == F.col("line_total")).alias("subtotal_ok"),
        F.when(ok, F.col("_h_TotalDue") == (F.col("_h_SubTotal") + F.col("_h_TaxAmt")
                                            + F.col("_h_Freight"))).alias("totaldue_ok"))


def dedupe_order_lines(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the distinct order lines as a table and return it."""
    path = out_path or scratch_root(spark, "dedupe_order_lines")
    write_table(distinct_lines(read_table(spark, root, "order_lines")), path)
    return spark.read.parquet(path)


def master_vs_lines_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per detail id in the master extract: same, changed or master_only against the lines."""
    def versions(table: str, master: int) -> DataFrame:
        return read_table(spark, root, table).select(*ORDER_LINE_COLUMNS, F.lit(master).alias("_m"), F.lit(1 - master).alias("_l"))

    found = (versions("order_master_lines", 1).unionByName(versions("order_lines", 0))
             .groupBy(*ORDER_LINE_COLUMNS).agg(F.max("_m").alias("_m"), F.max("_l").alias("_l")))
    counts = (found.groupBy("SalesOrderDetailID")
              .agg(F.sum("_m").alias("master_versions"), F.sum("_l").alias("line_versions"),
                   F.sum(F.col("_m") * F.col("_l")).alias("_both"))
              .where(F.col("master_versions") > 0))
    status = (F.when(F.col("line_versions") == 0, F.lit("master_only"))
              .when((F.col("line_versions") == F.col("master_versions")) & (F.col("_both") == F.col("line_versions")),
                    F.lit("same"))
              .otherwise(F.lit("changed")))
    return counts.select("SalesOrderDetailID", status.alias("status"), "master_versions", "line_versions")


def etl_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines, orders, delete-flagged lines and ETL date range per source system and task."""
    master = read_table(spark, root, "order_master_lines")
    return master.groupBy("SourceSystem", "ETL_Task_Name").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        F.count_if(F.col("ETL_Delete_Flag")).cast("bigint").alias("flagged"),
        F.min("ETL_Date").alias("first_etl_date"), F.max("ETL_Date").alias("last_etl_date"))


def product_pair_affinity(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence.

    A pair can only meet the threshold if both products do, so baskets are first
    cut to products bought in at least ``min_orders`` orders (the a-priori rule);
    only then are an order's remaining products paired.
    """
    baskets = (read_table(spark, root, "order_lines").where(F.col("ProductID").isNotNull())
               .select("SalesOrderID", "ProductID").distinct())
    n_orders = read_table(spark, root, "order_lines").select("SalesOrderID").distinct().count()
    product_orders = baskets.groupBy("ProductID").agg(F.count("*").alias("_po"))
    frequent = product_orders.where(F.col("_po") >= min_orders)
    kept = baskets.join(frequent.select("ProductID"), "ProductID", "left_semi")
    a = kept.select("SalesOrderID", F.col("ProductID").alias("product_a"))
    b = kept.select("SalesOrderID", F.col("ProductID").alias("product_b"))
    pairs = (a.join(b, "SalesOrderID").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    fa = frequent.select(F.col("ProductID").alias("product_a"), F.col("_po").alias("_pa"))
    fb = frequent.select(F.col("ProductID").alias("product_b"), F.col("_po").alias("_pb"))
    out = pairs.join(fa, "product_a").join(fb, "product_b")
    return out.select(
        "product_a", "product_b", F.col("orders_together").cast("bigint"),
        (F.col("orders_together") / F.lit(n_orders)).alias("support"),
        (F.col("orders_together") / F.col("_pa")).alias("confidence_ab"),
        (F.col("orders_together") / F.col("_pb")).alias("confidence_ba"))


def fact_grain_revenue(spark: SparkSession, root: str, target: DataFrame) -> DataFrame:
    """Revenue per category and month from the target, with its order lines recovered, beside the order lines' own.

    The target repeats a line for every vendor of its product and every repeated
    dimension row, so sums over its rows are too high.  A line counts once per category here.
    """
    line = ["SalesOrderDetailID", "OrderId", "OrderDate", "OrderQty", "UnitPrice", "UnitPriceDiscount", "ShipDate", "DueDate",
            "CustomerId", "ProductId"]
    recovered = target.select(*line, "CategoryName").distinct().withColumn("_rev", money.line_revenue())
    month = [F.col("CategoryName"), calendar.year_number("OrderDate").alias("Year"), calendar.month_number("OrderDate").alias("Month")]

    def side(lines: DataFrame, name: str, other: str) -> DataFrame:
        none = F.lit(0)
        return lines.groupBy(*month).agg(F.count("*").alias(f"{name}_lines"), F.sum("_rev").alias(f"{name}_revenue")).withColumns(
            {f"{other}_lines": none, f"{other}_revenue": none})

    both = side(recovered, "target", "report").unionByName(side(lines_by_category(spark, root), "report", "target"))
    sums = both.groupBy("CategoryName", "Year", "Month").agg(
        F.sum("target_lines").alias("target_lines"), cents(F.sum("target_revenue")).alias("target_revenue"),
        F.sum("report_lines").alias("report_lines"), cents(F.sum("report_revenue")).alias("report_revenue"))
    return sums.withColumn("difference", (F.col("report_revenue") - F.col("target_revenue")).cast(money.REPORT_CENTS_TYPE))


def open_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per day: order lines not shipped yet, how many of them are overdue, and their value.

    Each line adds to the day it opens and takes off the day it ships, so days are summed
    up from changes and no line is repeated for every day it is open.
    """
    lines = revenue_lines(spark, root)
    lasting = lines.where(F.col("ShipDate").isNull() | (F.col("ShipDate") > F.col("OrderDate")))
    late_from = F.greatest(F.date_add("DueDate", 1), F.col("OrderDate"))
    overdue = F.col("DueDate").isNotNull() & (F.col("ShipDate").isNull() | (late_from < F.col("ShipDate")))

    def change(day: Column, n: int, late: int) -> Column:
        return F.struct(day.alias("day"), F.lit(n).alias("n"), F.lit(late).alias("late"), (F.lit(n) * F.col("_rev")).alias("value"))

    late = F.when(overdue, F.array(change(late_from, 0, 1), change(F.col("ShipDate"), 0, -1)))
    events = F.concat(F.array(change(F.col("OrderDate"), 1, 0), change(F.col("ShipDate"), -1, 0)), F.coalesce(late, F.array()))
    changes = lasting.select(F.inline(events)).where("day IS NOT NULL")
    span = lines.agg(F.min("OrderDate").alias("a"), F.greatest(F.max("OrderDate"), F.max("ShipDate")).alias("b"))
    days = span.where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    # One row per calendar day, so the running totals below fit one task.
    daily = days.join(changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "late", "value")]), "day", "left")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(upto), F.lit(0))

    return daily.select("day", total("n").cast("bigint").alias("open_lines"), total("late").cast("bigint").alias("overdue_lines"),
                        cents(total("value")).alias("open_value"))
