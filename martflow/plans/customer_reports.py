"""Customer behaviour reports: purchase summaries, RFM scores, cohorts, concentration.

Revenue follows the shared rule of the sales reports (exact line revenue over
distinct order lines, rounded to cents at the end).  Customer 1 and a few other
house accounts hold a large share of all lines, so per-customer numbers come
from aggregations that Spark combines map-side, and global rankings use range
partitioning rather than a single-task window.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators.ranking import add_rank, add_running_totals
from martflow.plans.sales_reports import category_reach, cents, revenue_lines
from martflow.sources.tables import read_table

# Reference date for recency in the RFM scores.
RFM_AS_OF = "2026-01-01"


def _customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return revenue_lines(spark, root).where(F.col("CustomerID").isNotNull())


def _per_customer(spark: SparkSession, root: str) -> DataFrame:
    return _customer_lines(spark, root).groupBy("CustomerID").agg(
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
        F.sum("_rev").alias("_r"))


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, first and last order date, revenue and average order revenue per customer."""
    names = (read_table(spark, root, "customers").groupBy("CustomerID")
             .agg(F.min("FullName").alias("customer_name")))
    per = _per_customer(spark, root).join(names, "CustomerID", "left")
    return per.select("CustomerID", "customer_name", "orders", "first_order_date",
                      "last_order_date", cents("_r").alias("revenue"),
                      (F.col("_r").cast("double") / F.col("orders")).alias("avg_order_revenue"))


def customer_rfm_segments(spark: SparkSession, root: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores in five bands each (5 best)."""
    per = _per_customer(spark, root).select(
        "CustomerID",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date")).cast("bigint")
        .alias("recency_days"),
        F.col("orders").alias("frequency"), "_r")
    n = per.count()
    ranked = add_rank(per, [F.asc("recency_days")], ["recency_days"], name="_rr")
    ranked = add_rank(ranked, [F.desc("frequency")], ["frequency"], name="_fr")
    ranked = add_rank(ranked, [F.desc("_r")], ["_r"], name="_mr")

    def score(rank_col: str):
        return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(n))).cast("bigint")

    return ranked.select("CustomerID", "recency_days", "frequency", cents("_r").alias("monetary"),
                         score("_rr").alias("r_score"), score("_fr").alias("f_score"),
                         score("_mr").alias("m_score"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-order month: cohort size and customers active in each later month."""
    lines = read_table(spark, root, "order_lines").where(F.col("CustomerID").isNotNull())
    active = lines.select("CustomerID", F.trunc("OrderDate", "month").alias("_m")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("_m").alias("_cohort"))
    joined = active.join(first, "CustomerID")
    since = (F.months_between(F.col("_m"), F.col("_cohort"))).cast("bigint")
    cells = joined.groupBy(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"),
                           since.alias("months_since")).agg(
        F.count("*").cast("bigint").alias("active_customers"))
    sizes = first.groupBy(F.date_format("_cohort", "yyyy-MM").alias("cohort_month")).agg(
        F.count("*").cast("bigint").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers")


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per year: buying customers and those with two or more orders."""
    lines = read_table(spark, root, "order_lines").where(F.col("CustomerID").isNotNull())
    per = (lines.select(F.year("OrderDate").cast("bigint").alias("Year"), "CustomerID",
                        "SalesOrderID").distinct()
           .groupBy("Year", "CustomerID").agg(F.count("*").alias("_orders")))
    agg = per.groupBy("Year").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if(F.col("_orders") >= 2).cast("bigint").alias("repeat_customers"))
    return agg.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by revenue with their cumulative share of all revenue."""
    per = _customer_lines(spark, root).groupBy("CustomerID").agg(F.sum("_rev").alias("_r"))
    total = per.agg(F.sum("_r")).first()[0]
    ranked = add_running_totals(per, [F.desc("_r"), F.asc("CustomerID")],
                                sums={"_cum": F.col("_r")}, position="revenue_rank")
    share = (F.col("_cum").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return ranked.select("CustomerID", cents("_r").alias("revenue"),
                         F.col("revenue_rank").cast("bigint"),
                         share.cast("double").alias("cum_share"))


def customer_first_purchase_mix(spark: SparkSession, root: str) -> DataFrame:
    """Categories bought in customers' first orders: customers and orders per category."""
    lines = revenue_lines(spark, root).where(F.col("CustomerID").isNotNull())
    firsts = lines.groupBy("CustomerID").agg(
        F.min(F.struct("OrderDate", "SalesOrderID")).getField("SalesOrderID").alias("SalesOrderID"))
    first_lines = lines.join(firsts, ["CustomerID", "SalesOrderID"], "left_semi")
    reach = category_reach(spark, root)
    with_cat = first_lines.join(reach, "ProductID", "left")
    return with_cat.groupBy("CategoryName").agg(
        F.countDistinct("CustomerID").cast("bigint").alias("customers"),
        F.countDistinct("SalesOrderID").cast("bigint").alias("orders"))


@F.pandas_udf(T.StringType())
def normalized_name(text: pd.Series) -> pd.Series:
    """NFC form, trimmed, white-space runs collapsed to one space, lower case."""
    return text.map(lambda s: None if s is None else
                    " ".join(unicodedata.normalize("NFC", s).split()).lower())


def customer_name_quality(spark: SparkSession, root: str) -> DataFrame:
    """Whether each customer's full name agrees with first and last name."""
    cust = read_table(spark, root, "customers")
    joined = F.concat(F.col("FirstName"), F.lit(" "), F.col("LastName"))
    any_null = (F.col("FirstName").isNull() | F.col("LastName").isNull()
                | F.col("FullName").isNull())
    return cust.select(
        "CustomerID",
        F.when(~any_null, F.col("FullName") == joined).alias("exact_match"),
        F.when(~any_null, normalized_name(F.col("FullName")) == normalized_name(joined))
        .alias("normalized_match"))


def customer_orders(lines: DataFrame) -> DataFrame:
    """Each customer's orders with their date and ``_at``, their place among all orders by customer, date and id.

    A customer's next order is the one at the next place, so a customer with very many orders needs no task of its own.
    """
    orders = lines.groupBy("CustomerID", "SalesOrderID").agg(F.min("OrderDate").alias("_date"))
    return add_running_totals(orders, [F.asc("CustomerID"), F.asc("_date"), F.asc("SalesOrderID")], position="_at")


def order_steps(orders: DataFrame) -> DataFrame:
    """Every order that the same customer followed by another: its place ``_at`` and the ``_days`` to the next."""
    later = orders.select((F.col("_at") - 1).alias("_at"), F.col("CustomerID").alias("_same"), F.col("_date").alias("_next"))
    return (orders.join(later, "_at").where(F.col("CustomerID") == F.col("_same"))
            .select("_at", "CustomerID", F.datediff("_next", "_date").alias("_days")))


def next_category_purchased(spark: SparkSession, root: str) -> DataFrame:
    """For each category in an order, the categories in the same customer's next order."""
    lines = read_table(spark, root, "order_lines").where(F.col("CustomerID").isNotNull())
    orders = customer_orders(lines)
    bought = lines.select("CustomerID", "SalesOrderID", "ProductID").distinct().join(category_reach(spark, root), "ProductID")
    held = (bought.select("CustomerID", "SalesOrderID", "CategoryName").distinct()
            .join(orders, ["CustomerID", "SalesOrderID"]).select("_at", "CategoryName"))
    first = order_steps(orders).join(held.withColumnRenamed("CategoryName", "from_category"), "_at")
    second = held.select((F.col("_at") - 1).alias("_at"), F.col("CategoryName").alias("to_category"))
    pairs = first.join(second, "_at").groupBy("from_category", "to_category").agg(
        F.count("*").alias("steps"), F.countDistinct("CustomerID").alias("customers"), F.avg("_days").alias("avg_days"))
    totals = first.groupBy("from_category").agg(F.count("*").alias("_all"))
    return pairs.join(totals, "from_category").select(
        "from_category", "to_category", "steps", "customers", (F.col("steps") / F.col("_all")).alias("share"), "avg_days")


def return_after_late_first_order(spark: SparkSession, root: str, first_until: str = "2025-01-01") -> DataFrame:
    """Whether new customers come back, by how their first order shipped.

    Customers whose first order is later than ``first_until`` haven't had a year to return and don't count.
    """
    lines = read_table(spark, root, "order_lines").where(F.col("CustomerID").isNotNull())
    orders = customer_orders(lines)
    first = (orders.groupBy("CustomerID").agg(F.min_by(F.struct("SalesOrderID", "_date", "_at"), "_at").alias("_o"))
             .select("CustomerID", "_o.*").where(F.col("_date") <= F.lit(first_until).cast("date")))
    late = F.coalesce(F.col("ShipDate") > F.col("DueDate"), F.lit(False))
    unknown = F.col("ShipDate").isNull() | F.col("DueDate").isNull()
    shipment = (F.when(F.max(late), "Late").when(F.max(unknown), "Unknown").otherwise("On time"))
    shipped = lines.groupBy("CustomerID", "SalesOrderID").agg(shipment.alias("shipment"))
    back = first.join(shipped, ["CustomerID", "SalesOrderID"]).join(order_steps(orders).select("_at", "_days"), "_at", "left")
    year = F.col("_days") <= 365
    return back.groupBy(F.year("_date").cast("bigint").alias("Year"), "shipment").agg(
        F.count("*").alias("customers"), F.count_if(F.col("_days") <= 90).alias("returned_90"), F.count_if(year).alias("returned_365"),
        (F.count_if(year) / F.count("*")).alias("return_rate"), F.avg(F.when(year, F.col("_days"))).alias("avg_days"))
