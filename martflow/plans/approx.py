"""Cheap, bounded-error answers for questions whose exact form is costly at scale.

* Distinct customers per month use HyperLogLog++ sketches (relative standard
  deviation 1 %): each task keeps a fixed-size sketch, so the shuffle is tiny
  whatever the number of customers.
* Order-value percentiles use Spark's quantile summaries (relative rank error
  1/accuracy), merged map-side.
* Heavy-hitter products are counted exactly: a per-product count combines
  map-side into one row per product, which is already the smallest possible
  shuffle, so there is nothing to gain from a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import calendar
from martflow.plans.sales_reports import revenue_lines
from martflow.sources.tables import read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per month (within a few percent)."""
    lines = read_table(spark, root, "order_lines")
    return lines.groupBy(calendar.year_number("OrderDate").alias("Year"),
                         calendar.month_number("OrderDate").alias("Month")).agg(
        F.approx_count_distinct("CustomerID", rsd=DISTINCT_RSD).cast("double")
        .alias("customers_est"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per year of the order's first date."""
    orders = revenue_lines(spark, root).groupBy("SalesOrderID").agg(
        F.sum("_rev").alias("_value"), F.min("OrderDate").alias("_first"))
    q = F.percentile_approx(F.col("_value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_year = orders.groupBy(calendar.year_number("_first").alias("Year")).agg(q.alias("_q"))
    return per_year.select("Year", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                           F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, with their share."""
    lines = read_table(spark, root, "order_lines")
    total = lines.count()
    counts = lines.where(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count("*").alias("_n"))
    share = F.col("_n") / F.lit(float(total))
    return counts.where(share >= min_share).select("ProductID", share.alias("est_share"))
