"""Reports over the warehouse's statement history.

The history is one row per SQL statement (query_id unique).  One service user
runs most statements, so nothing here groups or windows by user alone: run
detection and late-row detection order the whole history with range
partitioning and stitch partitions together from one-row-per-partition tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import calendar
from martflow.functions.failures import failure_codes, failure_message
from martflow.operators.ranking import add_prior_max, add_running_totals
from martflow.sources.tables import read_table

# Zone in which run and audit times are reported.
REPORTING_ZONE = "Asia/Kolkata"
# The service account whose statements form the scheduled runs.
SERVICE_USER = "SVC_WAREHOUSE"


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` on zone-less timestamps (no time-zone shifts)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def classify_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed statement with the message the refresh step returns for its code."""
    history = read_table(spark, root, "statement_history").where(
        F.col("execution_status") == "FAILED")
    codes = F.broadcast(failure_codes(spark))
    joined = history.join(codes, F.trim(history["error_code"]) == codes["code"], "left")
    return joined.select(
        "query_id", "error_code",
        failure_message(F.col("text"), F.col("append_message"),
                        F.col("error_message")).alias("message"))


def local_time_history(spark: SparkSession, root: str, zone: str = REPORTING_ZONE) -> DataFrame:
    """Statement start and end times as wall-clock time in the reporting zone."""
    history = read_table(spark, root, "statement_history")
    return history.select(
        "query_id",
        calendar.local_time(F.col("start_time"), zone).cast("timestamp_ntz").alias("start_local"),
        calendar.local_time(F.col("end_time"), zone).cast("timestamp_ntz").alias("end_local"))


def statement_run_sessions(spark: SparkSession, root: str, user: str = SERVICE_USER,
                           gap_minutes: int = 10) -> DataFrame:
    """The service user's statements grouped into runs separated by idle gaps."""
    rows = (read_table(spark, root, "statement_history").where(F.col("user_name") == user)
            .select("query_id", "start_time", "execution_status"))
    order = [F.asc("start_time"), F.asc("query_id")]
    positioned = add_running_totals(rows, order, position="_pos")
    previous = positioned.select((F.col("_pos") + 1).alias("_pos"),
                                 F.col("start_time").alias("_prev_start"))
    flagged = positioned.join(previous, "_pos", "left").withColumn(
        "_new_run", F.when(F.col("_prev_start").isNull()
                           | (F.col("start_time") > F.col("_prev_start")
                              + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))), 1)
        .otherwise(0))
    numbered = add_running_totals(flagged.drop("_pos"), order,
                                  sums={"run_no": F.col("_new_run")}, position="_pos")
    return numbered.groupBy(F.col("run_no").cast("bigint").alias("run_no")).agg(
        F.min("start_time").alias("run_start"), F.max("start_time").alias("run_end"),
        F.count("*").cast("bigint").alias("statements"),
        F.count_if(F.col("execution_status") == "FAILED").cast("bigint").alias("failed"))


def step_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per refresh step and day: statements, failures, rows produced and run time."""
    history = read_table(spark, root, "statement_history").where(F.col("step_name").isNotNull())
    valid = F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    secs = F.when(valid, seconds_between(F.col("start_time"), F.col("end_time")))
    return history.groupBy("step_name", F.to_date("start_time").alias("run_date")).agg(
        F.count("*").cast("bigint").alias("statements"),
        F.count_if(F.col("execution_status") == "FAILED").cast("bigint").alias("failed"),
        F.coalesce(F.sum("rows_produced"), F.lit(0)).cast("bigint").alias("rows_produced"),
        F.avg(secs).cast("double").alias("avg_seconds"),
        F.max(secs).cast("double").alias("max_seconds"))


def failure_rate_by_role(spark: SparkSession, root: str) -> DataFrame:
    """How often each role's statements fail; role names trimmed and upper-cased."""
    history = read_table(spark, root, "statement_history")
    role = F.upper(F.regexp_replace(F.col("role_name"), r"^\s+|\s+$", ""))
    agg = history.groupBy(role.alias("role")).agg(
        F.count("*").cast("bigint").alias("statements"),
        F.count_if(F.col("execution_status") == "FAILED").cast("bigint").alias("failed"),
        F.count_if(F.col("execution_status") == "RUNNING").cast("bigint").alias("running"))
    judged = F.col("statements") - F.col("running")
    return agg.withColumn("failure_rate", F.when(judged != 0, F.col("failed") / judged))


def late_history_rows(spark: SparkSession, root: str, tolerance_hours: int = 1) -> DataFrame:
    """Statements whose start time lies over an hour before one recorded earlier."""
    history = read_table(spark, root, "statement_history").select("query_id", "start_time")
    with_prior = add_prior_max(history, [F.asc("query_id")], "start_time", "prior_max")
    lateness = micros_between(F.col("start_time"), F.col("prior_max"))
    late = with_prior.where(lateness > F.lit(tolerance_hours * 3600 * 1_000_000))
    return late.select("query_id", "start_time", "prior_max",
                       F.floor(lateness / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))
