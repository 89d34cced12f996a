"""The audit log: statements paired with the procedures their role owns.

Each run pairs every history row with every procedure owned by its role
(exact role text), numbers the pairs newest first and gives each a Batch_ID of
the run time and that number.  Only Batch_IDs not yet in the log are
appended, so repeating a run at the same time adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martflow.operators.merge import merge_insert_only
from martflow.operators.ranking import add_running_totals
from martflow.schemas import AUDIT_DDL
from martflow.sources.tables import empty_table, read_or_empty

AUDIT_COLUMNS = ["Batch_ID", "SP_Name", "Status", "Start_Time", "End_Time", "Description", "SQL",
                 "Rows_affected", "Executing_User"]


def audit_rows(history: DataFrame, procedures: DataFrame, now: dt.datetime | str,
               history_key: str = "role_name", procedure_key: str = "procedure_owner") -> DataFrame:
    """The audit rows of one run at ``now``."""
    procs = (procedures.select("procedure_name", "procedure_owner",
                                                 "procedure_definition"))
    pairs = history.join(procs, history[history_key] == procs[procedure_key]).select(
        "query_id",
        F.col("procedure_name").alias("SP_Name"),
        F.col("execution_status").alias("Status"),
        F.col("start_time").alias("Start_Time"),
        F.col("end_time").alias("End_Time"),
        F.col("procedure_definition").alias("Description"),
        F.col("query_text").alias("SQL"),
        F.col("rows_produced").cast("bigint").alias("Rows_affected"),
        F.col("user_name").alias("Executing_User"))
    numbered = add_running_totals(pairs, [F.desc("Start_Time"), F.asc("query_id"), F.asc("SP_Name")], position="_n")
    return numbered.withColumn("Batch_ID", F.concat(_run_prefix(now), F.col("_n").cast("string"))).select(*AUDIT_COLUMNS)


def _run_prefix(now: dt.datetime | str) -> Column:
    """What the Batch_IDs of a run at ``now`` begin with."""
    return F.concat(F.date_format(F.lit(str(now)).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss.SSS"), F.lit("-"))


def logged_ids(audit_log: DataFrame, now: dt.datetime | str) -> DataFrame:
    """The Batch_IDs already in the log that a run at ``now`` could repeat: those of the same time.

    Usually there are none, and the optimizer is told so, so that new rows needn't be moved to meet them.
    """
    ids = audit_log.select("Batch_ID").where(F.col("Batch_ID").startswith(_run_prefix(now)))
    return empty_table(ids.sparkSession, ids.schema) if ids.isEmpty() else ids


def append_audit(audit_path: str, rows: DataFrame) -> int:
    """Append the rows whose Batch_ID is not yet in the log; return how many were added."""
    spark = rows.sparkSession
    existing = read_or_empty(spark, audit_path, AUDIT_DDL)
    fresh = merge_insert_only(existing, rows, ["Batch_ID"]).select(*AUDIT_COLUMNS)
    obs = Observation("audit_append")
    fresh.observe(obs, F.count(F.lit(1)).alias("added")).write.mode("append").parquet(audit_path)
    return int(obs.get.get("added", 0))


def newest_first(audit_log: DataFrame) -> DataFrame:
    """The audit log in reading order, with each row's ``position`` from 1.

    Newest start time first; then the later run, then the row's number within its run.
    """
    run, number = F.regexp_extract("Batch_ID", r"^(.*)-(\d+)$", 1), F.regexp_extract("Batch_ID", r"-(\d+)$", 1)
    order = [F.desc_nulls_last("Start_Time"), F.desc(run), F.asc(number.cast("bigint"))]
    return (add_running_totals(audit_log, order, position="position")
            .select("position", *AUDIT_COLUMNS).orderBy("position"))
