"""Hourly statement and failure counts while the statement history streams in.

Event time is start_time.  Rows can arrive hours late, and every row must
count, so the hourly windows carry no watermark: the state is one small row
per hour that has seen a statement.  Each batch emits the windows it changed;
the latest emitted row per window is its current count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.schemas import HISTORY_DDL
from martflow.streaming.runner import file_stream, read_batches, run_until_idle, write_batch

WINDOW_DDL = "window_start timestamp_ntz, statements bigint, failed bigint"


def history_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, source_dir, HISTORY_DDL, files_per_batch)


def stream_failed_statements_by_hour(spark: SparkSession, source_dir: str, work_dir: str,
                                     max_batches: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Statements and failures per hour of start time, late rows included."""
    out_dir = os.path.join(work_dir, "updates")
    counts = history_stream(spark, source_dir, files_per_batch).groupBy(F.window("start_time", "1 hour")).agg(
        F.count("*").alias("statements"),
        F.count_if(F.col("execution_status") == "FAILED").alias("failed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                                 "statements", "failed"), out_dir, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    run_until_idle(writer, max_batches=max_batches)
    updates = read_batches(spark, out_dir, WINDOW_DDL)
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct("statements", "failed"), "batch_id").alias("_t"))
    return latest.select("window_start", F.col("_t.statements").cast("bigint").alias("statements"),
                         F.col("_t.failed").cast("bigint").alias("failed"))
