"""Ingesting landing files as they arrive, as the upload watcher does.

The source is a stream of landing lines (file_path, modified_at, line_no,
line).  Like a file source, each path is ingested once, at its first version;
later rewrites of the same path are ignored.  The paths already ingested are
kept in a small table written per batch, next to the output, and a batch only
consults the entries of earlier batches, so replaying a batch reproduces it.

Besides plain ingestion, the orders extract can be converted to typed order
lines on the way in, with lines that do not convert set aside in a
quarantine table rather than stopping the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.schemas import LANDING_LINES_DDL, staging_schema
from martflow.sources import csvlines, landing
from martflow.sources.staging import parse_lines
from martflow.streaming.runner import file_stream, read_batches, run_until_idle, write_batch

INGESTED_DDL = "file_path string, modified_at timestamp_ntz"
LINES_DDL = "file_path string, file_name string, modified_at timestamp_ntz, line_no bigint, line string"
QUARANTINE_DDL = "file_path string, line_no bigint, reason string"


def landing_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing lines arriving as Parquet files in ``source_dir`` (oldest file first)."""
    return file_stream(spark, source_dir, LANDING_LINES_DDL, files_per_batch)


def first_versions(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """This batch's lines that belong to the first version seen of their path.

    Records newly begun (path, version) pairs under ``state_dir``.  A version may arrive in
    several files and batches, so later lines of a recorded one are kept.
    """
    spark = batch.sparkSession
    wanted = batch.where(landing.is_wanted(F.col("file_path")))
    firsts = wanted.groupBy("file_path").agg(F.min("modified_at").alias("modified_at"))
    seen = read_batches(spark, state_dir, INGESTED_DDL, before=batch_id).select("file_path", "modified_at")
    fresh = firsts.join(seen, "file_path", "left_anti")
    write_batch(fresh, state_dir, batch_id)
    return wanted.join(seen.union(fresh.select("file_path", "modified_at")), ["file_path", "modified_at"])


def _landing_lines_out(lines: DataFrame) -> DataFrame:
    cleaned = lines.withColumn("line", csvlines.strip_carriage_returns(F.col("line")))
    return (cleaned.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_path", landing.base_name(F.col("file_path")).alias("file_name"),
                    "modified_at", "line_no", "line"))


def stream_landing_files(spark: SparkSession, source_dir: str, work_dir: str,
                         max_batches: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest wanted landing files until the source is idle; return all ingested data lines.

    ``work_dir`` holds the checkpoint, the ingested-path table and the output;
    running again on the same ``work_dir`` resumes where the last run stopped.
    """
    out_dir = os.path.join(work_dir, "lines")
    state_dir = os.path.join(work_dir, "ingested")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_landing_lines_out(first_versions(batch, batch_id, state_dir)), out_dir, batch_id)

    writer = (landing_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    run_until_idle(writer, max_batches=max_batches)
    return read_batches(spark, out_dir, LINES_DDL).drop("batch_id")


def stream_typed_orders(spark: SparkSession, source_dir: str, work_dir: str,
                        max_batches: int | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Typed order lines from orders extracts as they land; bad lines go to quarantine."""
    out_dir = os.path.join(work_dir, "orders")
    bad_dir = os.path.join(work_dir, "quarantine")
    state_dir = os.path.join(work_dir, "ingested")
    schema = staging_schema("Orders")
    columns = [f.name for f in schema.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = first_versions(batch, batch_id, state_dir)
        orders = lines.where(F.lower(landing.base_name(F.col("file_path"))) == "orders.csv")
        parsed = parse_lines(landing.data_lines(orders), "Orders").persist()
        write_batch(parsed.where(F.col("_reason").isNull()).select("file_path", "line_no", *columns),
                    out_dir, batch_id)
        write_batch(parsed.where(F.col("_reason").isNotNull())
                    .select("file_path", "line_no", F.col("_reason").alias("reason")),
                    bad_dir, batch_id)
        parsed.unpersist()

    writer = (landing_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(handle)
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    run_until_idle(writer, max_batches=max_batches)
    ddl = "file_path string, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return read_batches(spark, out_dir, ddl).drop("batch_id")
