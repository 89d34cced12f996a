"""Reading the extracts straight from CSV files in a landing folder.

In ``plain`` files every line is a record, so Spark splits large ones between
tasks.  In ``quoted`` files, which hold the smaller product and vendor extracts,
an enclosed field may hold line breaks, so a file is cut into records as a
whole.  From there on the same rules apply as to landing lines, but for
an enclosed empty field, which is empty text here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.schemas import STAGING_TABLES
from martflow.sources import csvlines, landing
from martflow.sources.staging import load_status, load_tables, parse_lines
from martflow.sources.tables import table_exists
from martflow.sources.warehouse import Warehouse

CORRUPT = "_corrupt_record"
#: A character that no extract holds, so that each line is one field.
NO_CHARACTER = "\u0001"
FILE_REPORT_DDL = ("table_name string, file_path string, modified_at timestamp_ntz, bytes bigint, rows_loaded bigint, "
                   "status string")


def read_records(spark: SparkSession, path: str, dialect: str) -> DataFrame:
    """The records of a file after its header as ``line``, without empty ones."""
    if dialect == "plain":
        rows = (spark.read.schema(f"line string, {CORRUPT} string").option("header", True).option("lineSep", "\n")
                .option("sep", NO_CHARACTER).option("quote", "\u0000").option("columnNameOfCorruptRecord", CORRUPT).csv(path))
        lines = rows.select(F.coalesce(CORRUPT, "line").alias("line"))
    else:
        records = csvlines.whole_records(csvlines.clean_line(F.col("value")))
        lines = spark.read.text(path, wholetext=True).select(
            F.explode(F.slice(records, F.lit(2), F.greatest(F.size(records), F.lit(1)))).alias("line"))
    return lines.select(csvlines.strip_carriage_returns(F.col("line")).alias("line")).where("line <> ''")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files under ``folder``: path below it, modification time and size; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(folder))
    base = folder.rstrip("/").partition("://")[2].partition("/")[2] if "://" in folder else folder.strip("/")
    below = F.expr(f"substr(path, locate('{base}', path) + {len(base)})")
    return files.select(below.alias("file_path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        F.col("length").alias("bytes"))


def newest_files(spark: SparkSession, folder: str, marker: str = landing.DATA_MARKER) -> DataFrame:
    """Per staging table, the newest of its extract files under ``folder`` whose path holds the marker."""
    files = list_files(spark, folder)
    winners = landing.staging_candidates(files, {t: name for t, (name, _, _) in STAGING_TABLES.items()}, marker)
    return winners.join(files, ["file_path", "modified_at"])


def import_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Refresh the staging tables from the newest extract files in ``folder``.

    A single bad record rejects its file and leaves the table as it was.
    Returns one row per staging table with the file, its time and size, rows loaded and
    LOADED / REJECTED / MISSING.
    """
    spark = warehouse.spark
    files = {r.table_name: r for r in newest_files(spark, folder).collect()}
    loaded = load_tables(warehouse, {
        table: parse_lines(read_records(spark, folder.rstrip("/") + r.file_path, STAGING_TABLES[table][1]), table, keep_empty=True)
        for table, r in files.items()})
    rows = []
    for table in STAGING_TABLES:
        file = files.get(table)
        found = (file.file_path, file.modified_at, file.bytes) if file else (None, None, None)
        rows.append((table, *found, loaded.get(table), load_status(table, loaded)))
    return spark.createDataFrame(rows, FILE_REPORT_DDL)


def stream_new_files(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                     marker: str = landing.DATA_MARKER) -> DataFrame:
    """Ingest lines of CSV files created anywhere under ``folder`` until it goes idle.

    Spark's file source remembers every path it has taken in its checkpoint, so
    a file is ingested once; the path must hold the marker and end in .csv in
    any case.
    """
    lines = (spark.readStream.format("text").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(folder)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     csvlines.strip_carriage_returns(F.col("value")).alias("line"))
             .where(F.col("file_path").contains(marker)))
    query = (lines.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not table_exists(spark, out_dir):
        return spark.createDataFrame([], "file_path string, file_name string, line string")
    return spark.read.parquet(out_dir)
