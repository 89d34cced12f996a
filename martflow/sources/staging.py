"""Loading CSV extracts into the typed staging tables.

A staging table is replaced only by a file that converts completely: its rows
are written aside, every line is checked there (field count and every value),
and a single bad line rejects the whole file.  The accepted tables are then
published together, so a run that dies leaves all tables as they were.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.schemas import STAGING_TABLES, staging_schema
from martflow.session import checkpoint_dir
from martflow.sources import csvlines, landing
from martflow.sources.warehouse import Warehouse

STAGING_REPORT_DDL = "table_name string, file_path string, rows_loaded bigint, status string"


def parse_lines(lines: DataFrame, table: str, keep_empty: bool = False) -> DataFrame:
    """Typed rows of ``table`` plus ``_reason`` (NULL when the line converts)."""
    _, dialect, _ = STAGING_TABLES[table]
    schema = staging_schema(table)
    keep_empty = keep_empty and dialect == "quoted"
    fields = csvlines.split_fields(F.col("line"), dialect, keep_empty)
    return lines.select("*", fields.alias("_fields")).select(
        *[c for c in lines.columns],
        *csvlines.typed_columns(F.col("_fields"), schema, keep_empty),
        csvlines.line_reason(F.col("_fields"), schema).alias("_reason"))


def read_staging(spark: SparkSession, staging_root: str, table: str) -> DataFrame:
    return Warehouse(spark, staging_root).read(table)


def winning_lines(landing_lines: DataFrame, tables: list[str]) -> tuple[DataFrame, DataFrame]:
    """The winning file version per staging table, and the cleaned data lines of those versions."""
    files = {t: STAGING_TABLES[t][0] for t in tables}
    winners = landing.staging_candidates(landing_lines, files)
    # At most one winner per staging table, so the winners table is tiny.
    lines = landing_lines.join(F.broadcast(winners), ["file_path", "modified_at"])
    return winners, landing.data_lines(lines)


def load_tables(warehouse: Warehouse, parsed: dict[str, DataFrame]) -> dict[str, int | None]:
    """Replace each table by its parsed rows if all of them convert; returns rows loaded, None if rejected.

    The tables are independent jobs; submitting them together lets the
    scheduler run them side by side.
    """

    def load(table: str) -> tuple[int | None, dict]:
        rows = parsed[table]
        folders = warehouse.write(table, rows, keep=("_reason",))
        n, bad = warehouse.written(folders).agg(F.count("*"), F.count("_reason")).first()
        return (None if bad else n), folders

    with ThreadPoolExecutor(max_workers=max(1, len(parsed))) as pool:
        loaded = dict(zip(parsed, pool.map(load, parsed), strict=True))
    accepted = {table: folders for table, (n, folders) in loaded.items() if n is not None}
    if accepted:
        warehouse.publish(accepted)
    return {table: n for table, (n, _) in loaded.items()}


def import_lines(warehouse: Warehouse, landing_lines: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Refresh staging tables (all nine unless named) from their winning landing files.

    Returns one row per table with the file used, rows loaded and LOADED / REJECTED / MISSING.
    """
    tables = tables or list(STAGING_TABLES)
    winners, lines = winning_lines(landing_lines, tables)
    checkpoint_dir(warehouse.spark)
    lines = lines.checkpoint(eager=True)
    paths = {r["table_name"]: r["file_path"] for r in winners.collect()}
    loaded = load_tables(warehouse, {table: parse_lines(lines.where(F.col("table_name") == table), table) for table in paths})
    return warehouse.spark.createDataFrame(
        [(table, paths.get(table), loaded.get(table), load_status(table, loaded)) for table in tables], STAGING_REPORT_DDL)


def load_status(table: str, loaded: dict[str, int | None]) -> str:
    if table not in loaded:
        return "MISSING"
    return "REJECTED" if loaded[table] is None else "LOADED"


def import_staging_tables(spark: SparkSession, landing_lines: DataFrame, staging_root: str) -> DataFrame:
    """Refresh the nine staging tables under ``staging_root`` from their winning landing files."""
    return import_lines(Warehouse(spark, staging_root), landing_lines)


def quarantine_lines(landing_lines: DataFrame) -> DataFrame:
    """Every failing data line of every staging-file version, with its reason.

    One pass: each line is split once, in the dialect of the table that its file
    name stands for, and checked against that table's schema.
    """
    file_name = F.lower(landing.base_name(F.col("file_path")))
    tables = {f"{name}.csv": table for table, (name, _, _) in STAGING_TABLES.items()}
    quoted = [name for name, table in tables.items() if STAGING_TABLES[table][1] == "quoted"]
    line = F.col("line")
    fields = (F.when(F.col("_file").isin(quoted), csvlines.split_fields(line, "quoted"))
              .otherwise(csvlines.split_fields(line, "plain")))
    lines = (landing.data_lines(landing_lines.where(file_name.isin(list(tables))))
             .withColumn("_file", file_name).withColumn("_fields", fields))
    reason = F
    for name, table in tables.items():
        reason = reason.when(F.col("_file") == name, csvlines.line_reason(F.col("_fields"), staging_schema(table)))
    # A row for each reason, so none for a good line.  Spark would move a filter on the
    # reason below the split, and split the line again for every check of a field.
    reasons = F.array_compact(F.array(reason))
    return lines.select("file_path", "modified_at", "line_no", F.explode(reasons).alias("reason"))
