"""Jobs over the upload folder: which files count, which version wins, what loads.

The landing table holds every version of every uploaded file line by line, so
all of these are ordinary distributed jobs; only per-file summaries (one row
per file version) are ever small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import scratch_root
from martflow.sources import csvlines, landing, staging
from martflow.sources.tables import read_table, write_table
from martflow.sources.warehouse import Warehouse

# The list of file versions read so far, and the lines of the last call.
RELOAD_TABLES = {
    "Versions": "base_name string, file_path string, modified_at timestamp_ntz",
    "Lines": "base_name string, file_path string, modified_at timestamp_ntz, line_no bigint, line string",
}


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def landing_file_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded path with its file name and whether the watcher would pick it up."""
    paths = _landing(spark, root).select("file_path").distinct()
    return paths.select("file_path", landing.base_name(F.col("file_path")).alias("file_name"),
                        landing.is_wanted(F.col("file_path")).alias("wanted"))


def landing_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per path: versions landed, first and last time, lines of the latest, rewritten or not."""
    versions = landing.file_versions(_landing(spark, root))
    agg = versions.groupBy("file_path").agg(
        F.count("*").cast("bigint").alias("versions"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.max_by("n_lines", "modified_at").cast("bigint").alias("last_lines"))
    return agg.withColumn("rewritten", F.col("versions") > 1)


def reload_modified_files(spark: SparkSession, root: str, seen_root: str | None = None) -> DataFrame:
    """The data lines of the newest version per base name among wanted files.

    With ``seen_root``, a folder kept between calls, versions that an earlier
    call returned are left out before any line is read.
    """
    lines = _landing(spark, root)
    versions = lines.select("file_path", "modified_at").distinct().where(
        landing.is_wanted(F.col("file_path")))
    winners = landing.newest(versions, landing.base_name(F.col("file_path")), "base_name")
    if seen_root is None:
        return _version_lines(lines, winners)
    seen = Warehouse(spark, seen_root, RELOAD_TABLES)
    fresh = seen.write("Versions", winners.join(seen.read("Versions"), ["base_name", "file_path", "modified_at"], "left_anti"))
    written = seen.write("Lines", _version_lines(lines, seen.written(fresh)))
    # Lines and list become visible together, so a call that dies is repeated in full by the next.
    seen.publish(replaced={"Lines": written}, added={"Versions": fresh})
    return seen.read("Lines")


def _version_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    cleaned = lines.join(versions, ["file_path", "modified_at"]).withColumn(
        "line", csvlines.strip_carriage_returns(F.col("line")))
    return (cleaned.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("base_name", "file_path", "modified_at", "line_no", "line"))


def _load_one(spark: SparkSession, root: str, table: str,
              staging_root: str | None) -> DataFrame:
    """The table after loading its winning extract; if that is rejected or missing, it stays as it was."""
    warehouse = Warehouse(spark, staging_root or scratch_root(spark, "staging"))
    staging.import_lines(warehouse, _landing(spark, root), [table])
    return warehouse.read(table)


def load_staging_orders(spark: SparkSession, root: str,
                        staging_root: str | None = None) -> DataFrame:
    """The Orders staging table loaded from its winning extract (as it was if none or rejected)."""
    return _load_one(spark, root, "Orders", staging_root)


def load_staging_products(spark: SparkSession, root: str,
                          staging_root: str | None = None) -> DataFrame:
    """The Products staging table loaded from its winning extract (as it was if none or rejected)."""
    return _load_one(spark, root, "Products", staging_root)


def quarantine_bad_landing_lines(spark: SparkSession, root: str,
                                 out_path: str | None = None) -> DataFrame:
    """Write every landing line that would reject its file to a quarantine table."""
    path = out_path or scratch_root(spark, "quarantine")
    write_table(staging.quarantine_lines(_landing(spark, root)), path)
    return spark.read.parquet(path)


def import_staging_tables(spark: SparkSession, root: str,
                          staging_root: str | None = None) -> DataFrame:
    """Refresh the nine staging tables from the landing extracts and report each table."""
    path = staging_root or scratch_root(spark, "staging")
    return staging.import_staging_tables(spark, _landing(spark, root), path)
