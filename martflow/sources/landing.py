"""The upload folder as a table of file versions and their lines.

``landing_lines`` holds one row per line of one version of a file:
(file_path, modified_at, line_no, line).  A file rewritten in place appears
again with a later modified_at.  These helpers pick the files the upload
watcher would take and the version of each that wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.sources import csvlines

# Folder marker (case-sensitive) a data file's path must contain.
DATA_MARKER = "Data"


def base_name(path: Column) -> Column:
    """The text after the last '/'."""
    return F.substring_index(path, "/", -1)


def is_wanted(path: Column, marker: str = DATA_MARKER) -> Column:
    """Path contains the marker (exact case) and ends with '.csv' in any case."""
    return path.contains(marker) & F.lower(path).endswith(".csv")


def file_versions(landing: DataFrame) -> DataFrame:
    """One row per (file_path, modified_at) with its line count."""
    return landing.groupBy("file_path", "modified_at").agg(F.count("*").alias("n_lines"))


def newest(versions: DataFrame, group: Column, name: str) -> DataFrame:
    """Per ``group``: the newest version, ties going to the greatest file_path."""
    pick = F.max_by(F.struct("file_path", "modified_at"), F.struct("modified_at", "file_path"))
    return (versions.groupBy(group.alias(name)).agg(pick.alias("_w"))
            .select(name, F.col("_w.file_path").alias("file_path"),
                    F.col("_w.modified_at").alias("modified_at")))


def staging_candidates(landing: DataFrame, file_names: dict[str, str],
                       marker: str = DATA_MARKER) -> DataFrame:
    """Per staging table: the winning file version among wanted files named ``<file>.csv``."""
    versions = landing.select("file_path", "modified_at").distinct()
    lower_base = F.lower(base_name(F.col("file_path")))
    table = None
    for tbl, fname in file_names.items():
        cond = lower_base == f"{fname}.csv"
        table = F.when(cond, F.lit(tbl)) if table is None else table.when(cond, F.lit(tbl))
    tagged = (versions.where(is_wanted(F.col("file_path"), marker))
              .withColumn("table_name", table).where(F.col("table_name").isNotNull()))
    return newest(tagged, F.col("table_name"), "table_name")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, cleaned, without empty lines."""
    return (lines.where(F.col("line_no") > 1)
            .withColumn("line", csvlines.clean_line(F.col("line")))
            .where(F.col("line") != ""))
