"""Reading and writing warehouse tables stored as Parquet folders.

A table lives at ``<root>/<name>.parquet``.  Writers never overwrite a path
that the same plan reads: a job that replaces a table writes a new folder and
returns its location.  Writes refuse to replace an existing table unless the
caller asks for it (a staging reload replaces its table by design).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, ddl: str | T.StructType) -> DataFrame:
    """A table without rows, which the optimizer knows to be empty, so that joins with it move nothing."""
    schema = T._parse_datatype_string(ddl) if isinstance(ddl, str) else ddl
    return spark.createDataFrame([], schema).where(F.lit(False))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; by default refuse to replace an existing table.

    What was shuffled for it is removed from disk at once, and not when the session happens to clean up.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        writer.parquet(path)
    finally:
        conf.set(name, before)
    return path


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, ddl: str | T.StructType) -> DataFrame:
    """Read a table folder, or an empty typed table if nothing was written yet."""
    if table_exists(spark, path):
        schema = T._parse_datatype_string(ddl) if isinstance(ddl, str) else ddl
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, ddl)


def subfolders(spark: SparkSession, path: str) -> dict[str, str]:
    """Names and paths of the folders in a folder; none if it doesn't exist."""
    if not table_exists(spark, path):
        return {}
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return {name: os.path.join(path, name) for name in names}


def conform(df: DataFrame, ddl: str | T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of a declared schema, taken from ``df``, and the columns named by ``keep``.

    Columns are bound by name (case-insensitively); table columns the result
    lacks are filled with NULL, and values are cast to the declared types, so
    decimals are rounded half away from zero to the column's scale.
    """
    schema = T._parse_datatype_string(ddl) if isinstance(ddl, str) else ddl
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = df[source] if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)
