"""Warehouse tables: declared columns, and changes that show only once they are whole."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from martflow.sources.tables import write_table

TABLES = {"T": "Id bigint, Amount decimal(18,2), Note string"}


def test_a_written_table_leaves_no_shuffled_rows_on_disk(spark, tmp_dir):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "/shuffle_" in name}

    before = shuffled()
    path = write_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), os.path.join(tmp_dir, "counts"))
    for _ in range(100):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.read.parquet(path).count() == 7
