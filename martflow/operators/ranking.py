"""Global positions, ranks and running totals without a single-task window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the ordering (Spark samples the
bounds), sorted within partitions and checkpointed, which fixes which rows
sit in which partition.  Each partition then numbers and sums its own rows,
and a table with one row per partition supplies the offsets; that table is
bounded by the partition count, so broadcasting it is safe.  Positions alone
are given out while the sorted rows are written, so that rows move only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.session import checkpoint_dir


def _range_partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``; without a fixed count, adaptive execution may merge
    neighbouring ranges, which keeps them in order."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def add_running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column] | None = None,
                       position: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1..N in ``order``) and inclusive running sums named by ``sums``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; callers
    that need tie-aware ranks use :func:`add_rank`.
    """
    if not sums:
        return _add_position(df, order, position, partitions)
    checkpoint_dir(df.sparkSession)
    ranged = (_range_partitioned(df, order, partitions)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    in_part = Window.partitionBy("_pid").orderBy(*order)
    running = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_pos", F.row_number().over(in_part))
    for name, col in sums.items():
        local = local.withColumn(f"_local_{name}", F.sum(col).over(running))
    totals = ranged.groupBy("_pid").agg(
        F.count("*").alias("_cnt"), *[F.sum(col).alias(f"_tot_{name}") for name, col in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_pos"),
        *[F.sum(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in sums])
    out = local.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(position, (F.col("_off_pos") + F.col("_local_pos")).cast("bigint"))
    for name in sums:
        off = F.col(f"_off_{name}")
        local_sum = F.col(f"_local_{name}")
        out = out.withColumn(name, F.when(off.isNull(), local_sum).otherwise(off + local_sum))
    drop = ["_pid", "_local_pos", "_off_pos"] + [f"_local_{n}" for n in sums] + [f"_off_{n}" for n in sums]
    return out.drop(*drop)


def _add_position(df: DataFrame, order: list[Column], position: str, partitions: int | None) -> DataFrame:
    """Add ``position`` (1..N in ``order``).  Ids rise by one within a partition, so they only need shifting."""
    checkpoint_dir(df.sparkSession)
    ranged = (_range_partitioned(df, order, partitions).sortWithinPartitions(*order)
              .withColumns({"_pid": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_id").alias("_first")).select(
        "_pid", (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (ranged.join(F.broadcast(shifts), "_pid")
            .withColumn(position, F.col("_id") + F.col("_shift")).drop("_pid", "_id", "_shift"))


def add_rank(df: DataFrame, order: list[Column], values: list[str], name: str = "rank",
             dense: bool = False, partitions: int | None = None) -> DataFrame:
    """Add a global rank over ``order``: 1 + rows strictly before (or distinct values before).

    ``values`` are the columns that ``order`` sorts by; rows equal in them tie.
    Only the distinct values are sorted, each with the number of its rows, so a
    heavily repeated value is one row there.
    """
    counts = df.groupBy(*values).agg(F.count("*").alias("_rows"))
    ranked = add_running_totals(counts, order, {"_upto": F.col("_rows")}, position="_nth", partitions=partitions)
    rank = F.col("_nth") if dense else F.col("_upto") - F.col("_rows") + 1
    ranked = ranked.select(*[F.col(v).alias(f"_tie_{v}") for v in values], rank.alias(name))
    return df.join(ranked, [F.col(v).eqNullSafe(F.col(f"_tie_{v}")) for v in values]).drop(*[f"_tie_{v}" for v in values])


def add_prior_max(df: DataFrame, order: list[Column], value: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the greatest ``value`` over rows strictly before each row in ``order``.

    Each range partition takes the running maximum of its own earlier rows; the
    maxima of all earlier partitions come from a one-row-per-partition table.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (_range_partitioned(df, order, partitions)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_max", F.max(value).over(earlier))
    part_max = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_pid", F.max("_pmax").over(before).alias("_off_max"))
    out = local.join(F.broadcast(offsets), "_pid")
    return (out.withColumn(name, F.greatest(F.col("_off_max"), F.col("_local_max")))
            .drop("_pid", "_local_max", "_off_max"))
