"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order.
A document's virtual finish time is the number of tokens its queue has served
once the document is through, divided by the queue's target.  Serving all
queues in order of finish time keeps each source's share at its weight at
every moment, so cutting that order where the total budget is spent leaves
each source within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.ranking import add_running_totals
from martflow.session import checkpoint_dir


def source_targets(sources: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, weight, source_size).

    The budget, ``budget_share`` times all sizes, is shared by weight.  A
    source stops at ``max_repeats`` times its size and the excess is shared
    among the others by weight.  Sources that stop are those that fill up first
    as the common level per unit of weight rises, so one pass in the order of
    size over weight finds the final level.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    order = [F.col("_fill"), F.col("source").asc_nulls_first()]
    ahead = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sources.withColumn("_cap", cap).withColumn("_fill", F.col("_cap") / F.col("weight"))
              .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
              .withColumn("_level", (F.col("_budget") - F.coalesce(F.sum("_cap").over(ahead), F.lit(0.0)))
                          / F.sum("weight").over(onwards)))
    level = F.max(F.when(F.col("_level") < F.col("_fill"), F.col("_level"))).over(everything)
    return (levels.withColumn("_final", level)
            .withColumn("target", F.when(F.col("_final").isNull() | (F.col("_fill") <= F.col("_final")),
                                         F.col("_cap")).otherwise(F.col("_final") * F.col("weight")))
            .select("source", "weight", "source_size", "target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size: Column, weights: tuple[float, ...],
                budget_share: float = 1.0, max_repeats: int = 1, seed: int = 17,
                shuffle_by: Column | None = None) -> DataFrame:
    """Return doc_id, source, size, source_size, target and taken for every document.

    ``taken`` counts the tokens the mix takes from the document: its size times
    the passes (0 to ``max_repeats``) that reach it.  Documents of size 0 or
    null are returned with nothing taken.  A null source is a source of its
    own.  The order within a source depends on ids and ``seed`` alone, or on
    ``shuffle_by`` first where ids differ between runs, so runs agree; repeated rows are separate documents.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
                        F.xxhash64(F.col(id_col) if shuffle_by is None else shuffle_by, F.lit(seed)).alias("_shuffled")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(totals, weights), budget_share, max_repeats)
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    targets = targets.withColumn("_start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0))).checkpoint()

    queue = [F.col("source").asc_nulls_last(), F.col("_shuffled"), F.col("doc_id"), F.col("size")]
    served = add_running_totals(sized, queue, {"_served": F.col("size")})
    queues = targets.withColumnRenamed("source", "_source")
    placed = (served.join(queues, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_served", F.col("_served") - F.col("_start")))

    def finish(turn: Column) -> Column:
        return (turn * F.col("source_size") + F.col("_served")) / F.col("target")

    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    served_items = (placed.where("size > 0 AND target > 0")
                    .select("size", "doc_id", F.explode(F.transform(turns, finish)).alias("_finish")))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    through = add_running_totals(served_items, [F.col("_finish"), F.col("doc_id")], {"_total": F.col("size")})
    last = through.where(F.col("_total") <= F.lit(budget * (1 + 1e-12))).agg(F.max("_finish")).first()[0]
    passes = F.size(F.filter(F.transform(turns, finish), lambda t: t <= F.lit(last if last is not None else -1.0)))
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.col("size") * passes).otherwise(F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
