"""Walking parent pointers to the root of a hierarchy with iterative joins.

The walk is breadth-first from the roots (rows whose parent is NULL): each
round joins the current frontier to the rows that name a frontier member as
their parent.  A row never reached has a broken chain (its parent is missing)
or sits on a cycle, and gets NULL depth and root.  Each round's result is
checkpointed so the plan does not grow with the depth of the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_dir


def walk_to_top(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """One row per node id: ``depth`` (steps to the top) and ``top_manager_id`` (the top's id)."""
    checkpoint_dir(nodes.sparkSession)
    edges = nodes.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"))
    frontier = (edges.where(F.col("_parent").isNull())
                .select("_id", F.lit(0).cast("bigint").alias("depth"),
                        F.col("_id").alias("top_manager_id"))
                .checkpoint(eager=True))
    reached = frontier
    while frontier.limit(1).count() > 0:
        children = (edges.where(F.col("_parent").isNotNull())
                    .join(frontier.select(F.col("_id").alias("_parent"), "depth",
                                          "top_manager_id"), "_parent")
                    .select("_id", (F.col("depth") + 1).alias("depth"), "top_manager_id")
                    .join(reached.select("_id"), "_id", "left_anti"))
        frontier = children.checkpoint(eager=True)
        reached = reached.unionByName(frontier).checkpoint(eager=True)
    all_ids = edges.select("_id").distinct()
    return (all_ids.join(reached, "_id", "left")
            .select(F.col("_id").alias(id_col), "depth", "top_manager_id"))
