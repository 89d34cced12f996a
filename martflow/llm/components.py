"""Connected components of large graphs, and of the small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is a
    grouped minimum, combined before the shuffle, and a join that adaptive
    execution splits where one node has very many links.  Null ends and links of a node to
    itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a IS NOT NULL AND b IS NOT NULL AND u <> v").distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        ways = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ways.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        larger = ways.join(least, F.col("u") == F.col("w")).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = larger.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        smaller = larger.join(least, F.col("u") == F.col("w")).where("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least.select("w", "m")).distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of the nodes 0 to n - 1 reaches by the links a to b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root
