"""Link near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells, and
every vector is stored in the cell of its nearest centroids.  A query visits cells
in order of their distance (multi-sequence traversal) and stops where a sample
of vectors had found its neighbours, up to the target recall.  What a visit
finds is verified with exact cosines.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.components import connected_components, local_roots
from martflow.session import checkpoint_dir

#: Most vectors that the codebooks are fitted on; every vector is indexed.
SAMPLE_ROWS = 5000
#: Vectors whose neighbours, searched among all rows, tell how far a traversal has to go.
PROBE_ROWS = 500
#: Vectors per cell that the codebook size aims at, over all labels.
CELL_ROWS = 250
#: Most stored vectors, and most visitors, that meet in one group.
BLOCK_ROWS = 1000


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of a plain k-means that starts from evenly spaced sample rows."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)]
    for _ in range(rounds):
        own = squared_distances(points, centroids).argmin(axis=1)
        sums, counts = np.zeros_like(centroids), np.bincount(own, minlength=len(centroids))
        np.add.at(sums, own, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return np.unique(centroids, axis=0)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)[None])


def cell_distances(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, and its squared distance to the border of every centroid's region."""
    squares = squared_distances(points, codebook)
    own = squares.argmin(axis=1)
    between = np.sqrt(squared_distances(codebook, codebook))[own]
    border = (squares - squares.min(axis=1, keepdims=True)) / np.where(between > 0, 2 * between, np.inf)
    return own, border ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, reach: float) -> Iterator[tuple[int, int]]:
    """Cells of the grid in order of first[i] + second[j], up to ``reach``."""
    i_order, j_order = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen = [(first[i_order[0]] + second[j_order[0]], 0, 0)], {(0, 0)}
    while heap:
        distance, i, j = heapq.heappop(heap)
        if distance > reach:
            return
        yield int(i_order[i]), int(j_order[j])
        for step in ((i + 1, j), (i, j + 1)):
            if step[0] < len(i_order) and step[1] < len(j_order) and step not in seen:
                seen.add(step)
                heapq.heappush(heap, (first[i_order[step[0]]] + second[j_order[step[1]]], *step))


def threshold_neighbours(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """For each unit vector another one in a random direction from it, as far off as a link may be."""
    away = np.random.default_rng(5).normal(size=points.shape)
    away -= (away * points).sum(axis=1, keepdims=True) * points
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return min_cosine * points + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * away


def neighbour_reach(classes: DataFrame, nodes: np.ndarray, probes: np.ndarray, books: tuple[np.ndarray, np.ndarray],
                    min_cosine: float, target_recall: float) -> float:
    """The distance within which a share ``target_recall`` of the probes visit the cells of all their neighbours.

    Neighbours are the probes' real ones among all rows, and made-up ones at
    exactly ``min_cosine``; the larger distance counts, so that data with few
    links among the probes are searched as far.
    """
    half, width = books[0].shape[1], probes.shape[1]
    first, second = cell_distances(probes[:, :half], books[0])[1], cell_distances(probes[:, half:], books[1])[1]

    def distances(others: np.ndarray) -> np.ndarray:
        i, j = cell_distances(others[:, :half], books[0])[0], cell_distances(others[:, half:], books[1])[0]
        return first[:, i] + second[:, j]

    def farthest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                some = batch.iloc[at:at + 2000]
                unit = unit_rows(some["vector"])
                near = (probes @ unit.T >= min_cosine) & (nodes[:, None] != some["node"].to_numpy())
                found = near.any(axis=1)
                yield pd.DataFrame({"probe": np.flatnonzero(found),
                                    "reach": np.where(near, distances(unit), 0).max(axis=1)[found]})

    real = (classes.where(F.size("vector") == width).select("node", "vector").mapInPandas(farthest, "probe int, reach double")
            .groupBy("probe").agg(F.max("reach").alias("reach")).toPandas()["reach"])
    made_up = distances(threshold_neighbours(probes, min_cosine)).diagonal()
    return max(float(np.quantile(d, target_recall)) for d in (real, made_up) if len(d))


def embedding_components(vectors: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                         vector_col: str = "embedding", label_col: str = "label", target_recall: float = 0.99,
                         cell_rows: int = CELL_ROWS) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vector.

    Vectors of one label link if their cosine is at least ``min_cosine``.
    ``component_id`` is the smallest id reachable by links, the vector's own
    included, and ``kept`` marks it.  Vectors that are null, empty or zero, or hold a
    null or non-finite component, and those without a label, link with
    nothing; so do vectors of different lengths.  Equal vectors are indexed once.
    A pair is missed only if neither vector visits the other's cell; with a
    ``target_recall`` of 1, every cell that may hold a link is visited.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("size")).checkpoint()
    lengths = classes.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    width, n = (lengths["d"], lengths["count"]) if lengths else (0, 0)
    sample = (classes.where(F.size("vector") == width).sample(min(1.0, SAMPLE_ROWS / max(1, n)), seed=3)
              .orderBy("node").limit(SAMPLE_ROWS).select("node", "vector").toPandas())
    size, half = max(1, round(math.sqrt(n / cell_rows))), width // 2
    points = unit_rows(sample["vector"]) if len(sample) else np.zeros((1, width))
    books = fit_codebook(points[:, :half], size), fit_codebook(points[:, half:], size)
    n_cells = len(books[0]) * len(books[1])
    reach = 2 - 2 * min_cosine + 1e-9
    if target_recall < 1 and len(sample):
        some = np.unique(np.linspace(0, len(sample) - 1, PROBE_ROWS).astype(int))
        reach = min(reach, neighbour_reach(classes, sample["node"].to_numpy()[some], points[some], books, min_cosine,
                                           target_recall))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home, cells = np.zeros((len(batch), 2), int), [[(0, 0)]] * len(batch)
            indexed = np.flatnonzero(batch["vector"].map(len) == width)
            if len(indexed):
                unit = unit_rows(batch["vector"].iloc[indexed])
                (i, first), (j, second) = cell_distances(unit[:, :half], books[0]), cell_distances(unit[:, half:], books[1])
                home[indexed] = np.stack([i, j], axis=1)
                for at, a, b in zip(indexed, first, second, strict=True):
                    cells[at] = list(nearest_cells(a, b, reach))
            wide = len(books[1])
            yield batch.assign(home=home[:, 0] * wide + home[:, 1], cells=[[i * wide + j for i, j in c] for c in cells])

    placed = classes.select("label", "node", "size", "vector").mapInPandas(
        visits, "label " + dict(classes.dtypes)["label"] + ", node bigint, size bigint, vector array<double>, "
                "home bigint, cells array<bigint>").checkpoint()
    key = ["label", F.size("vector").alias("d")]
    stored = placed.select(*key, F.col("home").alias("cell"), "node", "size", "vector", "home", "cells")
    guests = placed.select(*key, F.explode("cells").alias("cell"), "node", "size", "vector", "home",
                           F.array().cast("array<bigint>").alias("cells"))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("label", "d", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    counts = blocks(stored, "n_stored").join(blocks(guests, "n_guests"), ["label", "d", "cell"])

    def dealt(side: DataFrame, own: str, other: str, stored_side: bool) -> DataFrame:
        """Each row goes to its own block and meets every block of the other side."""
        mine = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        names = ("sb", "gb") if stored_side else ("gb", "sb")
        return (side.join(counts, ["label", "d", "cell"]).select("*", mine.alias(names[0]), others.alias(names[1]))
                .select("label", "d", "cell", "sb", "gb", F.lit(stored_side).alias("stored"), "node", "size", "vector",
                        "home", "cells"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        unit, side = unit_rows(group["vector"]), group["stored"].to_numpy(bool)
        node, weight = group["node"].to_numpy(), group["size"].to_numpy()
        homes, callers = np.flatnonzero(side), np.flatnonzero(~side)
        near = (unit[callers] @ unit[homes].T >= min_cosine) & (node[callers][:, None] != node[homes][None])
        names, place = np.unique(node, return_inverse=True)
        a, b = np.nonzero(near)
        root = local_roots(len(names), place[callers[a]], place[homes[b]])
        links = np.zeros(len(names), np.int64)
        np.add.at(links, place[callers[a]], weight[homes[b]])
        # A stored vector that doesn't visit its caller's cell learns of the link here.
        cells = group["cells"].iloc[homes]
        visited = np.repeat(homes, cells.map(len)) * n_cells + np.concatenate([*cells, np.zeros(0, np.int64)])
        unaware = ~np.isin(homes[b] * n_cells + group["home"].to_numpy()[callers[a]], visited)
        np.add.at(links, place[homes[b[unaware]]], weight[callers[a[unaware]]])
        told = (links > 0) | (root != np.arange(len(names)))
        return pd.DataFrame({"a": names, "b": names[root], "n": links})[told]

    met = dealt(stored, "n_stored", "n_guests", True).union(dealt(guests, "n_guests", "n_stored", False))
    found = met.groupBy("label", "d", "cell", "sb", "gb").applyInPandas(verify, "a bigint, b bigint, n bigint").checkpoint()
    joined = connected_components(found.select("a", "b")).withColumnRenamed("node", "_node")
    links = found.groupBy(F.col("a").alias("_a")).agg(F.sum("n").alias("_links"))
    named = (classes.join(joined, F.col("node") == F.col("_node"), "left").join(links, F.col("node") == F.col("_a"), "left")
             .select(F.col("label").alias("_label"), F.col("vector").alias("_vector"),
                     F.coalesce("component", "node").alias("component_id"),
                     (F.coalesce("_links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return (rows.join(named, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
