"""The best new products per customer, from the factors of a fitted model.

A score is the dot product of a customer's and a product's factors.  Every
customer meets every product, so the pairs are cut into tiles of bounded size:
a task holds the factors of one tile's customers and products, and the best of
each tile are ranked per customer.  Within a tile, products come by descending
length of their factors.  No score exceeds the product of both lengths, so a
customer is done once no later product can reach its best ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMERS_PER_TILE, PRODUCTS_PER_TILE = 1 << 14, 1 << 16
#: Customers and products scored in one matrix product.
ROWS, COLUMNS = 1024, 2048


def best_new_products(customers: DataFrame, products: DataFrame, bought: DataFrame, n: int,
                      customers_per_tile: int = CUSTOMERS_PER_TILE, products_per_tile: int = PRODUCTS_PER_TILE) -> DataFrame:
    """(_u, _i, score, rank) of each customer's ``n`` best products that it has not ``bought``.

    ``customers`` and ``products`` have an ``id``, numbered from 0 without gaps, and ``features``.
    """
    def last_tile(factors: DataFrame, size: int) -> int:
        return (factors.agg(F.max("id")).first()[0] or 0) // size

    baskets = bought.groupBy(F.col("_u").alias("id")).agg(F.collect_list("_i").alias("bought"))
    across = F.explode(F.sequence(F.lit(0), F.lit(last_tile(products, products_per_tile))))
    down = F.explode(F.sequence(F.lit(0), F.lit(last_tile(customers, customers_per_tile))))
    rows = customers.join(baskets, "id", "left").select(
        F.floor(F.col("id") / customers_per_tile).cast("int").alias("_tu"), across.alias("_ti"), "id", "features",
        F.coalesce("bought", F.array().cast("array<int>")).alias("bought"))
    columns = products.select(
        down.alias("_tu"), F.floor(F.col("id") / products_per_tile).cast("int").alias("_ti"), "id", "features")
    best = rows.groupBy("_tu", "_ti").cogroup(columns.groupBy("_tu", "_ti")).applyInArrow(
        _best_of_tile(n), "_u int, _i int, score float")
    order = Window.partitionBy("_u").orderBy(F.desc("score"), F.asc("_i"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _matrix(features: pa.ChunkedArray) -> np.ndarray:
    return features.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _best_of_tile(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(customers: pa.Table, products: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        if len(customers) and len(products):
            ids, factors = products["id"].to_numpy(), _matrix(products["features"])
            lengths = np.linalg.norm(factors, axis=1)
            order = np.lexsort((ids, -lengths))
            ids, factors, lengths = ids[order], factors[order], lengths[order]
            for start in range(0, len(customers), ROWS):
                some = customers.slice(start, ROWS)
                out.append(_best_of_rows(some["id"].to_numpy(), _matrix(some["features"]), some["bought"].combine_chunks(),
                                         ids, factors, lengths, n))
        return pa.table(dict(zip(("_u", "_i", "score"), map(np.concatenate, zip(*out)))))

    return best


def _best_of_rows(customers: np.ndarray, features: np.ndarray, bought: pa.ListArray, ids: np.ndarray, factors: np.ndarray,
                  lengths: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` best of the given products, which come by descending length, for some customers."""
    by_id = np.argsort(ids)
    owners, items = np.repeat(np.arange(len(customers)), bought.value_lengths().to_numpy()), bought.flatten().to_numpy()
    at = by_id[np.minimum(np.searchsorted(ids, items, sorter=by_id), len(ids) - 1)]
    owners, at = owners[ids[at] == items], at[ids[at] == items]
    reach = np.linalg.norm(features, axis=1) * 1.0001  # room for rounding
    scores = np.full((len(customers), n), -np.inf, np.float32)
    found = np.full((len(customers), n), -1, np.int32)
    for start in range(0, len(ids), COLUMNS):
        open_ = np.flatnonzero(reach * lengths[start] >= scores.min(axis=1))
        if not len(open_):
            break
        block = features[open_] @ factors[start:start + COLUMNS].T
        row_of = np.full(len(customers), -1)
        row_of[open_] = np.arange(len(open_))
        here = (at >= start) & (at < start + COLUMNS) & (row_of[owners] >= 0)
        block[row_of[owners[here]], at[here] - start] = -np.inf
        better = block.max(axis=1) >= scores[open_].min(axis=1)
        rows, block = open_[better], block[better]
        names = np.broadcast_to(ids[start:start + COLUMNS].astype(np.int32), block.shape)
        all_scores, all_names = np.hstack([scores[rows], block]), np.hstack([found[rows], names])
        top = _top(all_scores, all_names, n)
        scores[rows], found[rows] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_names, top, 1)
    real = np.isfinite(scores)
    return np.repeat(customers, real.sum(axis=1)).astype(np.int32), found[real], scores[real]


def _top(scores: np.ndarray, names: np.ndarray, n: int) -> np.ndarray:
    """The places of each row's ``n`` highest scores, of equal ones those with the lowest names."""
    top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
    least = np.take_along_axis(scores, top, 1).min(axis=1)
    for row in np.flatnonzero((scores >= least[:, None]).sum(axis=1) > n):
        top[row] = np.lexsort((names[row], -scores[row]))[:n]
    return top
