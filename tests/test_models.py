"""Approximate answers and models checked against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Observation
from pyspark.sql import functions as F

from martflow.operators.recommend import best_new_products
from martflow.plans import approx, models
from martflow.sources.tables import read_table
from support import data_dir, duck

ROOT = data_dir("sf0.01")
REV = "OrderQty * UnitPrice * (1 - UnitPriceDiscount)"


def test_distinct_customers_within_five_percent(spark):
    exact = dict(((y, m), n) for y, m, n in duck(ROOT).execute(
        "SELECT year(OrderDate), month(OrderDate), count(DISTINCT CustomerID) FROM order_lines GROUP BY 1, 2"
    ).fetchall())
    got = {(r.Year, r.Month): r.customers_est
           for r in approx.approx_distinct_customers_by_month(spark, ROOT).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_order_value_quantiles_near_nearest_rank(spark):
    values = duck(ROOT).execute(
        f"SELECT year(min(OrderDate)), sum({REV}) FROM (SELECT DISTINCT * FROM order_lines) GROUP BY SalesOrderID"
    ).fetchall()
    by_year: dict[int, list[float]] = {}
    for y, v in values:
        by_year.setdefault(y, []).append(float(v))
    got = {r.Year: r for r in approx.approx_order_value_quantiles(spark, ROOT).collect()}
    for year, vals in by_year.items():
        vals.sort()
        n = len(vals)
        for p, est in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            rank = max(1, math.ceil(p * n))
            exact = vals[rank - 1]
            slack = max(1, int(0.005 * n))
            near = vals[max(0, rank - 1 - slack):rank + slack]
            assert abs(est - exact) <= 0.01 * abs(exact) or est in near


def test_top_products_cover_heavy_hitters(spark):
    total, = duck(ROOT).execute("SELECT count(*) FROM order_lines").fetchone()
    shares = dict(duck(ROOT).execute(
        "SELECT ProductID, count(*) FROM order_lines WHERE ProductID IS NOT NULL GROUP BY 1").fetchall())
    got = {r.ProductID: r.est_share for r in approx.approx_top_products(spark, ROOT).collect()}
    for pid, n in shares.items():
        share = n / total
        if share >= 0.01:
            assert pid in got and abs(got[pid] - share) <= 0.1 * share
        if share < 0.005:
            assert pid not in got


def _kmeans_cost(x: np.ndarray, labels: np.ndarray) -> float:
    return float(sum(((x[labels == k] - x[labels == k].mean(axis=0)) ** 2).sum()
                     for k in np.unique(labels)))


def _best_lloyd(x: np.ndarray, k: int, runs: int = 10) -> float:
    best = math.inf
    rng = np.random.default_rng(0)
    for _ in range(runs):
        centers = [x[rng.integers(len(x))]]
        for _ in range(k - 1):
            d = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
            centers.append(x[rng.choice(len(x), p=d / d.sum())])
        c = np.array(centers)
        for _ in range(100):
            labels = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([x[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, _kmeans_cost(x, labels))
    return best


def test_segments_within_five_percent_of_best_kmeans(spark):
    feats = models.customer_features(spark, ROOT).toPandas().set_index("CustomerID")
    x = feats[["recency_days", "frequency", "monetary"]].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    seg = models.customer_segments_clustering(spark, ROOT).toPandas().set_index("CustomerID")
    labels = seg.loc[feats.index, "segment"].to_numpy()
    assert len(seg) == len(feats)
    assert _kmeans_cost(x, labels) <= 1.05 * _best_lloyd(x, 5)


def test_late_shipment_model_beats_the_base_rate(spark, tmp_dir):
    """Also in a session that has observed a query before."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{tmp_dir}/observed")
    assert seen.get["n"] == 3
    rows = {r.split: r for r in models.late_shipment_model(spark, ROOT).collect()}
    assert rows["holdout"].rows > 0 and rows["train"].rows > 0
    assert rows["holdout"].auc > 0.5
    assert rows["holdout"].log_loss < rows["holdout"].base_log_loss


def test_recommendations_exclude_bought_products(spark):
    recs = models.product_recommendations(spark, ROOT)
    bought = {(c, p) for c, p in duck(ROOT).execute(
        "SELECT DISTINCT CustomerID, ProductID FROM order_lines WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL").fetchall()}
    got = recs.collect()
    assert got and all((r.CustomerID, r.ProductID) not in bought for r in got)
    assert max(r.rank for r in got) <= 10


def test_every_customer_gets_as_many_recommendations_as_products_allow(spark):
    bought = read_table(spark, ROOT, "order_lines").where("CustomerID IS NOT NULL AND ProductID IS NOT NULL")
    n_products = bought.select("ProductID").distinct().count()
    left = {r.CustomerID: n_products - r.n for r in
            bought.groupBy("CustomerID").agg(F.countDistinct("ProductID").alias("n")).collect()}
    got = {r.CustomerID: r["count"] for r in
           models.product_recommendations(spark, ROOT, per_customer=3).groupBy("CustomerID").count().collect()}
    assert got == {customer: min(3, n) for customer, n in left.items() if n}


def test_tiles_give_the_same_products_as_all_scores(spark):
    """Random factors, made up for the test; small tiles, so that every customer's best come from several."""
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 4)).astype("float32"), rng.normal(size=(30, 4)).astype("float32")
    bought = {(u, int(i)) for u in range(40) for i in rng.choice(30, 1 + 29 * (u == 7), replace=False)}
    frames = [spark.createDataFrame([(k, [float(x) for x in row]) for k, row in enumerate(m)], "id int, features array<float>")
              for m in (users, items)]
    got = best_new_products(*frames, spark.createDataFrame(sorted(bought), "_u int, _i int"), 5,
                            customers_per_tile=16, products_per_tile=8).collect()
    scores = users @ items.T
    want = {(u, i, rank) for u in range(40) for rank, i in enumerate(
        sorted((i for i in range(30) if (u, i) not in bought), key=lambda i: -scores[u, i])[:5], 1)}
    assert {(r["_u"], r["_i"], r["rank"]) for r in got} == want and len(got) == 39 * 5
