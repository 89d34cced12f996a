"""Models over the sales history, trained with Spark ML or with plain aggregations.

* ``customer_segments_clustering``: k-means (k = 5) on standardised recency,
  frequency and spend; several seeded runs, keeping the lowest cost.
* ``late_shipment_model``: logistic regression predicting, from what is known
  at order time, whether a line ships after its due date; trained on earlier
  orders and scored on a later, held-out period.
* ``product_recommendations``: implicit-feedback ALS on customer-product
  purchase counts, recommending products the customer has not bought.
* ``forecast_monthly_revenue``: per category, a least-squares trend on monthly
  revenue times a month-of-year seasonal index, both computed with group-by
  aggregations (no per-category Python).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.ranking import add_running_totals
from martflow.operators.recommend import best_new_products
from martflow.plans.customer_reports import RFM_AS_OF
from martflow.plans.sales_reports import category_reach, revenue_lines
from martflow.session import checkpoint_dir, scratch_root
from martflow.sources.tables import read_table

SEGMENTS = 5
KMEANS_RUNS = 10
FORECAST_AS_OF = "2026-01-01"
MODEL_HOLDOUT_FROM = "2025-01-01"


def customer_features(spark: SparkSession, root: str, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency in days, distinct orders and exact spend per customer."""
    lines = revenue_lines(spark, root).where(F.col("CustomerID").isNotNull())
    return lines.groupBy("CustomerID").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("OrderDate")).cast("double")
        .alias("recency_days"),
        F.countDistinct("SalesOrderID").cast("double").alias("frequency"),
        F.sum("_rev").cast("double").alias("monetary"))


def customer_segments_clustering(spark: SparkSession, root: str, k: int = SEGMENTS,
                                 runs: int = KMEANS_RUNS) -> DataFrame:
    """A k-means segment (0..k-1) for every customer."""
    feats = customer_features(spark, root)
    assembled = VectorAssembler(inputCols=["recency_days", "frequency", "monetary"],
                                outputCol="_raw").transform(feats)
    scaled = (StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
              .fit(assembled).transform(assembled).select("CustomerID", "features").cache())
    best = None
    for seed in range(runs):
        model = KMeans(k=k, seed=seed, initMode="k-means||", maxIter=50, tol=1e-6).fit(scaled)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    out = best[1].transform(scaled).select("CustomerID",
                                           F.col("prediction").cast("bigint").alias("segment"))
    scaled.unpersist()
    return out


def _line_features(spark: SparkSession, root: str) -> DataFrame:
    lines = revenue_lines(spark, root).where(
        F.col("ShipDate").isNotNull() & F.col("DueDate").isNotNull())
    products = read_table(spark, root, "products").groupBy("ProductID").agg(
        F.max("ListPrice").cast("double").alias("list_price"),
        F.max(F.col("MakeFlag").cast("int")).cast("double").alias("make_flag"),
        F.min("SubCategoryID").alias("SubCategoryID"))
    vendors = read_table(spark, root, "vendor_accounts").select("VendorID", "CreditRating",
                                                              "ActiveFlag")
    supply = (read_table(spark, root, "vendor_product")
              .join(vendors, "VendorID")
              .groupBy("ProductID").agg(
                  F.count("*").cast("double").alias("vendor_count"),
                  F.min("CreditRating").cast("double").alias("best_credit"),
                  F.max(F.col("ActiveFlag").cast("int")).cast("double").alias("any_active")))
    employees = read_table(spark, root, "employees").select("EmployeeID", "Territory")
    df = (lines.join(products, "ProductID", "left")
          .join(supply, "ProductID", "left")
          .join(employees, "EmployeeID", "left"))
    return df.select(
        "SalesOrderID", "SalesOrderDetailID", "OrderDate",
        (F.col("ShipDate") > F.col("DueDate")).cast("double").alias("label"),
        F.datediff("DueDate", "OrderDate").cast("double").alias("lead_days"),
        F.col("OrderQty").cast("double").alias("qty"),
        F.col("UnitPriceDiscount").cast("double").alias("discount"),
        F.coalesce(F.col("list_price"), F.lit(0.0)).alias("list_price"),
        F.coalesce(F.col("make_flag"), F.lit(0.0)).alias("make_flag"),
        F.coalesce(F.col("vendor_count"), F.lit(0.0)).alias("vendor_count"),
        F.coalesce(F.col("best_credit"), F.lit(6.0)).alias("best_credit"),
        F.coalesce(F.col("any_active"), F.lit(0.0)).alias("any_active"),
        F.when(F.col("CustomerID").isNull(), 1.0).otherwise(0.0).alias("no_customer"),
        F.coalesce(F.col("Territory"), F.lit("none")).alias("territory"),
        F.coalesce(F.col("SubCategoryID").cast("string"), F.lit("none")).alias("subcategory"),
        F.month("OrderDate").cast("string").alias("month"),
        F.dayofweek("OrderDate").cast("string").alias("weekday"),
        lead_bucket(F.datediff("DueDate", "OrderDate")).alias("lead_bucket"))


def lead_bucket(days):
    """Promised lead time as a category: lateness depends on it far from linearly."""
    return (F.when(days < 0, F.lit("due_before_order"))
            .when(days > 60, F.lit("over_60"))
            .otherwise(days.cast("string")))


def late_shipment_model(spark: SparkSession, root: str,
                        holdout_from: str = MODEL_HOLDOUT_FROM) -> DataFrame:
    """Held-out quality of a late-shipment classifier trained on earlier orders.

    One row per split: rows, late share, area under ROC, accuracy at 0.5, and the log loss of the
    model and of always saying the training rows' late share.
    """
    checkpoint_dir(spark)
    data = _line_features(spark, root).checkpoint()
    cats = ["territory", "subcategory", "month", "weekday", "lead_bucket"]
    nums = ["lead_days", "qty", "discount", "list_price", "make_flag", "vendor_count",
            "best_credit", "any_active", "no_customer"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                            outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
              VectorAssembler(inputCols=nums + [f"{c}_oh" for c in cats], outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                 regParam=0.01)]
    cutoff = F.lit(holdout_from).cast("date")
    train = data.where(F.col("OrderDate") < cutoff)
    test = data.where(F.col("OrderDate") >= cutoff)
    # A fitted model keeps its training summary, and with it the session, which can't be
    # sent to tasks once the session has observed a query.  A saved copy has none.
    path = scratch_root(spark, "late-shipment-model")
    Pipeline(stages=stages).fit(train).write().save(path)
    model = PipelineModel.load(path)
    base = train.agg(F.avg("label")).first()[0]
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for name, part in [("train", train), ("holdout", test)]:
        scored = model.transform(part)
        stats = scored.agg(F.count("*").alias("n"), F.avg("label").alias("late"),
                           F.avg((F.col("prediction") == F.col("label")).cast("double"))
                           .alias("acc"),
                           log_loss(vector_to_array("probability")[1]).alias("loss"),
                           log_loss(F.lit(base)).alias("base_loss")).first()
        auc = evaluator.evaluate(scored) if stats["n"] else None
        rows.append((name, int(stats["n"]), stats["late"], auc, stats["acc"], stats["loss"], stats["base_loss"]))
    return spark.createDataFrame(
        rows, "split string, rows bigint, late_share double, auc double, accuracy double, log_loss double, "
              "base_log_loss double")


def log_loss(probability: Column) -> Column:
    """Mean negative log-likelihood of ``label`` under the stated probability of 1."""
    of_label = F.when(F.col("label") == 1, probability).otherwise(1 - probability)
    return F.avg(-F.ln(F.greatest(of_label, F.lit(1e-15))))


def dense_ids(keys: DataFrame, key: str, name: str) -> DataFrame:
    """Integer ids 0..n-1 for distinct ``key`` values, assigned without collecting them."""
    ranked = add_running_totals(keys, [F.asc(key)], position="_pos")
    return ranked.select(key, (F.col("_pos") - 1).cast("int").alias(name))


def product_recommendations(spark: SparkSession, root: str, per_customer: int = 10) -> DataFrame:
    """Up to ``per_customer`` products per customer that it has not bought, ranked by ALS score."""
    checkpoint_dir(spark)
    lines = read_table(spark, root, "order_lines").where(
        F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
    counts = lines.groupBy("CustomerID", "ProductID").agg(F.count("*").cast("float").alias("n"))
    user_ids = dense_ids(counts.select("CustomerID").distinct(), "CustomerID", "_u")
    item_ids = dense_ids(counts.select("ProductID").distinct(), "ProductID", "_i")
    indexed = (counts.join(user_ids, "CustomerID").join(item_ids, "ProductID")
               .select("_u", "_i", "n").checkpoint())
    als = ALS(userCol="_u", itemCol="_i", ratingCol="n", implicitPrefs=True, rank=16,
              maxIter=10, regParam=0.05, alpha=10.0, seed=7, coldStartStrategy="drop")
    model = als.fit(indexed)
    ranked = best_new_products(model.userFactors, model.itemFactors, indexed.select("_u", "_i"), per_customer)
    out = (ranked.join(user_ids, "_u").join(item_ids, "_i")
           .select("CustomerID", "ProductID", F.col("rank").cast("bigint"),
                   F.col("score").cast("double")))
    return out


def forecast_monthly_revenue(spark: SparkSession, root: str, as_of: str = FORECAST_AS_OF,
                             horizon: int = 3) -> DataFrame:
    """Revenue forecast per category for the ``horizon`` months from ``as_of``.

    Trend: least-squares line through all of the category's monthly revenue
    before ``as_of``.  Season: the mean ratio of actual to
    trend for each calendar month.  Forecast = trend x season (season 1 when a
    month has no history).
    """
    start = F.lit(as_of).cast("date")
    lines = revenue_lines(spark, root).where(F.col("OrderDate") < start)
    reach = category_reach(spark, root)
    by_cat = lines.join(reach, "ProductID")
    month = F.trunc("OrderDate", "month")
    monthly = by_cat.groupBy("CategoryName", month.alias("_m")).agg(
        F.sum("_rev").cast("double").alias("y"))
    t = F.months_between(F.col("_m"), start).cast("double")
    monthly = monthly.withColumn("t", t)
    fit = monthly.groupBy("CategoryName").agg(
        F.count("*").alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"))
    fit = fit.withColumn("slope", F.when(F.col("var") > 0, F.col("cov") / F.col("var"))
                         .otherwise(F.lit(0.0)))
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt"))
    trend = F.col("intercept") + F.col("slope") * F.col("t")
    season = (monthly.join(fit.select("CategoryName", "intercept", "slope"), "CategoryName")
              .where(trend > 0)
              .groupBy("CategoryName", F.month("_m").alias("_moy"))
              .agg(F.avg(F.col("y") / trend).alias("season")))
    future = fit.select("CategoryName", "intercept", "slope",
                        F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_h"))
    future = future.withColumn("_m", F.add_months(F.lit(as_of).cast("date"), F.col("_h")))
    future = future.withColumn("t", F.months_between(F.col("_m"), start).cast("double"))
    out = future.join(season, (future["CategoryName"] == season["CategoryName"])
                      & (F.month(future["_m"]) == season["_moy"]), "left")
    forecast = F.greatest(F.lit(0.0), trend * F.coalesce(F.col("season"), F.lit(1.0)))
    return out.select(future["CategoryName"],
                      F.date_format(future["_m"], "yyyy-MM").alias("forecast_month"),
                      (F.col("_h") + 1).cast("bigint").alias("months_ahead"),
                      F.round(forecast, 2).alias("forecast_revenue"))
