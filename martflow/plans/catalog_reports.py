"""Checks on the product and employee dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.hierarchy import walk_to_top
from martflow.sources.tables import read_table

PRODUCT_COLUMNS = ["ProductID", "ProductNumber", "ProductName", "ModelName", "MakeFlag",
                   "StandardCost", "ListPrice", "SubCategoryID"]


def product_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products exported with more than one distinct version, and how they differ."""
    versions = read_table(spark, root, "products").select(*PRODUCT_COLUMNS).distinct()
    subcat_values = (F.countDistinct("SubCategoryID")
                     + F.max(F.col("SubCategoryID").isNull().cast("int")))
    agg = versions.groupBy("ProductID").agg(
        F.count("*").cast("bigint").alias("versions"),
        F.min("ListPrice").alias("min_list_price"), F.max("ListPrice").alias("max_list_price"),
        (subcat_values > 1).alias("subcategory_conflict"))
    return agg.where(F.col("versions") > 1)


def manager_chain_levels(spark: SparkSession, root: str) -> DataFrame:
    """Depth and top manager of each employee's reporting chain, checked against its level."""
    employees = read_table(spark, root, "employees")
    chains = walk_to_top(employees, "EmployeeID", "ManagerID")
    return chains.join(employees.select("EmployeeID", "OrganizationLevel"), "EmployeeID").select(
        "EmployeeID", "depth", "top_manager_id",
        F.when(F.col("depth").isNotNull(),
               F.col("depth") == F.col("OrganizationLevel")).alias("level_matches"))
