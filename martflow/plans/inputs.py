"""Loading the warehouse tables a job reads, by their table names under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import read_table

FACT_INPUTS = ["order_lines", "customers", "products", "product_subcategories",
               "product_categories", "vendor_product", "vendor_accounts"]


def fact_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in FACT_INPUTS}


def fact_from_tables(tables: dict[str, DataFrame], lines: DataFrame | None = None,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact over ``tables`` (optionally over other order lines)."""
    from martflow.operators.fact import build_sales_fact
    return build_sales_fact(
        lines if lines is not None else tables["order_lines"],
        tables["customers"], tables["products"], tables["product_subcategories"],
        tables["product_categories"], tables["vendor_product"], tables["vendor_accounts"],
        carry=carry)
