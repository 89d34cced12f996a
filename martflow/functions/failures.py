"""Error messages the target refresh returns for warehouse error codes.

The code table is data: a small literal DataFrame joined by broadcast (it has
a fixed, tiny size), so more codes can be added without touching the logic.
Codes are compared as trimmed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Error code, message prefix or fixed message, and whether the original error text is appended.
FAILURE_MESSAGES = [
    ("100017", "Invalid Date Format: ", True),
    ("100018", "Missing or Incomplete Dates: ", True),
    ("100", "Data Type Mismatch Error: ", True),
    ("99999", "Unexpected Error: ", True),
    ("1003", "Object Not Found Error: ", True),
    ("1004", "Feature Not Supported Error: ", True),
    ("1005", "Resource Limit Exceeded Error: ", True),
    ("10001", "Division by Zero Error: Check for potential division by zero scenarios in your calculations.", False),
    ("1001", "Error: Duplicate entry. Data already exists.", False),
]
DEFAULT_PREFIX = "An error occurred: "


def failure_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(FAILURE_MESSAGES, "code string, text string, append_message boolean")


def failure_message(code_text: Column, append_message: Column, error_message: Column) -> Column:
    """Message for a row already joined to the code table (NULL code columns mean 'any other')."""
    m = F.coalesce(error_message, F.lit(""))
    return (F.when(code_text.isNull(), F.concat(F.lit(DEFAULT_PREFIX), m))
            .when(append_message, F.concat(code_text, m))
            .otherwise(code_text))
