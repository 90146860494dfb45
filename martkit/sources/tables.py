"""Reading the mart's input tables.

Inputs are Parquet tables named after their content, one folder per data
set: ``<folder>/<name>.parquet``. Reads are lazy; Catalyst prunes columns and
pushes filters into the Parquet scan, so a job that needs two columns of a
wide table reads only those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "dept_sales_weekly"
STORES = "store_profiles"
INDICATORS = "store_indicators"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SALES)


def store_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORES)


def indicators(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INDICATORS)


def landed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    return read_table(spark, folder, f"landed_{entity}")
