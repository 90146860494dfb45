"""Publishing results: views for staging, Parquet folders for tables.

A rebuilt or merged table is written to a new folder and the table name is
pointed at it. Overwriting the folder a plan is still reading would delete
its input half way, so a rewrite never targets its own input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under a name without storing rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, name: str | None = None, partition_by=None) -> DataFrame:
    """Write a new table folder (refusing to replace one) and return it, registered as ``name``."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out


def append_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Append rows to a table folder, creating it on the first run."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
