"""Tables whose partitions are replaced one by one.

Rows lie under ``<root>/rows`` by partition value and run. A run that replaces some
partitions writes them beside their earlier contents, then lists them under
``<root>/replaced``; readers take each partition from the last run that lists it. The list is
the run's commit mark: a run that stopped half way changes nothing. Files of other
partitions stay untouched, and no file is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.operators.history import RUN, new_run_id


def is_one_of(column: Column, values: list) -> Column:
    """Whether a column has one of the values, of which None is one like any other."""
    found = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return found | column.isNull() if None in values else found


def replace_partitions(rows: DataFrame, column: str, values: list | None, root: str) -> str:
    """Make ``rows`` the new contents of the partitions ``values`` of ``column``; returns the run's id.

    A listed partition without rows becomes empty; None stands for the partitions that have rows, which are read
    off the written folders, so ``rows`` is worked out once. The values travel through the driver, so choose
    a column with few of them, such as a month or a week.
    """
    run, spark = new_run_id(), rows.sparkSession
    rows.withColumn(RUN, F.lit(run)).hint("rebalance", column).write.mode("append").partitionBy(column, RUN).parquet(f"{root}/rows")
    if values is None:
        written = spark.read.schema(StructType([*rows.schema.fields, StructField(RUN, StringType())])).parquet(f"{root}/rows")
        values = [r[0] for r in written.where(F.col(RUN) == F.lit(run)).select(column).distinct().collect()]
    listed = spark.createDataFrame([("" if v is None else str(v), run) for v in values], f"name string, {RUN} string")
    listed.coalesce(1).write.mode("append").parquet(f"{root}/replaced")
    return run


def read_partitions(spark: SparkSession, root: str, column: str, schema: StructType) -> DataFrame:
    """The table's rows with ``schema``, and the ``run`` that wrote each one's partition.

    Which run holds a partition is a filter on partition values, so replaced files are not opened.
    """
    last = spark.read.parquet(f"{root}/replaced").groupBy("name").agg(F.max(RUN).alias(RUN))
    valid = [f"{r['name']}/{r[RUN]}" for r in last.collect()]  # one for each partition
    stored = spark.read.schema(StructType([*schema.fields, StructField(RUN, StringType())])).parquet(f"{root}/rows")
    held = F.concat_ws("/", F.coalesce(F.col(column).cast("string"), F.lit("")), F.col(RUN))
    return stored.where(held.isin(valid)).select(*schema.names, RUN)
