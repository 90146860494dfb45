"""Storage of a Type 2 history: closed versions append-only, current versions per run.

A closed version never changes again, so closed rows are appended under
``<root>/closed`` and never rewritten. The current version of every key is
written under ``<root>/current`` in a new ``run=<id>`` partition by each run.
A run writes its closed rows first and its current rows last: the current
partition is the run's commit mark, and closed rows of a run without one (a
run that stopped half way) are ignored. A run therefore costs the changed and
current rows, not the whole history, and no file is ever deleted or replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.tables import read_if_exists

RUN = "run"


def new_run_id() -> str:
    """A run id that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def current_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Current versions written by the latest committed run, or None before the first run."""
    cur = read_if_exists(spark, f"{root}/current")
    if cur is None:
        return None
    latest = cur.agg(F.max(RUN)).first()[0]
    return cur.where(F.col(RUN) == F.lit(latest)).drop(RUN)


def read_history(spark: SparkSession, root: str, latest: str | None = None) -> DataFrame | None:
    """The whole history: committed closed versions plus the latest current versions.

    ``latest`` is the newest committed run when the caller knows it (it just
    wrote it); otherwise it is read from the current partitions.
    """
    cur = read_if_exists(spark, f"{root}/current")
    if cur is None:
        return None
    if latest is None:
        latest = cur.agg(F.max(RUN)).first()[0]
    current = cur.where(F.col(RUN) == F.lit(latest)).drop(RUN)
    closed = read_if_exists(spark, f"{root}/closed")
    if closed is None:
        return current
    committed = cur.select(RUN).distinct()
    return closed.join(committed, RUN, "left_semi").drop(RUN).unionByName(current.select(*closed.drop(RUN).columns))


def write_run(history: DataFrame, root: str, run_id: str | None = None) -> str:
    """Store the result of one run: its closed rows appended, then its current rows."""
    run_id = run_id or new_run_id()
    tagged = history.withColumn(RUN, F.lit(run_id)).persist(StorageLevel.DISK_ONLY)  # both writes read one computation
    try:
        tagged.where(~F.col("is_current")).write.mode("append").partitionBy(RUN).parquet(f"{root}/closed")
        tagged.where(F.col("is_current")).write.mode("append").partitionBy(RUN).parquet(f"{root}/current")
    finally:
        tagged.unpersist()
    return run_id
