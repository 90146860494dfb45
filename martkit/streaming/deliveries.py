"""Watching daily file feeds: which day's file came on time, late or never.

The clock of the watch is the latest arrival it has seen. A day whose file isn't there when the clock
passes its due time is reported as missing at once, and the report is corrected when the
file arrives. Each micro-batch appends the reports it changes to a log; the last one of every feed and
day counts. The log is also what the next micro-batch compares with, so a restart from the checkpoint
goes on where the watch stopped. It holds a few rows for each feed and day, however many rows the files have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.merge import latest_per_key
from martkit.streaming.ingest import read_batches, write_batch_once

#: A day's file is due at this hour of the next day.
DUE_HOUR = 5
REPORT = ["entity", "day", "status", "first_arrived_at", "minutes_late"]


def file_day(path: Column) -> Column:
    """The day in a path such as ``landing/orders/2023/01/31/orders.csv``; NULL if there is none."""
    return F.try_to_timestamp(F.regexp_extract(path, r"/(\d{4}/\d{2}/\d{2})/", 1), F.lit("yyyy/MM/dd")).cast("date")


def owed_files(spark: SparkSession, entities: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """``(entity, day, due)`` for every file owed from ``first`` to ``last``."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    due = F.date_add("day", 1).cast("timestamp_ntz") + F.expr(f"interval {DUE_HOUR} hours")
    return days.select(F.explode(F.array(*map(F.lit, entities))).alias("entity"), "day", due.alias("due"))


def delivery_states(owed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The state of every owed file, given ``arrivals(entity, day, first_arrived_at)``."""
    late = F.col("first_arrived_at") > F.col("due")
    status = F.when(late, "late").when(F.col("first_arrived_at").isNull(), "missing").otherwise("on_time")
    return owed.join(arrivals, ["entity", "day"], "left").withColumns(
        {"status": status, "minutes_late": F.when(late, F.timestamp_diff("MINUTE", F.col("due"), F.col("first_arrived_at")))})


def start_watch(files: DataFrame, entities: list[str], first: dt.date, last: dt.date, log_path: str, checkpoint: str) -> StreamingQuery:
    """Watch a stream of ``(entity, _file, _arrived_at)`` and log how the owed files fare.

    Repeated rows and files of other days change nothing, except that they move the clock.
    """
    def note(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy("entity", file_day(F.col("_file")).alias("day")).agg(
            F.min("_arrived_at").alias("first_arrived_at"), F.max("_arrived_at").alias("seen")).persist()
        try:
            clock = fresh.agg(F.max("seen")).first()[0]
            log = read_batches(spark, log_path)
            old = None if log is None else latest_per_key(log.where(F.col("_batch") < batch_id), ["entity", "day"], ["_batch"])
            known = fresh.select("entity", "day", "first_arrived_at")
            if old is not None:
                known = known.unionByName(old.select(*known.columns))
            arrivals = known.groupBy("entity", "day").agg(F.min("first_arrived_at").alias("first_arrived_at"))
            states = delivery_states(owed_files(spark, entities, first, last), arrivals)
            states = states.where(F.col("first_arrived_at").isNotNull() | (F.col("due") < F.lit(clock).cast("timestamp_ntz"))).select(*REPORT)
            if old is not None:
                told = old.select("entity", "day", F.struct("status", "first_arrived_at").alias("told"))
                states = states.join(told, ["entity", "day"], "left").where(
                    ~F.col("told").eqNullSafe(F.struct("status", "first_arrived_at"))).select(*REPORT)
            write_batch_once(states, log_path, batch_id)
        finally:
            fresh.unpersist()

    return files.writeStream.foreachBatch(note).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def delivery_report(spark: SparkSession, log_path: str, entities: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """The last report on every owed file; files that nothing was heard of are missing."""
    log, owed = read_batches(spark, log_path), owed_files(spark, entities, first, last)
    if log is None:
        log = spark.createDataFrame([], "entity string, day date, first_arrived_at timestamp_ntz, _batch int")
    return delivery_states(owed, latest_per_key(log, ["entity", "day"], ["_batch"]).select("entity", "day", "first_arrived_at")).select(*REPORT)
