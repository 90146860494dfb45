"""Streaming load of the weekly sales fact with the strict global high-water mark.

Each micro-batch appends the fact rows of its sales rows dated after the
newest date already in the fact (the first micro-batch creates the fact from
all its rows). The mark is read from the newest earlier micro-batch partition of the stored
fact (never from the micro-batch's own partition), so its cost does not grow
with the fact; a replayed micro-batch whose partition was already committed is
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.plans.mart import EMPTY_FACT_MARK, build_sales_fact
from martkit.streaming.ingest import read_batches, write_batch_once


def start_sales_fact(sales: DataFrame, indicators: DataFrame, fact_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    spark = sales.sparkSession

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stored = read_batches(spark, fact_path)
        earlier = None if stored is None else stored.where(F.col("_batch") < batch_id)
        # partition values only: which earlier micro-batches appended rows
        newest = None if earlier is None else earlier.agg(F.max("_batch")).first()[0]
        if newest is None:
            rows = batch
        else:
            # rows appended after the first micro-batch are newer than all earlier
            # rows, so the newest non-empty micro-batch holds the greatest date
            mark = earlier.where(F.col("_batch") == F.lit(newest)).agg(F.max("date")).first()[0]
            if mark is None:
                mark = earlier.agg(F.max("date")).first()[0] or EMPTY_FACT_MARK
            rows = batch.where(F.col("date") > F.lit(mark))
        write_batch_once(build_sales_fact(rows, indicators).withColumn("_batch", F.lit(batch_id)), fact_path,
                         batch_id)

    writer = sales.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
