"""Streaming upsert: keep the latest version of every key.

The latest version per key is kept by a streaming aggregation (``max`` of
the ordering columns followed by the row) in Spark's state store: the state is partitioned by
key across executors, checkpointed, and restored after a failure or restart.
In update mode each micro-batch emits the current version of the keys it
touched; those rows are appended to a change log partitioned by ``_batch``
(idempotent per micro-batch). The table is the last change of every key, so
a write costs the size of the micro-batch, not of the table, and the result
does not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.operators.merge import latest_per_key
from martkit.streaming.ingest import read_batches, write_batch_once


def latest_state(stream: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Streaming aggregate: per key, the row with the greatest ``order`` (then the whole row)."""
    cols = stream.columns
    ordered = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*[F.col(c) for c in cols]).alias("_row"))
    return stream.groupBy(*keys).agg(F.max(ordered).alias("_m")).select(
        *[F.col(f"_m._row.{c}").alias(c) for c in cols])


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_upsert(stream: DataFrame, keys: list[str], order: list[str], log_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start keeping the latest row per key of ``stream``, logging changes to ``log_path``.

    When the session names no state store provider, the RocksDB provider is
    used: the state (one row per key) then lives off the JVM heap on executor
    disks and is checkpointed incrementally, so it can hold far more keys than
    executor memory.
    """
    spark = stream.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def log_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch_once(changed.withColumn("_batch", F.lit(batch_id)), log_path, batch_id)

    writer = (latest_state(stream, keys, order).writeStream.outputMode("update")
              .foreachBatch(log_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, log_path: str, keys: list[str], columns: list[str],
                  base_path: str | None = None) -> DataFrame:
    """The upserted table: the last logged change of every key.

    With ``base_path`` (a table written by ``compact``) only the micro-batches
    after the compacted one are read from the log.
    """
    log = read_batches(spark, log_path)
    if log is None:
        raise ValueError(f"no change log at {log_path}")
    rows = log.select(*columns, "_batch")
    if base_path is not None:
        base = spark.read.parquet(base_path).select(*columns, "_batch")
        upto = base.agg(F.max("_batch")).first()[0]
        rows = base.unionByName(rows.where(F.col("_batch") > F.lit(upto)) if upto is not None else rows)
    return latest_per_key(rows, keys, ["_batch"]).select(*columns)


def compact(spark: SparkSession, log_path: str, keys: list[str], columns: list[str], out_path: str,
            base_path: str | None = None) -> DataFrame:
    """Write the current table, as of the newest logged micro-batch, to a new folder.

    Later reads pass the result as ``base_path`` to ``current_table`` and read
    only the log written after it. Nothing is deleted.
    """
    log = read_batches(spark, log_path)
    upto = log.agg(F.max("_batch")).first()[0]
    rows = current_table(spark, log_path, keys, columns, base_path)
    rows.withColumn("_batch", F.lit(upto).cast(log.schema["_batch"].dataType)) \
        .write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
