"""Continuous loading of landed files into raw tables.

Each entity is one Structured Streaming query over its landing folder. The
file source remembers every path it has read in the query's checkpoint, so a
file loads once; a file rewritten in place under a loaded name is not read
again, while a re-delivered file under a new name (``*_resend.csv``) is.
Files are taken oldest first (modification time), ``max_files`` per
micro-batch.

Every micro-batch is converted once (kept on the executors' disks), then its accepted rows are
appended to the raw table and its rejected rows to the quarantine, each as
partition ``_batch=<id>`` with a folder for every attempt. An attempt counts once Spark
has marked it as complete. A micro-batch replayed after a failure is skipped if an
attempt is complete and written anew if not, so restarting on the same checkpoint
loses nothing, loads nothing twice and deletes no file. Read such tables with
``read_batches``, which leaves incomplete attempts out.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.sources import landed as L
from martkit.sources.files import entity_folder, relative_path

FORMATS = {"csv": "*.csv", "parquet": "*.parquet"}


def file_stream(spark: SparkSession, root: str, entity: str, fmt: str = "csv",
                max_files: int | None = 1000, max_age: str = "36500d") -> DataFrame:
    """A streaming DataFrame of an entity's landed files: text fields plus ``_file``.

    ``max_files`` bounds a micro-batch, so a backlog of files (a first run, a
    restart after a long stop) is loaded in several bounded micro-batches.
    Files older than the newest one by more than ``max_age`` are never read; the default
    covers all files, however late they arrive.
    """
    reader = spark.readStream.schema(L.text_schema(entity)).option("latestFirst", False) \
        .option("maxFileAge", max_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{entity_folder(root, entity)}/*/*/*/{FORMATS[fmt]}"
    if fmt == "csv":
        df = reader.option("header", True).option("quote", '"').option("escape", '"') \
            .option("mode", "PERMISSIVE").csv(path)
    else:
        df = reader.parquet(path)
    return df.select(*[f.name for f in L.ENTITIES[entity]],
                     relative_path(F.col("_metadata.file_path"), root).alias("_file"))


def _complete_attempts(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of the attempts that Spark has marked as complete, one for each micro-batch."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_batch={batch}/_attempt=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    first = {}
    for folder in sorted(str(f.getPath().getParent()) for f in found):
        first.setdefault(folder.rsplit("/", 1)[0], folder)
    return list(first.values())


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete micro-batches with their ``_batch``, or None if there are none."""
    folders = _complete_attempts(spark, path)
    return spark.read.option("basePath", path).parquet(*folders).drop("_attempt") if folders else None


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of a micro-batch unless an earlier attempt did so completely."""
    if not _complete_attempts(df.sparkSession, path, str(batch_id)):
        df.drop("_batch").write.parquet(f"{path}/_batch={batch_id}/_attempt=a{uuid.uuid4().hex}")


def start_ingest(stream: DataFrame, entity: str, raw_path: str, quarantine_path: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading a file stream into the raw table and the quarantine."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        conv = L.convert(batch, entity).withColumn("_batch", F.lit(batch_id)).persist(StorageLevel.DISK_ONLY)
        try:
            write_batch_once(L.accepted(conv, entity, keep=("_batch",)), raw_path, batch_id)
            write_batch_once(L.rejected(conv, entity).withColumn("_batch", F.lit(batch_id)), quarantine_path,
                             batch_id)
        finally:
            conv.unpersist()

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_table(spark: SparkSession, raw_path: str, entity: str) -> DataFrame:
    """The raw table written by a stream, without its batch column."""
    names = [f.name for f in L.ENTITIES[entity]]
    df = read_batches(spark, raw_path)
    if df is None:
        return spark.createDataFrame([], L.typed_schema(entity)).withColumn("_file", F.lit(None).cast("string")) \
            .withColumn("_loaded_at", F.lit(None).cast("timestamp_ntz"))
    return df.select(*names, "_file", "_loaded_at")


def quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    df = read_batches(spark, quarantine_path)
    if df is None:
        return spark.createDataFrame([], L.REJECTED_SCHEMA)
    return df.select("entity", "record_id", "field", "reason", "value", "_file")
