"""Spark session settings the library relies on, and the shared work folder.

Every job in this package is a plan of DataFrame operations; the session only
needs a few settings so that results are stable and plans scale:

* ``spark.sql.session.timeZone = UTC``: audit and validity times are
  ``timestamp_ntz`` and calendar days of load times are computed in UTC.
* adaptive query execution on, with skew-join splitting and partition
  coalescing, so joins of the large sales table with indicator rows survive a
  hot store, and small joins turn into broadcasts only when runtime statistics
  prove the side is small.
* no generated method beyond 8,000 bytes: the JVM never compiles longer ones, so
  steps that convert many fields would run interpreted, at half the speed.
* at most 32 tasks to list the files of many folders, not one for each folder: streams
  list theirs again for every micro-batch, which would take longer than small loads.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library expects to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "martkit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    On a cluster the caller normally supplies the session; this helper is for
    local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Jobs that must cut lineage or keep state write under the folder the cluster
    names in ``spark.checkpoint.dir``. It must be shared storage (HDFS, object
    store, or a shared mount) so that a lost executor or a restarted driver
    still finds the files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
        # a single-machine session has no shared storage to name; its own
        # temporary folder is shared by all of its executor threads
        root = tempfile.mkdtemp(prefix="martkit-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
