"""Jobs that load the landed entity files into typed raw tables.

Six entities land as daily files: customers, products, stores, orders, order
items and suppliers. Each load converts every field, appends the accepted rows
to the entity's raw table and writes the rejected rows to a quarantine table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.merge import update_where_in
from martkit.operators.tables import append_table, write_table
from martkit.session import configure, new_work_dir
from martkit.sources import files, tables
from martkit.sources import landed as L

# Cut-off for the load status report: files arrived by then are loaded.
STATUS_AS_OF = dt.datetime(2023, 7, 1)


def _landed(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    configure(spark)
    return tables.landed(spark, folder, entity)


def load_entity(spark: SparkSession, folder: str, entity: str, root: str | None = None):
    """Load one landed entity into ``<root>/raw_<entity>`` and ``<root>/rejected_<entity>``."""
    root = root or new_work_dir(spark, "raw")
    return L.write_load(_landed(spark, folder, entity), entity, f"{root}/raw_{entity}",
                        f"{root}/rejected_{entity}")


def load_json_files(spark: SparkSession, root: str, entity: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load an entity's JSON files below ``root`` into tables below ``out``; returns accepted rows, rejected rows, refused files.

    A file that breaks the format is refused whole and noted with its reason in
    ``<out>/refused_<entity>``; all others load.
    """
    rows, refused = files.read_json_files(spark, root, entity)
    append_table(refused, f"{out}/refused_{entity}")
    loaded, rejected = L.write_load(rows, entity, f"{out}/raw_{entity}", f"{out}/rejected_{entity}")
    return loaded, rejected, spark.read.schema("_file string, reason string").parquet(f"{out}/refused_{entity}")


def load_json_landing(spark: SparkSession, root: str) -> DataFrame:
    """Load the JSON files of all six entities; one row per file with its reason of refusal or its row counts."""
    configure(spark)
    out, counts = new_work_dir(spark, "raw"), []
    with ThreadPoolExecutor(max_workers=len(L.ENTITIES)) as pool:
        loads = list(pool.map(lambda e: load_json_files(spark, root, e, out), L.ENTITIES))
    for loaded, rejected, refused in loads:
        none = F.lit(None).cast("string")
        counts += [loaded.select("_file", none.alias("reason"), F.lit(1).alias("ok"), F.lit(0).alias("bad")),
                   rejected.select("_file", none.alias("reason"), F.lit(0).alias("ok"), F.lit(1).alias("bad")),
                   refused.select("_file", "reason", F.lit(0).alias("ok"), F.lit(0).alias("bad"))]
    per_file = reduce(DataFrame.unionByName, counts).groupBy(F.col("_file").alias("path")).agg(
        F.max("reason").alias("reason"), F.sum("ok").alias("ok"), F.sum("bad").alias("bad"))
    listed = files.list_files(spark, root, "*.json").select("path")  # a sound file may have no rows at all
    return listed.join(per_file, "path", "left").select(
        "path", F.split_part("path", F.lit("/"), F.lit(2)).alias("entity"), "reason",
        F.coalesce("ok", F.lit(0)).cast("bigint").alias("rows_loaded"), F.coalesce("bad", F.lit(0)).cast("bigint").alias("rows_rejected"))


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed customers into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "customers")[0]


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed products into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "products")[0]


def load_landed_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed store records into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "stores")[0]


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed orders into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "orders")[0]


def load_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed order lines into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "order_items")[0]


def load_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load landed suppliers into the typed raw table; rejected rows to quarantine."""
    return load_entity(spark, folder, "suppliers")[0]


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of all six entity loads, written in one job as its own table."""
    parts = [L.rejected(L.convert(_landed(spark, folder, e), e), e) for e in L.ENTITIES]
    path = new_work_dir(spark, "quarantine")
    reduce(DataFrame.unionByName, parts).write.mode("errorifexists").parquet(path)
    return spark.read.schema(L.REJECTED_SCHEMA).parquet(path)


def _all_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    parts = [_landed(spark, folder, e).select("_file", "_arrived_at", F.lit(e).alias("entity"))
             for e in L.ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: entity, arrival time, data lines, whether it is a resend."""
    found = _all_landed_files(spark, folder).groupBy("_file").agg(
        F.min("entity").alias("entity"), F.min("_arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("data_rows"))
    return found.select(F.col("_file").alias("path"), "entity", "arrived_at", "data_rows",
                        F.col("_file").endswith("_resend.csv").alias("is_resend"))


def landed_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file and date field, whether dates with slashes put the month or the day first.

    Every reading that doesn't fit all of a file's dates is ruled out; ``ambiguous`` files fit both.
    """
    parts = []
    for entity, fields in L.ENTITIES.items():
        dates = F.array(*[F.struct(F.lit(f.name).alias("field"), F.split_part(F.trim(f.name), F.lit(" "), F.lit(1)).alias("date"))
                          for f in fields if f.kind in ("date", "timestamp")])
        parts.append(_landed(spark, folder, entity).select("_file", F.lit(entity).alias("entity"), F.inline(dates)))
    slashed = reduce(DataFrame.unionByName, parts).where(F.col("date").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"))
    counts = slashed.groupBy(F.col("_file").alias("path"), "entity", "field").agg(
        F.count("*").alias("slashed"), *[F.count(F.try_to_timestamp("date", F.lit(form))).alias(name)
                                         for name, form in (("month_first", "MM/dd/yyyy"), ("day_first", "dd/MM/yyyy"))])
    month, day = F.col("month_first") == F.col("slashed"), F.col("day_first") == F.col("slashed")
    return counts.withColumn("date_order", F.when(month & day, "ambiguous").when(month, "month_first").when(day, "day_first").otherwise("mixed"))


def ingest_status(spark: SparkSession, folder: str, as_of: dt.datetime = STATUS_AS_OF) -> DataFrame:
    """Per landed file at a cut-off: loaded or pending, with accepted and rejected rows.

    One pass per entity: the rows are converted and counted per file in the
    same aggregate that reads the file's arrival time.
    """
    parts = []
    for e in L.ENTITIES:
        conv = L.convert(_landed(spark, folder, e), e, keep=("_arrived_at",))
        ok = F.col("_fault").isNull()
        parts.append(conv.groupBy("_file").agg(
            F.min("_arrived_at").alias("arrived_at"), F.count_if(ok).alias("ok"),
            F.count_if(~ok).alias("bad")).withColumn("entity", F.lit(e)))
    found = reduce(DataFrame.unionByName, parts)
    loaded = F.col("arrived_at") <= F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return found.select(
        F.col("_file").alias("path"), "entity", "arrived_at",
        F.when(loaded, "loaded").otherwise("pending").alias("status"),
        F.when(loaded, F.col("ok")).otherwise(0).cast("bigint").alias("rows_loaded"),
        F.when(loaded, F.col("bad")).otherwise(0).cast("bigint").alias("rows_rejected"))


def mark_resent_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines with ``is_superseded`` set on the rows of files that were delivered again.

    A file ``x.csv`` is superseded once ``x_resend.csv`` has landed, even if all rows of the
    latter were rejected. Sums over the other rows count each delivery once.
    """
    lines = load_entity(spark, folder, "order_items")[0].withColumn("is_superseded", F.lit(False))
    resent = _landed(spark, folder, "order_items").select("_file").distinct().where(F.col("_file").endswith("_resend.csv")).select(
        F.regexp_replace("_file", r"_resend\.csv\z", ".csv").alias("_file"))
    marked = update_where_in(lines, resent, ["_file"], {"is_superseded": True})
    names = [f.name for f in L.ENTITIES["order_items"]]
    return write_table(marked.select(*names, "_file", "is_superseded"), new_work_dir(spark, "raw_order_items"), "raw_order_items")
