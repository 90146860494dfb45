"""Reading landed entity files: CSV, JSON arrays and Parquet, plus the file listing.

Files sit under ``<root>/landing/<entity>/YYYY/MM/DD/``. Every reader uses the
entity's declared fields as an explicit all-text schema (never inference),
adds ``_file`` (the path relative to ``root``) and leaves conversion to
``martkit.sources.landed``, so all three formats load by the same rules.

* CSV: one header line per file, ``"`` quoting with doubled inner quotes.
  Short rows get NULL for their missing trailing fields and extra fields are
  dropped. Files are split by Spark like any text input; a quoted newline
  would need ``multiLine``, which makes files unsplittable, so it is opt-in.
* JSON: one array of objects per file. One task reads a file, of up
  to 2 GiB; a file with invalid UTF-8 or a duplicate key inside an object is
  refused whole and reported by ``read_json_files``.
* Parquet: files with the fields as text columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.tables import write_table
from martkit.session import new_work_dir
from martkit.sources.landed import ENTITIES, text_schema


def entity_folder(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/landing/{entity}"


def relative_path(uri: Column, root: str) -> Column:
    """The part of a file URI after ``root`` (given with or without a scheme), decoded.

    URIs write blanks and other characters as ``%20`` and the like. A file outside of
    ``root`` fails the job.
    """
    base = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//)?", "", root.rstrip("/"))
    path = F.when(uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)
    start = F.instr(path, f"{base}/")
    return F.when(start > 0, F.substring(path, start + len(base) + 1, F.length(path))).otherwise(
        F.raise_error(F.concat(F.lit(f"not below {base}: "), path)))


def read_text_csv(spark: SparkSession, path: str, fields: list[str], header: bool = True,
                  multi_line: bool = False) -> DataFrame:
    """CSV files under ``path`` with the given fields, all as text, in file order.

    ``"`` quotes fields and doubles inside them; unquoted empty fields read as
    NULL; short rows are padded with NULL and extra fields are dropped
    (permissive mode). Nothing is inferred.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    return (spark.read.schema(schema)
            .option("header", header).option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE").option("multiLine", multi_line)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .csv(path))


def read_csv_files(spark: SparkSession, root: str, entity: str, multi_line: bool = False) -> DataFrame:
    """Every CSV file of an entity as text fields plus ``_file``."""
    df = read_text_csv(spark, entity_folder(root, entity), [f.name for f in ENTITIES[entity]],
                       multi_line=multi_line)
    return df.select("*", relative_path(F.col("_metadata.file_path"), root).alias("_file"))


def _json_reason(text: Column, items: Column) -> Column:
    """Why a JSON file can't be read as an array, or NULL: ``items`` are the array's elements as text, NULL if it can't be read.

    ``utf8``: bytes that aren't UTF-8. ``octal``: a number with a leading zero. ``syntax``: anything else that isn't an
    array of JSON values.
    """
    lenient = F.from_json(text, "array<string>", {"allowNumericLeadingZeros": "true"})
    return F.when(~F.is_valid_utf8(text), "utf8").when(items.isNull(), F.when(lenient.isNotNull(), "octal").otherwise("syntax"))


def read_json_files(spark: SparkSession, root: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """(rows, refused files): every element of every JSON array file of an entity.

    A refused file gives no rows, only its ``_file`` and the ``reason``; ``duplicate_key`` is an object that names a
    field twice. One task splits a file into its elements; these are spread over all tasks and parsed
    there, once, into a work table that both results read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.json").load(entity_folder(root, entity))
             .select("content", relative_path(F.col("_metadata.file_path"), root).alias("_file")))
    text = files.select("_file", F.col("content").cast("string").alias("_text")).withColumn(
        "_items", F.from_json("_text", "array<string>"))
    judged = text.select("_file", "_items", _json_reason(F.col("_text"), F.col("_items")).alias("_refusal"))
    elems = judged.select("_file", "_refusal", F.posexplode(F.when(F.col("_refusal").isNull(), F.col("_items")).otherwise(
        F.array(F.lit(None).cast("string")))).alias("_at", "_text")).repartition("_file", "_at")
    parsed = elems.withColumn("_e", F.try_parse_json("_text"))
    fields = [F.try_variant_get("_e", f"$.{f.name}", "string").alias(f.name) for f in ENTITIES[entity]]
    twice = F.when(F.col("_text").isNotNull() & F.col("_e").isNull(), "duplicate_key")
    read = write_table(parsed.select(*fields, "_file", F.coalesce("_refusal", twice).alias("reason")), new_work_dir(spark, f"json_{entity}"))
    refused = read.where("reason is not null").select("_file", "reason").distinct()
    return read.drop("reason").join(refused, "_file", "left_anti").select(*[f.name for f in ENTITIES[entity]], "_file"), refused


def read_parquet_files(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Every Parquet file of an entity, fields as text, plus ``_file``."""
    df = (spark.read.schema(text_schema(entity)).option("recursiveFileLookup", True)
          .option("pathGlobFilter", "*.parquet").parquet(entity_folder(root, entity)))
    return df.select(*[f.name for f in ENTITIES[entity]],
                     relative_path(F.col("_metadata.file_path"), root).alias("_file"))


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Path, size and modification time of every file under ``root/landing`` (contents are not read).

    Empty files are left out, as Spark's readers skip them.
    """
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
          .option("pathGlobFilter", pattern).load(f"{root.rstrip('/')}/landing"))
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), "length",
                     F.col("modificationTime").alias("modified_at"))
