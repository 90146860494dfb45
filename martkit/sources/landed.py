"""Typed raw tables loaded from landed text rows, with a quarantine for bad rows.

A landed row has every field as text plus ``_file`` (the file it came from).
Loading cleans and converts every field to its declared type. A row is
accepted when every non-NULL field converts and no text field is longer than
its declared limit; otherwise it is rejected with the first failing field in
file order and the reason (``length`` or ``format``). Accepted rows are stamped
with ``_loaded_at``. Nothing is de-duplicated: repeated rows, repeated keys and
NULL keys are all appended, exactly like a bulk copy into a raw table.

Fields are cleaned, converted and judged in three projections, one after the other;
accepted and rejected rows are two selections from the last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions import parsing
from martkit.functions.dates import now_column


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text, timestamp, date, decimal, integer, boolean
    limit: int | None = None
    precision: int = 18
    scale: int = 2

    @property
    def spark_type(self) -> str:
        return {"text": "string", "timestamp": "timestamp_ntz", "date": "date",
                "decimal": f"decimal({self.precision},{self.scale})", "integer": "bigint",
                "boolean": "boolean"}[self.kind]


def _text(name, limit):
    return Field(name, "text", limit)


_AUDIT = [Field("created_at", "timestamp"), Field("updated_at", "timestamp")]

# Declared fields of the six landed entities, in file order, with the
# character limits of the raw tables.
ENTITIES: dict[str, list[Field]] = {
    "customers": [
        _text("customer_id", 50), _text("first_name", 100), _text("last_name", 100),
        _text("email", 255), _text("phone", 50), _text("address", 500), _text("city", 100),
        _text("state", 50), _text("zip_code", 20), _text("country", 100), *_AUDIT],
    "products": [
        _text("product_id", 50), _text("product_name", 255), _text("description", 2000),
        _text("category", 100), _text("subcategory", 100), _text("brand", 100),
        Field("unit_price", "decimal"), Field("cost", "decimal"), _text("supplier_id", 50),
        Field("is_active", "boolean"), *_AUDIT],
    "stores": [
        _text("store_id", 50), _text("store_name", 255), _text("store_type", 100),
        _text("address", 500), _text("city", 100), _text("state", 50), _text("zip_code", 20),
        _text("country", 100), _text("region", 100), _text("district", 100),
        _text("manager_name", 200), Field("open_date", "date"),
        Field("square_footage", "integer"), Field("is_active", "boolean"), *_AUDIT],
    "orders": [
        _text("order_id", 50), _text("customer_id", 50), _text("store_id", 50),
        Field("order_date", "date"), Field("order_timestamp", "timestamp"),
        _text("order_status", 50), _text("payment_method", 50),
        Field("total_amount", "decimal"), Field("discount_amount", "decimal"),
        Field("tax_amount", "decimal"), *_AUDIT],
    "order_items": [
        _text("order_item_id", 50), _text("order_id", 50), _text("product_id", 50),
        Field("quantity", "integer"), Field("unit_price", "decimal"),
        Field("discount_percent", "decimal", precision=5, scale=2),
        Field("line_total", "decimal"), Field("created_at", "timestamp")],
    "suppliers": [
        _text("supplier_id", 50), _text("supplier_name", 255), _text("contact_name", 200),
        _text("contact_email", 255), _text("contact_phone", 50), _text("address", 500),
        _text("city", 100), _text("state", 50), _text("country", 100),
        Field("is_active", "boolean"), *_AUDIT],
}

# Landed table of each entity.
LANDED_TABLES = {e: f"landed_{e}" for e in ENTITIES}

REJECTED_SCHEMA = "entity string, record_id string, field string, reason string, value string, _file string"


def text_schema(entity: str) -> T.StructType:
    """All declared fields as nullable strings, in file order: the read schema of a landed file."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in ENTITIES[entity]])


def typed_schema(entity: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, T._parse_datatype_string(f.spark_type), True)
                         for f in ENTITIES[entity]])


def _convert(f: Field, t: Column) -> Column:
    if f.kind == "text":
        return t
    if f.kind == "timestamp":
        return parsing.to_timestamp(t)
    if f.kind == "date":
        return parsing.to_date(t)
    if f.kind == "decimal":
        return parsing.to_decimal(t, f.precision, f.scale)
    if f.kind == "integer":
        return parsing.to_integer(t)
    if f.kind == "boolean":
        return parsing.to_boolean(t)
    raise ValueError(f.kind)


def convert(landed: DataFrame, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``_file``, the typed fields in ``_row``, and ``_fault``.

    ``_fault`` is NULL for accepted rows; otherwise it names the first failing field, the
    reason and the text that failed.
    """
    fields = ENTITIES[entity]
    carried = ["_file", *keep]
    # each step reads the columns of the one before, so a field is cleaned and converted once
    cleaned = landed.select(*carried, *[parsing.clean(F.col(f.name).cast("string")).alias(f"_{f.name}") for f in fields])
    typed = cleaned.select("*", *[_convert(f, F.col(f"_{f.name}")).cast(f.spark_type).alias(f.name) for f in fields])
    fault = F.coalesce(*[_fault(f) for f in fields])
    return typed.select(*carried, F.struct(*[f.name for f in fields]).alias("_row"), fault.alias("_fault"),
                        F.col(f"_{fields[0].name}").alias("_record_id"))


def _fault(f: Field) -> Column:
    """What is wrong with a converted field: its name, the reason and the text; NULL if nothing is."""
    text = F.col(f"_{f.name}")
    reason = F.when(text.isNotNull() & F.col(f.name).isNull(), "format") if f.kind != "text" else F.lit(None).cast("string")
    if f.limit is not None:
        reason = F.when(F.char_length(text) > f.limit, "length").otherwise(reason)
    return F.when(reason.isNotNull(), F.struct(F.lit(f.name).alias("field"), reason.alias("reason"), text.alias("value")))


def accepted(converted: DataFrame, entity: str, now=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows that load: the typed columns, ``_file`` and ``_loaded_at`` (and ``keep``).

    A generator leaves out the rejected rows: the optimizer would move a filter below the
    conversion and convert every field a second time.
    """
    row = F.when(F.col("_fault").isNull(), F.array("_row"))
    return converted.select("_file", *keep, F.inline(row)).select(
        *[f.name for f in ENTITIES[entity]], "_file", now_column(now).alias("_loaded_at"), *keep)


def rejected(converted: DataFrame, entity: str) -> DataFrame:
    """Quarantine rows: entity, record id, first failing field, reason, value, file."""
    fault = F.when(F.col("_fault").isNotNull(), F.array("_fault"))
    return converted.select("_record_id", "_file", F.inline(fault)).select(
        F.lit(entity).alias("entity"), F.col("_record_id").alias("record_id"), "field", "reason", "value", "_file")


def load(landed: DataFrame, entity: str, now=None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of one landed entity; ``keep`` passes landed columns through."""
    conv = convert(landed, entity, keep)
    return accepted(conv, entity, now, keep), rejected(conv, entity)


def write_load(landed: DataFrame, entity: str, raw_path: str, quarantine_path: str,
               now=None, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows to the raw table and rejected rows to the quarantine.

    Fields are converted once: both writes read the converted rows from the executors' disks.
    """
    spark = landed.sparkSession
    converted = convert(landed, entity, keep).persist(StorageLevel.DISK_ONLY)
    try:
        accepted(converted, entity, now, keep).write.mode("append").parquet(raw_path)
        rejected(converted, entity).write.mode("append").parquet(quarantine_path)
    finally:
        converted.unpersist()
    return spark.read.parquet(raw_path), spark.read.schema(REJECTED_SCHEMA).parquet(quarantine_path)
