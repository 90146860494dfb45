"""Loads of landed files against the row-by-row reference, and their laws."""

import os

import pytest

from martkit.jobs import ingest
from martkit.sources import landed as L
from tests import bruteforce
from tests.compare import assert_same_rows

ENTITY_JOBS = {"customers": ingest.load_customers, "products": ingest.load_products,
               "stores": ingest.load_landed_stores, "orders": ingest.load_orders,
               "order_items": ingest.load_order_items, "suppliers": ingest.load_suppliers}


@pytest.mark.parametrize("entity", sorted(ENTITY_JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_row_by_row_rules(spark, data_dir, entity, scale):
    folder = os.path.join(data_dir, scale)
    acc, rej = bruteforce.load(folder, entity)
    got = ENTITY_JOBS[entity](spark, folder)
    names = [f.name for f in L.ENTITIES[entity]] + ["_file"]
    assert_same_rows(got.drop("_loaded_at"), names, acc)
    landed_rows = spark.read.parquet(f"{folder}/landed_{entity}.parquet").count()
    assert got.count() + len(rej) == landed_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_row_by_row_rules(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = []
    for e in L.ENTITIES:
        expected += bruteforce.load(folder, e)[1]
    got = ingest.rejected_rows(spark, folder)
    assert_same_rows(got, ["entity", "record_id", "field", "reason", "value", "_file"], expected)


def test_conversion_edge_cases(spark):
    # made-up landed rows for the test, one per rule
    rows = [("1", " 2023-01-02 03:04:05 ", "  ", "1.50", "yes"),
            ("2", "2023-01-02T03:04:05.123", "NULL", "-0.5", "OFF"),
            ("3", "01/31/2023 10:00:00", "null", "1,000.00", "maybe"),
            ("4", "2023-02-30 00:00:00", "x" * 51, "12..5", "1"),
            ("5", "2023-01-02 03:04:05.1234567", "ok", "2.00", "t"),
            ("6", "2023-02-30 00:00:00", "ok", "2.00", "t"),
            ("7", "2023-01-01 00:00:00", "x" * 51, "2.00", "t")]
    df = spark.createDataFrame(rows, "product_id string, created_at string, supplier_id string, "
                                     "unit_price string, is_active string")
    from pyspark.sql import functions as F
    for f in L.ENTITIES["products"]:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast("string"))
    df = df.withColumn("_file", F.lit("f.csv"))
    conv = {r["_record_id"]: r for r in L.convert(df, "products").collect()}
    assert conv["1"]["_fault"] is None and conv["1"]["_row"]["is_active"] is True
    assert str(conv["1"]["_row"]["unit_price"]) == "1.50" and conv["1"]["_row"]["supplier_id"] is None
    assert conv["2"]["_fault"] is None and conv["2"]["_row"]["is_active"] is False
    assert conv["2"]["_row"]["created_at"].microsecond == 123000
    assert conv["3"]["_fault"][:2] == ("unit_price", "format")
    assert conv["4"]["_fault"][:2] == ("unit_price", "format")
    assert conv["5"]["_fault"][:2] == ("created_at", "format")
    assert conv["6"]["_fault"][:2] == ("created_at", "format")
    assert conv["7"]["_fault"][:2] == ("supplier_id", "length")
    assert conv["7"]["_fault"]["value"] == "x" * 51


def test_lines_of_resent_files_are_marked(spark, sf001):
    from martkit.jobs import ingest
    marked = ingest.mark_resent_order_lines(spark, sf001)
    files = {r[0] for r in spark.read.parquet(f"{sf001}/landed_order_items.parquet").select("_file").distinct().collect()}
    seen = {tuple(r) for r in marked.select("_file", "is_superseded").distinct().collect()}
    assert seen and all(mark == (f.endswith(".csv") and f[:-4] + "_resend.csv" in files) for f, mark in seen)
    assert any(mark for _, mark in seen) and marked.count() == ingest.load_order_items(spark, sf001).count()
