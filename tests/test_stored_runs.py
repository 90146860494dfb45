"""Runs over stored tables: replaced partitions, the second daily run, the order run."""

import glob
import os
import threading

import pytest
from pyspark.sql import functions as F

from martkit.jobs import commerce, mart
from martkit.operators import partitions
from martkit.plans import commerce as C
from martkit.session import configure, new_work_dir
from martkit.sources import landed as L, tables
from tests.compare import assert_same_rows, sql_rows

WEEKS_SQL = """
SELECT s.store, s.dept, s.date, CASE WHEN s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31' THEN s.date END AS date_key,
       s.weekly_sales, s.isholiday, i.temperature, i.fuel_price, i.markdown1, i.markdown2, i.markdown3,
       i.markdown4, i.markdown5, i.cpi, i.unemployment,
       CASE WHEN bool_or(s._loaded_at >= TIMESTAMP '2023-07-01') OVER (PARTITION BY s.date)
            THEN TIMESTAMP '2024-02-01' ELSE TIMESTAMP '2024-01-01' END AS created_at
FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_weeks_are_rebuilt_and_others_stay(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    assert_same_rows(mart.repair_late_weeks(spark, folder), *sql_rows(folder, WEEKS_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_months_with_other_rows_are_marked(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = commerce.orders_by_touched_month(spark, folder).collect()
    versions = commerce.accepted(spark, folder, "orders")
    before, after = ({tuple(r) for r in C.upsert_orders(None, rows).select(*C.ORDER_FIELDS).collect()}
                     for rows in (versions.where("_arrived_at < timestamp_ntz '2023-07-01'"), versions))
    assert {tuple(r[:12]) for r in got} == after and len(got) == len(after)
    touched = {r[3] and r[3].replace(day=1) for r in before ^ after}
    assert all(r["month_rewritten"] == (r["order_month"] in touched) for r in got)


def test_a_repeated_orders_run_writes_no_rows(spark, sf0001):
    versions, root = commerce.accepted(spark, sf0001, "orders"), new_work_dir(spark, "orders")
    first = commerce.merge_orders_run(spark, root, versions).count()
    files = set(glob.glob(f"{root}/rows/**/*.parquet", recursive=True))
    again = commerce.merge_orders_run(spark, root, versions)
    assert again.count() == first and again.where("month_rewritten").isEmpty()
    assert set(glob.glob(f"{root}/rows/**/*.parquet", recursive=True)) == files


def test_second_daily_run_equals_the_single_jobs(spark, sf0001):
    report = {tuple(r[:3]): r[3] for r in mart.daily_mart_rerun(spark, sf0001).collect()}
    dim, fact = spark.table("dim_store"), spark.table("sales_fact")
    names = ["store_key", "store_id", "dept_id", "store_type", "store_size", "created_at", "updated_at"]
    assert_same_rows(dim.select(names), names, [tuple(r) for r in mart.merge_dim_store(spark, sf0001).select(names).collect()])
    assert_same_rows(fact, fact.columns, [tuple(r) for r in mart.load_sales_fact_incremental(spark, sf0001).collect()])
    for name, rows in (("dim_store", dim), ("sales_fact", fact)):
        new = rows.where("created_at = timestamp_ntz '2024-02-01'").count()
        assert (report["run-2", name, "inserted"], report["run-2", name, "total"]) == (new, rows.count())
    assert report["run-2", "sales_fact", "updated"] == 0
    tests = {r["test_name"]: r["failures"] for r in mart.run_data_tests(spark, sf0001).collect()}
    assert {n for r, n, m in report if r == "run-2" and m == "failures"} == set(tests)
    assert report["run-2", "not_null_dept_sales_weekly_dept", "failures"] == tests["not_null_dept_sales_weekly_dept"]


def test_order_run_reports_the_keys_of_its_tables(spark, data_dir):
    report = {tuple(r[:3]): r[3] for r in commerce.order_mart_run(spark, os.path.join(data_dir, "odd")).collect()}
    assert len(report) == 3 * len(commerce.TABLE_IDS) + len(commerce.TABLE_PARENTS)
    for table, key in commerce.TABLE_IDS.items():
        rows = spark.table(table)
        held = [r[0] for r in (rows.where("is_current") if table.endswith("_history") else rows).select(key).collect()]
        ids = [v for v in held if v is not None]
        assert report[table, key, "total"] == rows.count()
        assert report[table, key, "null"] == rows.where(F.col(key).isNull()).count()
        assert report[table, key, "repeated"] == sum(ids.count(v) > 1 for v in set(ids))
    for table, key, parent in commerce.TABLE_PARENTS:
        known = {r[0] for r in spark.table(parent).select(key).collect()} | {None}
        assert report[table, key, "orphans"] == sum(r[0] not in known for r in spark.table(table).select(key).collect())


def test_order_side_brought_up_to_date_equals_one_build(spark, sf0001):
    landed = {e: tables.landed(spark, sf0001, e) for e in L.ENTITIES}
    root, ids = new_work_dir(spark, "order_mart"), commerce.TABLE_IDS
    early = {e: rows.where("_arrived_at < timestamp_ntz '2023-07-01'") for e, rows in landed.items()}
    runs = [{tuple(r[1:3]): r[3] for r in commerce.order_mart_update(spark, root, name, rows).collect()}
            for name, rows in (("first", early), ("second", landed), ("third", landed))]
    once = commerce.order_mart_run(spark, sf0001).groupBy("table_name").agg(
        F.sum(F.when(F.col("measure") == "total", F.col("rows"))), F.sum(F.when(F.col("measure") != "total", F.col("rows")))).collect()
    assert {(t, runs[1][t, "total"], runs[1][t, "failures"]) for t in ids} == set(map(tuple, once))
    for t in ids:
        assert runs[0][t, "total"] == runs[0][t, "inserted"] and runs[1][t, "total"] == runs[0][t, "total"] + runs[1][t, "inserted"]
        assert (runs[2][t, "total"], runs[2][t, "inserted"], runs[2][t, "updated"]) == (runs[1][t, "total"], 0, 0)


def test_a_hot_customer_is_split_and_rows_without_one_are_spread(spark):
    # made-up lines: a third without a customer, a third of one customer, the rest of many
    n = 60_000
    key = F.when(F.col("id") % 3 == 1, "hot").when(F.col("id") % 3 == 2, F.concat(F.lit("c"), F.col("id") % 1000))
    at = F.lit("2023-01-02").cast("timestamp_ntz")
    lines = spark.range(n).select("id", key.alias("customer_id"), at.alias("at")).repartition(8)
    names = lines.where("customer_id is not null").select("customer_id").distinct()
    path = new_work_dir(spark, "versions")
    names.selectExpr("customer_id", "timestamp_ntz '2023-01-01' valid_from", "timestamp_ntz '9999-12-31' valid_to",
                     "customer_id as version").write.parquet(path)
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    old = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = C.valid_version(lines, "customer_id", "at", spark.read.parquet(path), ["version"])
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == n and all(r["version"] == r["customer_id"] for r in rows)
    assert "skew=true" in plan


def test_independent_builds_run_at_the_same_time():
    both = threading.Barrier(2, timeout=20)  # passes only if two jobs wait at once
    assert sorted(commerce._side_by_side({name: both.wait for name in ("orders", "history")}).values()) == [0, 1]


def test_partitions_of_a_first_run_are_read_off_the_written_folders(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, DATE '2024-01-01'), (2, DATE '2024-02-01'), (3, NULL) AS t(id, month)")
    root, seen = new_work_dir(spark, "months"), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    partitions.replace_partitions(rows.mapInPandas(count, rows.schema), "month", None, root)
    assert sorted(r["id"] for r in partitions.read_partitions(spark, root, "month", rows.schema).collect()) == [1, 2, 3]
    assert seen.value == 3  # no row was worked out twice


def test_no_step_runs_in_methods_too_long_to_compile(spark):
    assert int(configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
