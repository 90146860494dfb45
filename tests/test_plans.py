"""Physical plans: no Python in the row path, no nested-loop joins, filters reach the scan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.jobs import commerce, ingest, mart
from martkit.plans import mart as plans
from martkit.sources import tables

BAD = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [mart.holiday_impact, mart.sales_trend, mart.store_type_performance,
                                 mart.indicator_correlation, mart.rolling_four_week_sales, mart.late_sales_rows,
                                 mart.sales_key_conflicts, commerce.order_total_reconciliation,
                                 commerce.order_line_price_check, commerce.current_customer_versions,
                                 ingest.list_landing_files, ingest.ingest_status])
def test_no_python_or_nested_loops(spark, sf0001, job):
    text = _plan(job(spark, sf0001))
    assert not any(b in text for b in BAD), [b for b in BAD if b in text]


def test_high_water_mark_reaches_the_scan(spark, sf0001):
    sales = tables.sales(spark, sf0001)
    rows = sales.where(F.col("date") > F.lit(dt.date(2023, 1, 1)))
    plan = plans.build_sales_fact(rows, tables.indicators(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2023-01-01)" in plan


def test_reports_read_only_needed_columns(spark, sf0001):
    plan = mart.holiday_impact(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "_loaded_at" not in plan and "markdown1" not in plan


def test_a_resumed_history_reads_new_files_only(spark, sf0001):
    from martkit.plans import commerce as C
    rows = commerce.accepted(spark, sf0001, "customers")
    first = C.type2_history(rows.where(F.col("_arrived_at") < F.lit("2023-06-01").cast("timestamp")), "customer_id", C.CUSTOMER_TRACKED)
    first = spark.createDataFrame(first.collect(), first.schema)
    plan = C.type2_history(rows, "customer_id", C.CUSTOMER_TRACKED, first)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(_arrived_at,2023-05" in plan
