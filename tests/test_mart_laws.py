"""Laws of the incremental loads, and checks of the model and sketch queries."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.jobs import mart as jobs
from martkit.plans import mart
from martkit.session import new_work_dir
from martkit.sources import tables
from tests.compare import assert_same_rows, sql_rows

REPLAY_SQL = """
WITH d AS (SELECT CAST(_loaded_at AS DATE) AS day, max(date) AS day_max FROM dept_sales_weekly GROUP BY 1),
m AS (SELECT day, max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw,
             row_number() OVER (ORDER BY day) = 1 AS first FROM d),
kept AS (SELECT s.* FROM dept_sales_weekly s JOIN m ON CAST(s._loaded_at AS DATE) = m.day
         WHERE m.first OR s.date > coalesce(m.hw, DATE '1900-01-01'))
SELECT s.store, s.dept, s.date,
       CASE WHEN s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31' THEN s.date END AS date_key,
       s.weekly_sales, s.isholiday, i.temperature, i.fuel_price, i.markdown1, i.markdown2, i.markdown3,
       i.markdown4, i.markdown5, i.cpi, i.unemployment
FROM kept s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_per_day_rule_and_resumes(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    names, rows = sql_rows(folder, REPLAY_SQL)
    once = jobs.replay_sales_fact_batches(spark, folder)
    assert_same_rows(once.drop("created_at"), names, rows)
    # stop after a day part way, then resume on the stored fact
    sales, ind = tables.sales(spark, folder), tables.indicators(spark, folder)
    path = new_work_dir(spark, "replay")
    mart.replay_sales_fact_batches(spark, sales, ind, path, until=dt.date(2022, 6, 30))
    mart.replay_sales_fact_batches(spark, sales, ind, path, until=dt.date(2022, 6, 30))
    resumed = mart.replay_sales_fact_batches(spark, sales, ind, path)
    assert_same_rows(resumed.select(*mart.FACT_COLUMNS).drop("created_at"), names, rows)


def test_replay_of_first_day_equals_full_build(spark, sf001):
    sales = tables.sales(spark, sf001)
    first_day = sales.agg(F.min(F.to_date("_loaded_at"))).first()[0]
    path = new_work_dir(spark, "replay")
    out = mart.replay_sales_fact_batches(spark, sales, tables.indicators(spark, sf001), path, until=first_day)
    day_rows = sales.where(F.to_date("_loaded_at") == F.lit(first_day))
    assert out.count() == mart.build_sales_fact(day_rows, tables.indicators(spark, sf001)).count()


def test_incremental_repeat_adds_nothing(spark, sf001):
    sales, ind = tables.sales(spark, sf001), tables.indicators(spark, sf001)
    path = new_work_dir(spark, "fact")
    first = mart.load_sales_fact_incremental(spark, sales, ind, path).count()
    second = mart.load_sales_fact_incremental(spark, sales, ind, path).count()
    assert first == second == mart.build_sales_fact(sales, ind).count()


def test_regression_equals_least_squares_on_the_fact(spark, sf001):
    sales, ind = tables.sales(spark, sf001), tables.indicators(spark, sf001)
    fact = mart.build_sales_fact(sales, ind)
    cols = ["weekly_sales", "cpi", "unemployment", "fuel_price", "temperature"]
    rows = fact.dropna(subset=cols).select(*[F.col(c).cast("double") for c in cols]).collect()
    y = np.array([r[0] for r in rows])
    x = np.column_stack([np.ones(len(rows))] + [np.array([r[i] for r in rows]) for i in range(1, 5)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["term"]: r for r in jobs.indicator_sales_regression(spark, sf001).collect()}
    for term, b in zip(["intercept", "cpi", "unemployment", "fuel_price", "temperature"], beta):
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-5, abs_tol=1e-6)
        assert got[term]["rows"] == len(rows)
        assert math.isclose(got[term]["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)


def test_quantiles_within_rank_tolerance(spark, sf001):
    latest = jobs.latest_sales_rows(tables.sales(spark, sf001)).where("weekly_sales is not null")
    values = {}
    for r in latest.select("dept", "weekly_sales").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_sales_quantiles(spark, sf001).collect():
        v = sorted(values[r["dept"]])
        n = len(v)
        assert r["rows"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_daily_dimension_merges_are_logged_and_stored(spark, sf0001):
    sales, stores = tables.sales(spark, sf0001), tables.store_profiles(spark, sf0001)
    log = sorted(map(tuple, jobs.dim_store_daily_merges(spark, sf0001).collect()))
    pairs, profiles = {}, {}
    for store, dept, day in sales.select("store", "dept", F.to_date("_loaded_at")).distinct().collect():
        pairs[store, dept] = min(day, pairs.get((store, dept), day))
    for r in stores.collect():
        profiles[r.store] = profiles.get(r.store, 0) + 1
    days, before = sorted(r[0] for r in sales.select(F.to_date("_loaded_at")).distinct().collect()), 0
    for d, row in zip(days, log, strict=True):
        known = [max(1, profiles.get(store, 0)) for (store, _), first in pairs.items() if first <= d]
        assert row == (d, sum(known), sum(n > 1 for n in known), len(known) - before, before, len(known))
        before = len(known)
    stored = spark.table("dim_store")
    assert stored.count() == stored.select("store_id", "dept_id").distinct().count() == len(pairs)
