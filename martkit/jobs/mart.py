"""Jobs of the weekly sales mart over a folder of input tables."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import ts_literal
from martkit.functions.keys import surrogate_key
from martkit.operators import quality
from martkit.operators.merge import MergeConflictError, latest_per_key
from martkit.operators.tables import publish_view, write_table
from martkit.plans import conflicts, mart, reports
from martkit.session import configure, new_work_dir
from martkit.sources import tables

log = logging.getLogger("martkit")

# Clock of the two-run scenarios: the first load, and the run a month later.
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)
# Load time that splits the inputs into "already loaded" and "arrives later".
CUTOFF = dt.datetime(2023, 7, 1)


def _inputs(spark: SparkSession, folder: str):
    configure(spark)
    return tables.sales(spark, folder), tables.store_profiles(spark, folder), tables.indicators(spark, folder)


def _loaded_before(sales: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return sales.where(F.col("_loaded_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))


# ---------------------------------------------------------------- staging

def stage_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales staging view ``stg_dept_sales_weekly``."""
    s, _, _ = _inputs(spark, folder)
    return publish_view(mart.stage_sales(s), "stg_dept_sales_weekly")


def stage_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the store staging view ``stg_store_profiles``."""
    _, p, _ = _inputs(spark, folder)
    return publish_view(mart.stage_stores(p), "stg_store_profiles")


def stage_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the indicator staging view ``stg_store_indicators``."""
    _, _, i = _inputs(spark, folder)
    return publish_view(mart.stage_indicators(i), "stg_store_indicators")


# ---------------------------------------------------------------- dimensions and fact

def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the store-department dimension, written as table ``dim_store``."""
    s, p, _ = _inputs(spark, folder)
    return write_table(mart.build_dim_store(s, p), new_work_dir(spark, "dim_store"), "dim_store")


def merge_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Type 1 merge of a fresh dimension build into the stored one.

    The stored dimension is built from the rows loaded before the cut-off; the
    fresh build from all rows. A fresh build that repeats a ``store_key`` (a store
    with two profiles) is refused: its repeated keys go to table ``dim_store_refused_keys``.
    Source and target are then reduced to one row for each key, the one with the
    greatest size and then type, and merged.
    """
    s, p, _ = _inputs(spark, folder)
    target = write_table(mart.build_dim_store(_loaded_before(s), p, T0), new_work_dir(spark, "dim_store"))
    return write_table(_merged_dim_store(target, mart.build_dim_store(s, p, T1), T1), new_work_dir(spark, "dim_store"), "dim_store")


def _merged_dim_store(target: DataFrame, source: DataFrame, now: dt.datetime) -> DataFrame:
    try:
        return mart.merge_dim_store(target, source, now)
    except MergeConflictError as conflict:
        write_table(conflict.refused, new_work_dir(source.sparkSession, "refused_keys"), "dim_store_refused_keys")
        log.warning("%s; merging one row for each key", conflict)
        return mart.merge_dim_store(mart.one_profile_each(target), mart.one_profile_each(source), now)


def merge_source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the dimension merge source that several source rows would write."""
    s, p, _ = _inputs(spark, folder)
    target = mart.build_dim_store(_loaded_before(s), p, T0)
    return conflicts.merge_source_duplicates(mart.build_dim_store(s, p, T1), target)


def dim_store_daily_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the store dimension again after every daily sales batch, and return the merge log.

    A batch is a calendar day of ``_loaded_at``; its merge source has every (store, dept)
    pair loaded up to that day. Each run merges into the dimension stored by the run
    before and stores the result as its own partition. Keys that a source repeats (a
    store with several profiles) go to table ``dim_store_repeated_keys`` and count once.
    """
    s, p, _ = _inputs(spark, folder)
    day = F.to_date("_loaded_at")
    first = write_table(s.groupBy("store", "dept").agg(F.min(day).alias("first_day")), new_work_dir(spark, "store_pairs"))
    days = [r[0] for r in s.select(day.alias("d")).distinct().where("d is not null").orderBy("d").collect()]
    # attributes come from the same profiles in every run, so they are looked up once
    keyed = first.select(surrogate_key("store", "dept").alias("store_key"), "first_day")
    single = write_table(mart.one_profile_each(mart.dim_store_of(first.select("store", "dept"), p)).join(keyed, "store_key"),
                         new_work_dir(spark, "store_rows"))
    root, target = new_work_dir(spark, "dim_store_runs"), None
    for d in days:
        now = dt.datetime(d.year, d.month, d.day)
        source = single.where(F.col("first_day") <= F.lit(d))
        target = write_table(mart.merge_dim_store(target, source, now, check=False), f"{root}/load_day={d}", "dim_store")
    # what each source held as built: a row counts from the day its pair first sold
    built = first.join(mart.stage_stores(p).groupBy("store").agg(F.count("*").alias("profiles")), "store", "left").select(
        surrogate_key("store", "dept").alias("store_key"), F.coalesce("profiles", F.lit(1)).alias("source_rows"),
        F.explode(F.filter(F.lit(days).cast("array<date>"), lambda d: d >= F.col("first_day"))).alias("load_day"))
    write_table(built.where("source_rows > 1"), new_work_dir(spark, "repeated_keys"), "dim_store_repeated_keys")
    sources = built.groupBy("load_day").agg(F.sum("source_rows").alias("source_rows"), F.count_if(F.col("source_rows") > 1).alias("repeated_keys"))
    new = F.to_date("created_at") == F.col("load_day")
    runs = spark.read.parquet(root).withColumn("load_day", F.col("load_day").cast("date")).groupBy("load_day").agg(
        F.count_if(new).alias("inserted"), F.count_if(~new & (F.to_date("updated_at") == F.col("load_day"))).alias("updated"),
        F.count("*").alias("total_rows"))
    return write_table(sources.join(runs, "load_day").select("load_day", "source_rows", "repeated_keys", "inserted", "updated", "total_rows"),
                       new_work_dir(spark, "merge_log"), "dim_store_merge_log")


def _write_fact(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    mart.write_fact(fact, path, mode="errorifexists")
    out = mart.read_fact(spark, path)
    out.createOrReplaceTempView("sales_fact")
    return out


def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the weekly sales fact, written as table ``sales_fact`` (partitioned by year)."""
    s, _, i = _inputs(spark, folder)
    return _write_fact(spark, mart.build_sales_fact(s, i), new_work_dir(spark, "sales_fact"))


def load_sales_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Create the fact from rows loaded before the cut-off, then run one incremental load."""
    s, _, i = _inputs(spark, folder)
    path = new_work_dir(spark, "sales_fact")
    mart.load_sales_fact_incremental(spark, _loaded_before(s), i, path, T0)
    return mart.load_sales_fact_incremental(spark, s, i, path, T1)


def full_refresh_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an incrementally loaded fact by a rebuild from all sales rows, and delete the one it replaces."""
    s, _, i = _inputs(spark, folder)
    old = new_work_dir(spark, "sales_fact")
    mart.load_sales_fact_incremental(spark, _loaded_before(s), i, old, T0)
    mart.load_sales_fact_incremental(spark, s, i, old, T1).createOrReplaceTempView("sales_fact")
    rebuilt = mart.full_refresh_sales_fact(spark, s, i, new_work_dir(spark, "sales_fact"))
    # the old fact was written above and nothing reads it any more
    path = spark._jvm.org.apache.hadoop.fs.Path(old)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return rebuilt


def replay_sales_fact_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after running the incremental load once per daily batch, in order."""
    s, _, i = _inputs(spark, folder)
    out = mart.replay_sales_fact_batches(spark, s, i, new_work_dir(spark, "sales_fact"))
    return out.select(*mart.FACT_COLUMNS)


def late_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows the daily incremental load skips, with the mark that skipped them."""
    s, _, _ = _inputs(spark, folder)
    return mart.late_sales_rows(s)


def _mart_tests(spark: SparkSession, s, p, i, dim_date, dim_store, fact):
    staged = (mart.stage_sales(s), mart.stage_stores(p), mart.stage_indicators(i))
    return conflicts.mart_tests(s, p, i, dim_date, dim_store, fact, staged=staged)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts of the mart's 23 data tests."""
    s, p, i = _inputs(spark, folder)
    dim_date = mart.build_dim_date(spark)
    tests = _mart_tests(spark, s, p, i, dim_date, mart.build_dim_store(s, p), mart.build_sales_fact(s, i))
    return quality.run_tests(tests)


def store_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the failing rows of each failing test to its own table; list the offending values."""
    s, p, i = _inputs(spark, folder)
    dim_date = mart.build_dim_date(spark)
    tests = _mart_tests(spark, s, p, i, dim_date, mart.build_dim_store(s, p), mart.build_sales_fact(s, i))
    summary = {r["test_name"]: r["failures"] for r in quality.run_tests(tests).collect()}
    root = new_work_dir(spark, "test_failures")
    failing = [t for t in tests if summary.get(t.name, 0) > 0]
    for t in failing:
        quality.failing_rows(t).write.mode("errorifexists").parquet(f"{root}/{t.name}")
    if not failing:
        return spark.createDataFrame([], "test_name string, value string, rows bigint")
    return reduce(DataFrame.unionByName, [quality.failing_values(t) for t in failing])


def daily_mart_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job on empty targets; returns the sales fact it wrote.

    Stages the three inputs as views, writes the calendar, the store dimension
    and the sales fact, then runs the 23 data tests over them and writes their
    summary. Failing tests are reported, not raised.
    """
    s, p, i = _inputs(spark, folder)
    root = new_work_dir(spark, "daily_run")
    stg_s = publish_view(mart.stage_sales(s), "stg_dept_sales_weekly")
    stg_p = publish_view(mart.stage_stores(p), "stg_store_profiles")
    stg_i = publish_view(mart.stage_indicators(i), "stg_store_indicators")
    # the three builds are independent: submit them together and let the
    # scheduler overlap their stages
    with ThreadPoolExecutor(max_workers=3) as pool:
        dim_date_f = pool.submit(write_table, mart.build_dim_date(spark), f"{root}/dim_date", "dim_date")
        dim_store_f = pool.submit(write_table, mart.build_dim_store(stg_s, p), f"{root}/dim_store", "dim_store")
        fact_f = pool.submit(_write_fact, spark, mart.build_sales_fact(stg_s, stg_i), f"{root}/sales_fact")
        dim_date, dim_store, fact = dim_date_f.result(), dim_store_f.result(), fact_f.result()
    tests = conflicts.mart_tests(s, p, i, dim_date, dim_store, fact, staged=(stg_s, stg_p, stg_i))
    summary = write_table(quality.run_tests(tests), f"{root}/data_test_summary", "data_test_summary")
    for r in summary.where("failures > 0").collect():  # at most 23 rows
        log.warning("data test %s failed on %d rows", r["test_name"], r["failures"])
    return fact


def _daily_run(spark: SparkSession, root: str, inputs: tuple, run_id: str, now: dt.datetime, dim_store: DataFrame | None):
    """One daily run over the tables stored below ``root``; returns its report and the new store dimension."""
    s, p, i = inputs
    stg_s = publish_view(mart.stage_sales(s), "stg_dept_sales_weekly")
    stg_p = publish_view(mart.stage_stores(p), "stg_store_profiles")
    stg_i = publish_view(mart.stage_indicators(i), "stg_store_indicators")
    dim_date = write_table(mart.build_dim_date(spark, now=now), f"{root}/{run_id}/dim_date", "dim_date")
    source = mart.build_dim_store(stg_s, p, now)
    merged = source.withColumn("run_id", F.lit(run_id)) if dim_store is None else _merged_dim_store(dim_store, source, now)
    written = F.col("updated_at") == ts_literal(now)
    merged = write_table(merged.withColumn("run_id", F.when(written, run_id).otherwise(F.col("run_id"))),
                         f"{root}/{run_id}/dim_store", "dim_store")
    fact = mart.load_sales_fact_incremental(spark, stg_s, stg_i, f"{root}/sales_fact", now, run_id)
    fact.createOrReplaceTempView("sales_fact")
    new = F.col("created_at") == ts_literal(now)
    counts = [rows.select(F.lit(name).alias("name"), new.alias("new"), (changed & ~new).alias("changed")).groupBy("name").agg(
        F.count_if("new").alias("inserted"), F.count_if("changed").alias("updated"), F.count("*").alias("total"))
        for name, rows, changed in (("dim_store", merged, written), ("sales_fact", fact, F.lit(False)))]
    sizes = spark.createDataFrame([("dim_store",), ("sales_fact",)], "name string").join(
        reduce(DataFrame.unionByName, counts), "name", "left").na.fill(0).unpivot("name", ["inserted", "updated", "total"], "measure", "rows")
    tests = quality.run_tests(conflicts.mart_tests(s, p, i, dim_date, merged, fact, staged=(stg_s, stg_p, stg_i)))
    report = sizes.unionByName(tests.select(F.col("test_name").alias("name"), F.lit("failures").alias("measure"), F.col("failures").alias("rows")))
    return write_table(report.select(F.lit(run_id).alias("run_id"), "name", "measure", F.col("rows").cast("bigint").alias("rows")),
                       f"{root}/{run_id}/report"), merged


def daily_mart_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Two daily runs over stored tables, and what each inserted, updated and found failing.

    The first run creates the tables from the sales loaded before the cut-off. The second sees all
    sales: it merges the store dimension and appends the weeks newer than the stored fact. Rows
    carry the time and the id of the run that wrote them. Failing tests are reported, not raised.
    """
    s, p, i = _inputs(spark, folder)
    root = new_work_dir(spark, "daily_runs")
    first, dim_store = _daily_run(spark, root, (_loaded_before(s), p, i), "run-1", T0, None)
    second, _ = _daily_run(spark, root, (s, p, i), "run-2", T1, dim_store)
    return first.unionByName(second)


def repair_late_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Bring late rows and corrections into the sales fact by rebuilding only the weeks they belong to.

    The fact is first built from the sales loaded before the cut-off. A week is rebuilt if any of
    its rows was loaded since.
    """
    s, _, i = _inputs(spark, folder)
    root = new_work_dir(spark, "sales_fact_weeks")

    def weeks(rows):
        return [r[0] for r in rows.select("date").distinct().collect()]

    mart.rebuild_weeks(spark, _loaded_before(s), i, weeks(_loaded_before(s)), root, T0)
    return mart.rebuild_weeks(spark, s, i, weeks(s.where(F.col("_loaded_at") >= ts_literal(CUTOFF))), root, T1)


# ---------------------------------------------------------------- diagnostics

def sales_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Store-department-weeks sent more than once, telling plain repeats from corrections."""
    s, _, _ = _inputs(spark, folder)
    return conflicts.sales_key_conflicts(s)


def indicator_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Store-weeks with several indicator rows, and the fact rows the repeats add."""
    s, _, i = _inputs(spark, folder)
    return conflicts.indicator_key_conflicts(i, s)


def store_week_indicator_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, the sales weeks that have no indicator row."""
    s, _, i = _inputs(spark, folder)
    return conflicts.store_week_indicator_gaps(s, i)


# ---------------------------------------------------------------- reports

def holiday_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Average and total weekly sales, and fact rows, per holiday flag."""
    s, _, i = _inputs(spark, folder)
    return reports.holiday_impact(s, i)


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales, fact rows and weeks per calendar month of the calendar."""
    s, _, i = _inputs(spark, folder)
    return reports.sales_trend(s, i, reports.calendar(spark))


def fiscal_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per fiscal year and month of the calendar."""
    s, _, i = _inputs(spark, folder)
    return reports.fiscal_month_sales(s, i, reports.calendar(spark))


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales against the same month a year earlier, with the change in percent."""
    s, _, i = _inputs(spark, folder)
    return reports.year_over_year(reports.sales_trend(s, i, reports.calendar(spark)))


def seasonal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Average weekly sales and share of all sales per calendar month across years."""
    s, _, i = _inputs(spark, folder)
    return reports.seasonal_trend(s, i, reports.calendar(spark))


def weekend_vs_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sales split by whether the sales date falls on a weekend."""
    s, _, i = _inputs(spark, folder)
    return reports.weekend_vs_weekday(s, i, reports.calendar(spark))


def store_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, total and average weekly sales per store type."""
    s, p, i = _inputs(spark, folder)
    return reports.store_type_performance(s, i, mart.build_dim_store(s, p))


def size_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and sales per square foot by store size band."""
    s, p, i = _inputs(spark, folder)
    return reports.size_segmentation(s, i, mart.build_dim_store(s, p))


def department_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Stores, sales and share of all sales per department."""
    s, _, i = _inputs(spark, folder)
    return reports.department_analysis(s, i)


def top_departments_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """The three best-selling departments of each store."""
    s, _, i = _inputs(spark, folder)
    return reports.top_departments_per_store(s, i)


def temperature_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales by ten-degree temperature band."""
    s, _, i = _inputs(spark, folder)
    return reports.temperature_band_sales(s, i)


def fuel_price_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sales by 25-cent fuel price band."""
    s, _, i = _inputs(spark, folder)
    return reports.fuel_price_band_sales(s, i)


def markdown_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Store-week sales in weeks with and without promotional markdowns."""
    s, _, i = _inputs(spark, folder)
    return reports.markdown_effectiveness(s, i)


def indicator_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of weekly sales with CPI, unemployment, fuel price and temperature."""
    s, _, i = _inputs(spark, folder)
    return reports.indicator_correlation(s, i)


def indicator_sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of weekly sales on the four economic indicators."""
    s, _, i = _inputs(spark, folder)
    return reports.indicator_sales_regression(spark, s, i)


# ---------------------------------------------------------------- latest weekly rows

def latest_sales_rows(sales: DataFrame) -> DataFrame:
    """Per (store, dept, date) with no NULL part: the most recently loaded row.

    Ties on ``_loaded_at`` go to the greater amount (NULL lowest).
    """
    keyed = sales.where(F.col("store").isNotNull() & F.col("dept").isNotNull() & F.col("date").isNotNull())
    return latest_per_key(keyed.select(*mart.SALES_COLUMNS, "_loaded_at"), ["store", "dept", "date"],
                          ["_loaded_at", "weekly_sales"])


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the latest weekly sales per department.

    ``percentile_approx`` keeps a bounded sketch per department and merges
    sketches across partitions, so a department with a third of all rows costs
    no more memory than any other. Rank error is at most n / 10,000.
    """
    s, _, _ = _inputs(spark, folder)
    rows = latest_sales_rows(s).where(F.col("weekly_sales").isNotNull())
    q = F.percentile_approx("weekly_sales", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy("dept").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "dept", "rows", *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def rolling_four_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week rolling sales per store and department over the latest weekly rows."""
    s, _, _ = _inputs(spark, folder)
    rows = latest_sales_rows(s)
    w = Window.partitionBy("store", "dept").orderBy(F.unix_date("date")).rangeBetween(-21, 0)
    return rows.select("store", "dept", "date", "weekly_sales",
                       F.sum("weekly_sales").over(w).cast("decimal(28,2)").alias("rolling_4wk_sales"),
                       F.count(F.lit(1)).over(w).alias("weeks_present"))


def sales_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, season and rest of each store department's latest weekly sales, with weeks that stand out."""
    return reports.sales_decomposition(latest_sales_rows(_inputs(spark, folder)[0]))


def markdown_effect_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """What markdowns add to a store's weekly sales, beyond what the store and the week explain."""
    s, _, i = _inputs(spark, folder)
    return reports.markdown_effect_estimate(spark, latest_sales_rows(s), i)
