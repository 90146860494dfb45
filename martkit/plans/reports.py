"""Retail reports over the sales fact.

The sales fact is the sales rows left-joined to the indicator rows of the
same store and week, so every sales row appears once per matching indicator
row, or once when there is none. The reports use that identity instead of
materialising the fact: sales are first summed to the (store, week[, ...])
grain with partial aggregation before the shuffle, indicator rows are
counted (or kept, when their values matter) per store-week, and the join runs
at the store-week grain, roughly a hundred times fewer rows than the fact.
The answers equal aggregating the materialised fact row by row.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.arithmetic import percentage, ratio
from martkit.plans.mart import CALENDAR_END, CALENDAR_START, build_dim_date

DEC = "decimal(28,2)"


def _mean(total: Column, n: Column) -> Column:
    """total / n as a double, NULL when n is 0."""
    return F.when(n > 0, total.cast("double") / n)


def store_week_sales(sales: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sales summed per (store, date, *by): rows, non-NULL amounts, their sum and sum of squares."""
    y = F.col("weekly_sales")
    return sales.groupBy("store", "date", *by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(y).alias("n_sales"),
        F.sum(y).alias("sum_sales"), F.sum(y.cast("double") * y.cast("double")).alias("sum_sq"))


def indicator_rows_per_week(indicators: DataFrame) -> DataFrame:
    """(store, date, k): indicator rows per store-week; NULL keys never join, so they are dropped."""
    return (indicators.where(F.col("store").isNotNull() & F.col("date").isNotNull())
            .groupBy("store", "date").agg(F.count(F.lit(1)).alias("k")))


def fact_sales(sales: DataFrame, indicators: DataFrame, by: tuple[str, ...] = (),
               pre_aggregate: bool = True) -> DataFrame:
    """Sales-fact measures per (store, date, *by), weighted by indicator multiplicity.

    Columns: store, date, *by, rows (fact rows), n_sales (fact rows with
    non-NULL sales), total_sales (their sum, NULL when none).

    ``pre_aggregate`` sums the sales to (store, date, *by) before the join,
    which pays when ``by`` is coarse (a flag): the shuffle then carries far
    fewer rows. At the sales grain itself (``by`` = department) it reduces
    nothing and would add a second shuffle, so callers turn it off and
    aggregate after the join.
    """
    if pre_aggregate:
        s = store_week_sales(sales, by)
    else:
        y = F.col("weekly_sales")
        s = sales.select("store", "date", *by, F.lit(1).cast("bigint").alias("n_rows"),
                         y.isNotNull().cast("bigint").alias("n_sales"), y.alias("sum_sales"))
    w = F.coalesce(F.col("k"), F.lit(1)).cast("decimal(10,0)")
    return s.join(indicator_rows_per_week(indicators), ["store", "date"], "left").select(
        "store", "date", *by,
        (F.col("n_rows") * w).cast("bigint").alias("rows"),
        (F.col("n_sales") * w).cast("bigint").alias("n_sales"),
        (F.col("sum_sales") * w).cast("decimal(38,2)").alias("total_sales"))


def fact_sales_with_indicators(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Store-week sales sums joined to each matching indicator row (inner: NULL indicators excluded).

    Each output row stands for ``n_rows`` fact rows that share one indicator row.
    """
    s = store_week_sales(sales)
    i = indicators.where(F.col("store").isNotNull() & F.col("date").isNotNull()).drop("isholiday")
    return s.join(i, ["store", "date"], "inner")


def _summary(df: DataFrame, keys: list, rows_name: str = "rows") -> DataFrame:
    total = F.sum("total_sales")
    return df.groupBy(*keys).agg(
        F.sum("rows").alias(rows_name), total.cast(DEC).alias("total_sales"),
        _mean(total, F.sum("n_sales")).alias("avg_weekly_sales"))


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar for joins. One row per day of the bounds, so its size is
    known before the job runs and it is broadcast."""
    return F.broadcast(build_dim_date(spark, start, end, now=dt.datetime(2000, 1, 1)))


def with_calendar(weighted: DataFrame, cal: DataFrame) -> DataFrame:
    """Store-week measures joined to the calendar on date_key (rows outside it drop out)."""
    return weighted.join(cal, weighted["date"] == cal["date_key"], "inner")


# ---------------------------------------------------------------- reports

def holiday_impact(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Average and total weekly sales per ``isholiday`` value, with fact rows."""
    out = _summary(fact_sales(sales, indicators, ("isholiday",)), ["isholiday"])
    return out.select("isholiday", "avg_weekly_sales", "total_sales", "rows")


def sales_trend(sales: DataFrame, indicators: DataFrame, cal: DataFrame) -> DataFrame:
    """Sales per calendar month: total, fact rows and distinct weeks."""
    j = with_calendar(fact_sales(sales, indicators), cal)
    return j.groupBy("year_month", "year", "month").agg(
        F.sum("total_sales").cast(DEC).alias("total_sales"), F.sum("rows").alias("rows"),
        F.countDistinct("date").alias("weeks"))


def fiscal_month_sales(sales: DataFrame, indicators: DataFrame, cal: DataFrame) -> DataFrame:
    """Sales per fiscal year and month (the fiscal year starts in February), via the calendar."""
    j = with_calendar(fact_sales(sales, indicators), cal)
    total = F.sum("total_sales")
    return j.groupBy("fiscal_year", "fiscal_month").agg(
        total.cast(DEC).alias("total_sales"), F.sum("rows").alias("rows"),
        F.countDistinct("date").alias("weeks"), _mean(total, F.sum("n_sales")).alias("avg_weekly_sales"))


def year_over_year(trend: DataFrame) -> DataFrame:
    """Each month against the same month a year earlier, with the change in percent."""
    prior = trend.select((F.col("year") + 1).alias("year"), "month",
                         F.col("total_sales").alias("prior_year_sales"))
    j = trend.join(prior, ["year", "month"], "left")
    change = F.col("total_sales") - F.col("prior_year_sales")
    return j.select("year_month", "total_sales", "prior_year_sales",
                    percentage(change, F.col("prior_year_sales")).alias("yoy_pct"))


def seasonal_trend(sales: DataFrame, indicators: DataFrame, cal: DataFrame) -> DataFrame:
    """Average weekly sales and share of all sales per calendar month across years."""
    j = with_calendar(fact_sales(sales, indicators), cal)
    per_month = j.groupBy("month", "month_name_long").agg(
        F.sum("total_sales").alias("t"), F.sum("n_sales").alias("n"))
    # twelve rows at most: the grand total is a window over the whole result
    grand = F.sum("t").over(Window.partitionBy())
    return per_month.select(
        "month", "month_name_long", _mean(F.col("t"), F.col("n")).alias("avg_weekly_sales"),
        F.col("t").cast(DEC).alias("total_sales"), percentage(F.col("t"), grand).alias("share_pct"))


def weekend_vs_weekday(sales: DataFrame, indicators: DataFrame, cal: DataFrame) -> DataFrame:
    j = with_calendar(fact_sales(sales, indicators), cal)
    return _summary(j, ["is_weekend"]).select("is_weekend", "rows", "total_sales", "avg_weekly_sales")


def _store_dept_sales(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Fact measures per (store, dept): one row per dimension member.

    Sales rows are weighted at the store-week grain and then summed per
    (store, dept) with partial aggregation, so the rows are shuffled at most
    once (for the join) before they shrink to one row per store and department.
    """
    return fact_sales(sales, indicators, ("dept",), pre_aggregate=False).groupBy("store", "dept").agg(
        F.sum("rows").alias("rows"), F.sum("n_sales").alias("n_sales"),
        F.sum("total_sales").alias("total_sales"))


def _with_dim_store(sales: DataFrame, indicators: DataFrame, dim_store: DataFrame) -> DataFrame:
    per = _store_dept_sales(sales, indicators)
    d = dim_store.select("store_id", "dept_id", "store_type", "store_size")
    return per.join(d, (per["store"] == d["store_id"]) & (per["dept"] == d["dept_id"]), "inner")


def store_type_performance(sales: DataFrame, indicators: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Stores, total and average weekly sales per store type (fact joined to the store dimension)."""
    j = _with_dim_store(sales, indicators, dim_store)
    total = F.sum("total_sales")
    return j.groupBy("store_type").agg(
        F.countDistinct("store_id").alias("stores"), total.cast(DEC).alias("total_sales"),
        _mean(total, F.sum("n_sales")).alias("avg_weekly_sales"))


def size_band(size: Column) -> Column:
    """Store size band: small below 60,000 sq ft, medium below 150,000, large above."""
    return (F.when(size.isNull(), "unknown").when(size < 60000, "small")
            .when(size < 150000, "medium").otherwise("large"))


def size_segmentation(sales: DataFrame, indicators: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Sales and sales per square foot by store size band."""
    j = _with_dim_store(sales, indicators, dim_store).withColumn("size_band", size_band(F.col("store_size")))
    per_store = j.groupBy("size_band", "store_id", "store_size").agg(F.sum("total_sales").alias("t"))
    out = per_store.groupBy("size_band").agg(
        F.countDistinct("store_id").alias("stores"), F.sum("t").cast(DEC).alias("total_sales"),
        F.sum("store_size").alias("total_sqft"))
    return out.select("size_band", "stores", "total_sales", "total_sqft",
                      ratio(F.col("total_sales"), F.col("total_sqft")).alias("sales_per_sqft"))


def department_analysis(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Stores, total, average and share of all sales per department."""
    per = _store_dept_sales(sales, indicators)
    by_dept = per.groupBy("dept").agg(
        F.countDistinct("store").alias("stores"), F.sum("total_sales").alias("t"),
        F.sum("n_sales").alias("n"))
    grand = F.sum("t").over(Window.partitionBy())
    return by_dept.select("dept", "stores", F.col("t").cast(DEC).alias("total_sales"),
                          _mean(F.col("t"), F.col("n")).alias("avg_weekly_sales"),
                          percentage(F.col("t"), grand).alias("share_pct"))


def top_departments_per_store(sales: DataFrame, indicators: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` best-selling departments of each store (ties to the lower department)."""
    per = _store_dept_sales(sales.where(F.col("store").isNotNull() & F.col("dept").isNotNull()), indicators)
    w = Window.partitionBy("store").orderBy(F.col("total_sales").desc_nulls_last(), F.col("dept").asc())
    ranked = per.select("store", "dept", "total_sales", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).select(
        "store", "rank", "dept", F.col("total_sales").cast(DEC).alias("total_sales"))


def _band_report(sales: DataFrame, indicators: DataFrame, band: Column, name: str) -> DataFrame:
    j = fact_sales_with_indicators(sales, indicators).where(band.isNotNull()).withColumn(name, band)
    total = F.sum("sum_sales")
    return j.groupBy(name).agg(F.sum("n_rows").alias("rows"), total.cast(DEC).alias("total_sales"),
                               _mean(total, F.sum("n_sales")).alias("avg_weekly_sales"))


def temperature_band_sales(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Weekly sales by ten-degree temperature band (-3.5 falls in -10)."""
    band = (F.floor(F.col("temperature") / 10) * 10).cast("bigint")
    return _band_report(sales, indicators, band, "temp_band")


def fuel_price_band_sales(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Weekly sales by 25-cent fuel price band (3.249 falls in 3.00)."""
    band = (F.floor(F.col("fuel_price") * 4) / 4).cast("decimal(5,2)")
    return _band_report(sales, indicators, band, "fuel_band")


def markdown_effectiveness(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Store-week sales in weeks with and without promotional markdowns."""
    s = store_week_sales(sales.where(F.col("store").isNotNull() & F.col("date").isNotNull()))
    md = F.lit(False)
    for i in range(1, 6):
        md = md | F.col(f"markdown{i}").isNotNull()
    ind = (indicators.where(F.col("store").isNotNull() & F.col("date").isNotNull())
           .groupBy("store", "date").agg(F.count(F.lit(1)).alias("k"), F.max(md).alias("md")))
    j = s.join(ind, ["store", "date"], "left")
    weight = F.coalesce(F.col("k"), F.lit(1)).cast("decimal(10,0)")
    week = j.select(F.coalesce(F.col("md"), F.lit(False)).alias("has_markdown"),
                    (F.col("sum_sales") * weight).cast("decimal(38,2)").alias("store_week_sales"))
    total = F.sum("store_week_sales")
    return week.groupBy("has_markdown").agg(
        F.count(F.lit(1)).alias("store_weeks"), total.cast("decimal(38,2)").alias("total_sales"),
        _mean(total, F.count("store_week_sales")).alias("avg_store_week_sales"))


INDICATORS_FOR_MODEL = ["cpi", "unemployment", "fuel_price", "temperature"]


def indicator_correlation(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pearson correlation of weekly sales with each indicator over the fact rows.

    Per store-week the sales side contributes its count, sum and sum of
    squares; each indicator row multiplies them by its value. Only these
    moment sums are aggregated, one row per indicator.
    """
    j = fact_sales_with_indicators(sales, indicators)
    ny, sy = F.col("n_sales"), F.col("sum_sales").cast("double")
    sq = F.col("sum_sq")
    aggs = []
    for name in INDICATORS_FOR_MODEL:
        x = F.col(name).cast("double")
        has = x.isNotNull() & (ny > 0)
        aggs += [F.sum(F.when(has, ny)).alias(f"{name}__n"),
                 F.sum(F.when(has, x * ny)).alias(f"{name}__sx"),
                 F.sum(F.when(has, x * x * ny)).alias(f"{name}__sxx"),
                 F.sum(F.when(has, sy)).alias(f"{name}__sy"),
                 F.sum(F.when(has, sq)).alias(f"{name}__syy"),
                 F.sum(F.when(has, x * sy)).alias(f"{name}__sxy")]
    m = j.agg(*aggs)
    rows = []
    for name in INDICATORS_FOR_MODEL:
        n, sx, sxx, syv, syy, sxy = [F.col(f"{name}__{p}") for p in ("n", "sx", "sxx", "sy", "syy", "sxy")]
        n_d = n.cast("double")
        vx = n_d * sxx - sx * sx
        vy = n_d * syy - syv * syv
        cov = n_d * sxy - sx * syv
        # rounding can leave a tiny positive variance for a constant column
        zero_x = vx <= F.lit(1e-12) * n_d * sxx
        zero_y = vy <= F.lit(1e-12) * n_d * syy
        corr = F.when((F.coalesce(n, F.lit(0)) >= 2) & ~zero_x & ~zero_y, cov / F.sqrt(vx * vy))
        rows.append(F.struct(F.lit(name).alias("indicator"),
                             F.coalesce(n, F.lit(0)).cast("bigint").alias("pairs"),
                             F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).alias("correlation")))
    return m.select(F.inline(F.array(*rows)))


def indicator_sales_regression(spark: SparkSession, sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Least-squares fit of weekly sales on CPI, unemployment, fuel price and temperature.

    The cross-product matrix X'X (5 x 5), X'y and y'y are aggregated on the
    cluster at the store-week grain; only those 31 numbers reach the driver,
    which solves the normal equations.
    """
    j = fact_sales_with_indicators(sales, indicators)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in INDICATORS_FOR_MODEL]
    complete = F.col("n_sales") > 0
    for c in INDICATORS_FOR_MODEL:
        complete = complete & F.col(c).isNotNull()
    j = j.where(complete)
    ny, sy, syy = F.col("n_sales").cast("double"), F.col("sum_sales").cast("double"), F.col("sum_sq")
    aggs = [F.sum(ny).alias("n"), F.sum(sy).alias("sy"), F.sum(syy).alias("syy")]
    for a in range(5):
        aggs.append(F.sum(xs[a] * sy).alias(f"xy{a}"))
        for b in range(a, 5):
            aggs.append(F.sum(xs[a] * xs[b] * ny).alias(f"xx{a}{b}"))
    m = j.agg(*aggs).first()
    terms = ["intercept", *INDICATORS_FOR_MODEL]
    n = int(m["n"] or 0)
    coef = [None] * 5
    r2 = None
    if n > 0:
        xtx = np.zeros((5, 5))
        for a in range(5):
            for b in range(a, 5):
                xtx[a, b] = xtx[b, a] = m[f"xx{a}{b}"]
        xty = np.array([m[f"xy{a}"] for a in range(5)])
        beta, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        coef = [float(b) for b in beta]
        sst = m["syy"] - m["sy"] ** 2 / n
        sse = m["syy"] - 2 * beta @ xty + beta @ xtx @ beta
        r2 = float(1 - sse / sst) if sst > 0 else None
    return spark.createDataFrame([(t, c, n, r2) for t, c in zip(terms, coef)],
                                 "term string, coefficient double, rows bigint, r2 double")


def sales_decomposition(latest: DataFrame, half_window: int = 182) -> DataFrame:
    """Splits each store department's weekly sales into trend, season and rest, and flags weeks that stand out.

    ``latest`` has one row per store, department and week. The trend is the mean over half a year before and after,
    where the two outermost weeks count half; missing weeks are skipped. The season is the mean distance from the trend in the same
    ISO week of all years. All windows lie within one series, so its few hundred weeks are shuffled once.
    """
    series, amount = ["store", "dept"], F.col("weekly_sales")
    in_days = Window.partitionBy(*series).orderBy(F.unix_date("date"))
    wide, inner = in_days.rangeBetween(-half_window, half_window), in_days.rangeBetween(1 - half_window, half_window - 1)
    rows = latest.where(amount.isNotNull())
    rows = rows.withColumn("trend", (F.sum(amount).over(wide) + F.sum(amount).over(inner)).cast("double")
                           / (F.count(amount).over(wide) + F.count(amount).over(inner)))
    rows = rows.withColumn("above", amount.cast("double") - F.col("trend"))
    rows = rows.withColumn("season", F.avg("above").over(Window.partitionBy(*series, F.weekofyear("date"))))
    rows = rows.withColumn("rest", F.col("above") - F.col("season"))
    usual = F.stddev_pop("rest").over(Window.partitionBy(*series))
    out = rows.withColumn("is_outlier", (F.abs("rest") > 0.01) & (F.abs("rest") > 3 * usual))
    return out.select(*series, "date", "weekly_sales", *[F.round(c, 4).alias(c) for c in ("trend", "season", "rest")], "is_outlier")


def markdown_effect_estimate(spark: SparkSession, latest: DataFrame, indicators: DataFrame) -> DataFrame:
    """The effect of markdowns on a store's weekly sales, net of lasting store differences and of each week's effect on all.

    Least squares with a level per store, a level per week and the markdown. Store levels are taken out by
    subtracting each store's means. What remains has one unknown per week, so Spark sums up a matrix of
    weeks by weeks, and only that, a few hundred squared numbers, is solved outside of Spark.
    """
    marked = indicators.where(F.coalesce(*[f"markdown{i}" for i in range(1, 6)]).isNotNull()).select("store", "date").distinct()
    weekly = latest.where("weekly_sales is not null").groupBy("store", "date").agg(F.sum("weekly_sales").cast("double").alias("y"))
    rows = weekly.join(marked.withColumn("x", F.lit(1.0)), ["store", "date"], "left").fillna({"x": 0.0})
    store = Window.partitionBy("store")
    rows = rows.select("store", "date", "x", (F.col("y") - F.avg("y").over(store)).alias("dy"), (F.col("x") - F.avg("x").over(store)).alias("dx"))
    weeks = rows.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("dx", "dy", "x")], F.sum(F.col("dx") * F.col("dx")).alias("xx"),
                                     F.sum(F.col("dx") * F.col("dy")).alias("xy"), F.count("*").alias("n")).toPandas().sort_values("date")
    if weeks.empty or weeks["xx"].sum() == 0:
        effect = None
    else:
        # two weeks are tied by the stores that have both, each with the inverse of its number of weeks
        held = rows.groupBy("store").agg(F.collect_list("date").alias("dates"))
        pairs = held.select(F.explode("dates").alias("a"), "dates").select("a", F.explode("dates").alias("b"), (1 / F.size("dates")).alias("share"))
        ties = pairs.groupBy("a", "b").agg(F.sum("share").alias("share")).toPandas().pivot(index="a", columns="b", values="share")
        matrix = np.diag(weeks["n"].to_numpy(float)) - ties.loc[weeks["date"], weeks["date"]].fillna(0).to_numpy()
        by_x = np.linalg.lstsq(matrix, weeks["dx"].to_numpy(), rcond=1e-10)[0]
        left = weeks["xx"].sum() - by_x @ weeks["dx"]
        effect = float((weeks["xy"].sum() - by_x @ weeks["dy"]) / left) if left > 1e-9 * weeks["xx"].sum() else None
    return spark.createDataFrame([(effect, int(weeks["n"].sum()), int(weeks["x"].sum()))], "effect double, store_weeks bigint, markdown_weeks bigint")
