"""The retail star schema: staging views, calendar, store dimension, sales fact.

Inputs are three raw tables delivered by a daily copy: weekly department sales
(``dept_sales_weekly``), store profiles and weekly store indicators. The mart
stages them unchanged, builds a calendar with a February fiscal year, a Type 1
store-department dimension keyed by an MD5 surrogate key, and a weekly sales
fact that carries the week's indicators and the calendar key.

The fact is loaded incrementally with a strict, global high-water mark on the
sales date: a run appends only rows dated after the newest date already
loaded. Late rows and corrections are therefore skipped until a full refresh,
which rebuilds the fact from all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import dates as D
from martkit.functions.keys import surrogate_key
from martkit.operators.merge import high_water_mark, latest_per_key, scd1_merge
from martkit.operators.partitions import is_one_of, read_partitions, replace_partitions
from martkit.operators.tables import append_table, read_if_exists

# Default calendar: every day from the start up to, not including, the end.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
# High-water mark used when the fact is empty.
EMPTY_FACT_MARK = dt.date(1900, 1, 1)

SALES_COLUMNS = ["store", "dept", "date", "weekly_sales", "isholiday"]
INDICATOR_COLUMNS = ["store", "date", "temperature", "fuel_price", "markdown1", "markdown2",
                     "markdown3", "markdown4", "markdown5", "cpi", "unemployment", "isholiday"]
INDICATOR_MEASURES = INDICATOR_COLUMNS[2:-1]
FACT_COLUMNS = ["store", "dept", "date", "date_key", "weekly_sales", "isholiday", *INDICATOR_MEASURES,
                "created_at"]
DIM_STORE_COLUMNS = ["store_key", "store_id", "dept_id", "store_type", "store_size", "created_at",
                     "updated_at"]


# ---------------------------------------------------------------- staging

def stage_sales(raw: DataFrame) -> DataFrame:
    """The five sales columns, unchanged: no filter, cast or de-duplication."""
    return raw.select(*SALES_COLUMNS)


def stage_stores(raw: DataFrame) -> DataFrame:
    """Store profiles with ``type``/``size`` renamed; a store listed twice stays twice."""
    return raw.select("store", F.col("type").alias("store_type"), F.col("size").alias("store_size"))


def stage_indicators(raw: DataFrame) -> DataFrame:
    """The twelve indicator columns, unchanged."""
    return raw.select(*INDICATOR_COLUMNS)


# ---------------------------------------------------------------- calendar

def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
               inclusive_end: bool = False) -> DataFrame:
    """One ``date_day`` row per day from ``start`` up to ``end`` (exclusive unless asked).

    The row count comes from the bounds alone, so the spine is generated in
    parallel by ``spark.range`` and never grows with the data.
    """
    days = (end - start).days + (1 if inclusive_end else 0)
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   now=None, inclusive_end: bool = False) -> DataFrame:
    """The 26-column calendar dimension."""
    d = F.col("date_day")
    q = F.quarter(d)
    return date_spine(spark, start, end, inclusive_end).select(
        d.alias("date_key"), d.alias("full_date"),
        F.year(d).alias("year"), q.alias("quarter"), F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"), D.day_of_week(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"), F.dayofmonth(d).alias("day_of_month"),
        F.year(d).cast("string").alias("year_name"), D.year_month(d).alias("year_month"),
        D.month_name(d, short=True).alias("month_name_short"), D.month_name(d).alias("month_name_long"),
        D.day_name(d, short=True).alias("day_name_short"), D.day_name(d).alias("day_name_long"),
        D.fiscal_year(d).alias("fiscal_year"), D.fiscal_month(d).alias("fiscal_month"),
        F.concat(F.lit("Q"), q.cast("string")).alias("quarter_name"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), q.cast("string")).alias("year_quarter"),
        D.is_weekend(d).alias("is_weekend"), (~D.is_weekend(d)).alias("is_weekday"),
        D.is_month_start(d).alias("is_month_start"), D.is_month_end(d).alias("is_month_end"),
        D.is_year_start(d).alias("is_year_start"), D.is_year_end(d).alias("is_year_end"),
        D.now_column(now).alias("created_at"),
    )


def calendar_key(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar's ``date_key`` for a date: the date itself inside the calendar, else NULL.

    The calendar holds exactly one row per day of ``[start, end)``, so its
    left-join lookup on ``date = full_date`` reduces to this range test and
    the fact build needs no join with the calendar at all.
    """
    return F.when(D.in_range(d, start, end), d)


# ---------------------------------------------------------------- store dimension

def build_dim_store(sales: DataFrame, stores: DataFrame, now=None) -> DataFrame:
    """Store-department dimension from the distinct (store, dept) pairs that sell.

    Pairs are made distinct before the join (a partial aggregate, so the
    shuffle carries one row per pair per map task). Each pair is left-joined to
    the profiles: an unknown store gets NULL attributes, a store profiled twice
    gives two rows, a profiled store without sales is absent.
    """
    return dim_store_of(stage_sales(sales).select("store", "dept").distinct(), stores, now)


def dim_store_of(pairs: DataFrame, stores: DataFrame, now=None) -> DataFrame:
    """Dimension rows of distinct (store, dept) pairs."""
    joined = pairs.join(stage_stores(stores), "store", "left")
    now_c = D.now_column(now)
    return joined.select(
        surrogate_key("store", "dept").alias("store_key"),
        F.col("store").alias("store_id"), F.col("dept").alias("dept_id"),
        "store_type", "store_size", now_c.alias("created_at"), now_c.alias("updated_at"))


def one_profile_each(dim: DataFrame) -> DataFrame:
    """One row for each ``store_key``: the one with the greatest size, then the greatest type, NULL lowest."""
    return latest_per_key(dim, ["store_key"], ["store_size", "store_type"])


def merge_dim_store(target: DataFrame | None, source: DataFrame, now=None, check: bool = True) -> DataFrame:
    """Type 1 merge of a fresh build into the dimension on ``store_key``.

    Matches take the new type and size (even NULL), keep ``created_at`` and
    get ``updated_at = now``; new keys are inserted; nothing is deleted. A
    source that repeats a key is refused with ``MergeConflictError``; ``check`` may be
    off for a source that cannot repeat one.
    """
    return scd1_merge(target, source.select(*DIM_STORE_COLUMNS), ["store_key"],
                      update_columns=["store_type", "store_size"], now=now, check_duplicates=check)


# ---------------------------------------------------------------- sales fact

def build_sales_fact(sales: DataFrame, indicators: DataFrame, now=None,
                     start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Each sales row with its week's indicators and calendar key.

    A left equi-join on (store, date): NULL keys never match, a sales row
    without indicators gets NULL indicator columns, and a store-week with two
    indicator rows doubles its sales rows. ``isholiday`` comes from the sales
    row. The join shuffles both sides on (store, date); adaptive execution
    splits a skewed store-week and broadcasts the indicators when small.
    ``keep`` passes extra sales columns through, and ``now`` may refer to them.
    """
    s = sales.select(*SALES_COLUMNS, *keep)
    i = stage_indicators(indicators).drop("isholiday")
    joined = s.join(i, ["store", "date"], "left")
    return joined.select(
        "store", "dept", "date", calendar_key(F.col("date"), start, end).alias("date_key"),
        "weekly_sales", "isholiday", *INDICATOR_MEASURES,
        D.now_column(now).alias("created_at"), *keep)


# The stored fact is partitioned by the year of its date, so date-ranged
# reads (the high-water mark, reports on recent years) open only those files.
FACT_PARTITION = "_year"


def write_fact(fact: DataFrame, path: str, mode: str = "append") -> None:
    """Store fact rows partitioned by the year of ``date`` (NULL dates in their own partition)."""
    (fact.withColumn(FACT_PARTITION, F.year("date")).write.mode(mode)
     .partitionBy(FACT_PARTITION).parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its output columns."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def fact_high_water_mark(target: DataFrame | None, partition: str = FACT_PARTITION):
    """Greatest date of a stored fact, reading only its newest partition.

    The newest partition value comes from a scan of the partition column
    alone (file footers, no data pages); the maximum date is then read from
    that partition only. Falls back to the whole table when it holds no date.
    """
    if target is None:
        return EMPTY_FACT_MARK
    newest = target.agg(F.max(partition)).first()[0]
    if newest is not None:
        value = target.where(F.col(partition) == F.lit(newest)).agg(F.max("date")).first()[0]
        if value is not None:
            return value
    return high_water_mark(target, "date", EMPTY_FACT_MARK)


def load_sales_fact_incremental(spark: SparkSession, sales: DataFrame, indicators: DataFrame,
                                target_path: str, now=None, run_id: str | None = None) -> DataFrame:
    """One incremental run: append the rows dated after the fact's newest date.

    On the first run (no fact stored yet) the fact is created from all rows,
    NULL dates included. Later runs read the high-water mark from the stored
    fact (its newest year partition only) and append only rows with
    ``date > mark``; the mark becomes a literal filter pushed into the sales
    scan. A repeated run adds nothing. ``run_id``, if given, is stored with the rows.
    """
    target = read_if_exists(spark, target_path)
    if target is None:
        rows = sales
    else:
        rows = sales.where(F.col("date") > F.lit(fact_high_water_mark(target)))
    fact = build_sales_fact(rows, indicators, now)
    write_fact(fact if run_id is None else fact.withColumn("run_id", F.lit(run_id)), target_path)
    return read_fact(spark, target_path)


def rebuild_weeks(spark: SparkSession, sales: DataFrame, indicators: DataFrame, weeks: list, root: str, now=None) -> DataFrame:
    """Rebuild some weeks of a fact stored by week below ``root``, and return the whole fact.

    ``weeks`` are values of ``date``, None included. Other weeks keep their files, and their
    sales are not read.
    """
    fact = build_sales_fact(sales.where(is_one_of(F.col("date"), weeks)), indicators, now)
    replace_partitions(fact, "date", weeks, root)
    return read_partitions(spark, root, "date", fact.schema).select(*FACT_COLUMNS)


def full_refresh_sales_fact(spark: SparkSession, sales: DataFrame, indicators: DataFrame,
                            new_path: str, now=None, name: str | None = "sales_fact") -> DataFrame:
    """Rebuild the fact from all sales rows into a new folder and point ``name`` at it.

    The rebuild reads only the inputs, never the previous fact, so late rows
    and corrections that incremental runs skipped are recovered and the result
    does not depend on the earlier target. The old folder is no longer used.
    """
    write_fact(build_sales_fact(sales, indicators, now), new_path, mode="errorifexists")
    out = read_fact(spark, new_path)
    if name:
        out.createOrReplaceTempView(name)
    return out


def _batch_day(sales: DataFrame) -> Column:
    return F.to_date(F.col("_loaded_at"))


def batch_marks(sales: DataFrame, prior_mark=None, prior_exists: bool = False) -> DataFrame:
    """Per load day: the high-water mark each day's incremental run would see.

    ``high_water`` is the greatest date among rows loaded on earlier days (and
    ``prior_mark``, the mark of an already stored fact); ``first`` marks the
    day that creates the fact. The input is reduced to one row per load day
    before the running maximum, so the ordered window sees a table whose size
    is the number of days, not the number of rows.
    """
    per_day = sales.groupBy(_batch_day(sales).alias("_batch")).agg(
        F.max("date").alias("_day_max"), F.max("_loaded_at").alias("_batch_time"))
    w = Window.orderBy("_batch")
    earlier = F.max("_day_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    mark = F.greatest(earlier, F.lit(prior_mark)) if prior_mark is not None else earlier
    return per_day.select(
        "_batch", "_batch_time", mark.alias("high_water"),
        ((F.row_number().over(w) == 1) & F.lit(not prior_exists)).alias("_first"))


def replay_sales_fact_batches(spark: SparkSession, sales: DataFrame, indicators: DataFrame,
                              target_path: str, until: dt.date | None = None) -> DataFrame:
    """Run the incremental fact once per daily load batch, in order, in one job.

    Batches are calendar days of ``_loaded_at``. The first batch creates the
    fact; each later batch appends rows dated after the greatest date already
    loaded. Since a skipped row is never newer than the mark, that mark equals
    the greatest date among all rows loaded on earlier days, so all pending
    batches are decided together from per-day maxima and appended in one write,
    partitioned by ``_batch``. ``created_at`` is the batch's latest load time.

    The stored fact remembers its batches: a rerun resumes after the last
    stored batch with the stored mark and never appends a batch twice.
    ``until`` stops after a given day, as a scheduled job would.
    """
    target = read_if_exists(spark, target_path)
    pending = sales
    prior_mark = None
    if target is not None:
        # a batch that appends nothing leaves no partition, and rows appended
        # later are newer than all earlier ones, so the newest stored batch
        # holds the greatest date
        last = target.agg(F.max("_batch")).first()[0]
        prior_mark = fact_high_water_mark(target, "_batch")
        if last is not None:
            pending = pending.where(_batch_day(pending) > F.lit(last))
    if until is not None:
        pending = pending.where(_batch_day(pending) <= F.lit(until))
    marks = batch_marks(pending, prior_mark, target is not None)
    rows = pending.withColumn("_batch", _batch_day(pending)).join(F.broadcast(marks), "_batch")  # one row for each day
    kept = rows.where(F.col("_first") | (F.col("date") > F.coalesce(F.col("high_water"), F.lit(EMPTY_FACT_MARK))))
    fact = build_sales_fact(kept, indicators, now=F.col("_batch_time"), keep=("_batch", "_batch_time"))
    # rows of a day meet in few files; large days are split
    append_table(fact.drop("_batch_time").hint("rebalance", "_batch"), target_path, partition_by=["_batch"])
    return spark.read.parquet(target_path)


def late_sales_rows(sales: DataFrame) -> DataFrame:
    """Sales rows a daily incremental run skips: not newer than the mark when loaded."""
    marks = batch_marks(sales)
    rows = sales.withColumn("_batch", _batch_day(sales)).join(F.broadcast(marks), "_batch")  # one row for each day
    skipped = ~F.col("_first") & (F.col("date").isNull() |
                                  (F.col("date") <= F.coalesce(F.col("high_water"), F.lit(EMPTY_FACT_MARK))))
    return rows.where(skipped).select(
        *SALES_COLUMNS, "_loaded_at", "high_water",
        F.floor(F.datediff("high_water", "date") / 7).cast("bigint").alias("weeks_late"))
