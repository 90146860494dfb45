"""Diagnostics of the mart's inputs: repeated keys, missing weeks, merge conflicts, data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.merge import duplicate_keys
from martkit.operators.quality import DataTest
from martkit.plans.mart import stage_indicators, stage_sales, stage_stores


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sales_key_conflicts(sales: DataFrame) -> DataFrame:
    """Store-department-weeks sent more than once; corrections have differing amounts."""
    g = sales.where(_not_null("store", "dept", "date")).groupBy("store", "dept", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("weekly_sales").alias("distinct_amounts"),
        F.min("_loaded_at").alias("first_loaded"), F.max("_loaded_at").alias("last_loaded"))
    return g.where(F.col("rows") > 1).withColumn("is_correction", F.col("distinct_amounts") > 1)


def indicator_key_conflicts(indicators: DataFrame, sales: DataFrame) -> DataFrame:
    """Store-weeks with several indicator rows, whether they are identical, and the fact rows they add."""
    cols = indicators.columns
    g = indicators.where(_not_null("store", "date")).groupBy("store", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct(F.struct(*cols)) == 1).alias("identical"))
    dup = g.where(F.col("rows") > 1)
    per_week = (sales.where(_not_null("store", "date")).groupBy("store", "date")
                .agg(F.count(F.lit(1)).alias("sales_rows")))
    j = dup.join(per_week, ["store", "date"], "left")
    return j.select("store", "date", "rows", "identical",
                    ((F.col("rows") - 1) * F.coalesce(F.col("sales_rows"), F.lit(0))).cast("bigint")
                    .alias("extra_fact_rows"))


def store_week_indicator_gaps(sales: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per store, the sales weeks without an indicator row."""
    weeks = sales.where(_not_null("store", "date")).select("store", "date").distinct()
    have = (indicators.where(_not_null("store", "date")).select("store", "date").distinct()
            .withColumn("_has", F.lit(True)))
    j = weeks.join(have, ["store", "date"], "left")
    gap = F.col("_has").isNull()
    out = j.groupBy("store").agg(
        F.count(F.lit(1)).alias("sales_weeks"), F.count_if(gap).alias("gap_weeks"),
        F.min(F.when(gap, F.col("date"))).alias("first_gap"),
        F.max(F.when(gap, F.col("date"))).alias("last_gap"))
    return out.where(F.col("gap_weeks") > 0)


def merge_source_duplicates(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source keys that several source rows would write to one target row."""
    dups = duplicate_keys(source, ["store_key"])
    ids = source.groupBy("store_key").agg(F.first("store_id").alias("store_id"),
                                          F.first("dept_id").alias("dept_id"))
    in_t = target.select("store_key").distinct().withColumn("in_target", F.lit(True))
    return (dups.join(ids, "store_key").join(in_t, "store_key", "left")
            .select("store_key", "store_id", "dept_id", "source_rows",
                    F.coalesce(F.col("in_target"), F.lit(False)).alias("in_target")))


def mart_tests(raw_sales: DataFrame, raw_stores: DataFrame, raw_indicators: DataFrame,
               dim_date: DataFrame, dim_store: DataFrame, fact: DataFrame,
               names: tuple[str, str, str] = ("dept_sales_weekly", "store_profiles", "store_indicators"),
               staged: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> list[DataTest]:
    """The mart's 23 declared data tests: 19 not-NULL, 3 unique, 1 relationship."""
    s_name, p_name, i_name = names
    if staged is None:
        staged = (stage_sales(raw_sales), stage_stores(raw_stores), stage_indicators(raw_indicators))
    stg_s, stg_p, stg_i = staged
    tests = []
    for prefix, s, p, i in (("", raw_sales, raw_stores, raw_indicators), ("stg_", stg_s, stg_p, stg_i)):
        tests += [DataTest("not_null", prefix + s_name, c, s) for c in ("store", "dept", "date")]
        tests += [DataTest("not_null", prefix + p_name, "store", p)]
        tests += [DataTest("not_null", prefix + i_name, c, i) for c in ("store", "date")]
        tests += [DataTest("unique", prefix + p_name, "store", p)]
    tests += [DataTest("not_null", "dim_date", "date_key", dim_date),
              DataTest("unique", "dim_date", "date_key", dim_date)]
    tests += [DataTest("not_null", "dim_store", c, dim_store) for c in ("store_key", "store_id", "dept_id")]
    tests += [DataTest("not_null", "sales_fact", c, fact) for c in ("store", "dept", "date")]
    tests += [DataTest("relationships", "sales_fact", "date_key", fact, dim_date, "date_key")]
    return tests
