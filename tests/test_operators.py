"""Operators on small hand-made rows, including odd rows (NULLs, repeats, bad text)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martkit.functions.arithmetic import percentage, safe_divide
from martkit.functions.keys import change_hash, surrogate_key
from martkit.operators import merge, quality, scd
from martkit.plans import mart, reports

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def test_hashes_and_division(spark):
    df = spark.createDataFrame([(1, "A", None, "")], "a int, b string, c string, d string")
    r = df.select(surrogate_key(F.lit(1), F.lit(1)).alias("k"),
                  change_hash("a", "b").alias("h1"), change_hash("a", "c").alias("h2"),
                  change_hash("a", "d").alias("h3")).first()
    assert r.k == "ea66c06c1e1c05fa9f1aa39d98dc5bc1"
    assert r.h1 == "60f0188b8d57009c2db527bf6f0dc8b9"
    assert r.h2 == r.h3 == "f4fc100285932892fe9ab1d4f5f97c54"
    nums = spark.createDataFrame([(10, 4), (1, 0), (1, None), (None, 0), (None, 2)], "n int, d int")
    out = [r[0] for r in nums.select(safe_divide("n", "d")).collect()]
    assert out == [2.5, 0, 0, 0, None]
    assert spark.range(1).select(percentage(F.lit(1), F.lit(4))).first()[0] == 25.0


def test_calendar_rows(spark):
    cal = {r.date_key: r for r in mart.build_dim_date(spark, dt.date(2020, 1, 1), dt.date(2030, 1, 1), T0,
                                                      inclusive_end=True).collect()}
    assert len(cal) == (dt.date(2030, 1, 1) - dt.date(2020, 1, 1)).days + 1
    cases = {dt.date(2020, 1, 1): (1, 3, 2019, 12, "2020-Q1", {"is_weekday", "is_month_start", "is_year_start"}),
             dt.date(2020, 2, 1): (5, 6, 2020, 1, "2020-Q1", {"is_weekend", "is_month_start"}),
             dt.date(2020, 2, 29): (9, 6, 2020, 1, "2020-Q1", {"is_weekend", "is_month_end"}),
             dt.date(2021, 1, 3): (53, 0, 2020, 12, "2021-Q1", {"is_weekend"}),
             dt.date(2029, 12, 31): (1, 1, 2029, 11, "2029-Q4", {"is_weekday", "is_month_end", "is_year_end"})}
    flags = ["is_weekend", "is_weekday", "is_month_start", "is_month_end", "is_year_start", "is_year_end"]
    for d, (week, dow, fy, fm, yq, true_flags) in cases.items():
        r = cal[d]
        assert (r.week_of_year, r.day_of_week, r.fiscal_year, r.fiscal_month, r.year_quarter) == (week, dow, fy, fm, yq)
        assert {f for f in flags if r[f]} == true_flags
    assert cal[dt.date(2020, 2, 1)].month_name_short == "Feb" and cal[dt.date(2020, 2, 1)].day_name_long == "Saturday"
    assert len(mart.build_dim_date(spark).columns) == 26
    assert mart.build_dim_date(spark).count() == 4017


def _star(spark):
    stores = spark.createDataFrame([(1, "A", 150000), (2, "B", 130000), (4, "C", 40000)],
                                   "store bigint, type string, size bigint")
    ind_schema = ("store bigint, date date, temperature decimal(5,2), fuel_price decimal(5,3), "
                  "markdown1 decimal(10,2), markdown2 decimal(10,2), markdown3 decimal(10,2), markdown4 decimal(10,2), "
                  "markdown5 decimal(10,2), cpi decimal(10,6), unemployment decimal(5,3), isholiday boolean")
    ind = spark.createDataFrame([(1, dt.date(2020, 1, 3), Decimal("40.00"), Decimal("2.500"), None, None, None, None,
                                  None, Decimal("130.000000"), Decimal("4.000"), True)], ind_schema)
    sales_schema = "store bigint, dept bigint, date date, weekly_sales decimal(18,2), isholiday boolean, _loaded_at timestamp_ntz"
    b1 = dt.datetime(2020, 1, 20)
    b2 = dt.datetime(2020, 1, 27)
    rows = [(1, 1, dt.date(2020, 1, 3), Decimal("100.00"), False, b1),
            (1, 2, dt.date(2020, 1, 3), Decimal("-20.00"), False, b1),
            (1, 1, dt.date(2020, 1, 10), Decimal("300.00"), True, b1),
            (2, 1, dt.date(2012, 2, 3), Decimal("40.00"), False, b1),
            (3, 1, dt.date(2020, 1, 10), None, True, b1),
            (1, 1, dt.date(2020, 1, 3), Decimal("999.00"), False, b2),
            (2, 1, dt.date(2020, 1, 10), Decimal("50.00"), True, b2),
            (1, 1, dt.date(2020, 1, 17), Decimal("60.00"), False, b2)]
    return spark.createDataFrame(rows, sales_schema), stores, ind, b1


def test_star_build_and_incremental(spark, tmp_path):
    sales, stores, ind, b1 = _star(spark)
    first = sales.where(F.col("_loaded_at") == F.lit(b1))
    fact = mart.build_sales_fact(first, ind, T0)
    assert fact.count() == 5
    assert fact.where("date = '2012-02-03'").first().date_key is None
    with_ind = fact.where("store = 1 and date = '2020-01-03'").collect()
    assert all(r.temperature == Decimal("40.00") and r.isholiday is False for r in with_ind)
    dim = mart.build_dim_store(first, stores, T0)
    assert dim.count() == 4 and dim.where("store_id = 3").first().store_type is None
    impact = {r.isholiday: (r.avg_weekly_sales, r.total_sales) for r in reports.holiday_impact(first, ind).collect()}
    assert impact == {False: (40.0, Decimal("120.00")), True: (300.0, Decimal("300.00"))}
    path = str(tmp_path / "fact")
    mart.load_sales_fact_incremental(spark, first, ind, path, T0)
    out = mart.load_sales_fact_incremental(spark, sales, ind, path, T1)
    assert out.count() == 6
    assert out.where("weekly_sales = 999").count() == 0 and out.where("weekly_sales = 60").count() == 1


def _scd_inputs(spark):
    target_schema = "k int, v string"
    target = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A")], target_schema)
    source = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (5, "C")], target_schema)
    return target, source


def test_type1_merge(spark):
    target, source = _scd_inputs(spark)
    t = merge.with_audit_columns(target, T0)
    out = {r.k: r for r in merge.scd1_merge(t, source, ["k"], ["v"], now=T1).collect()}
    assert len(out) == 5
    assert (out[1].v, out[1].created_at, out[1].updated_at) == ("A", T0, T1)
    assert (out[2].v, out[2].created_at) == ("B", T0)
    assert out[3].v is None and out[3].updated_at == T1
    assert (out[4].v, out[4].updated_at) == ("A", T0)
    assert (out[5].v, out[5].created_at, out[5].updated_at) == ("C", T1, T1)
    dup = source.unionByName(spark.createDataFrame([(2, "Z")], "k int, v string"))
    with pytest.raises(merge.MergeConflictError):
        merge.scd1_merge(t, dup, ["k"], ["v"], now=T1)


def test_type2_merge(spark):
    target, source = _scd_inputs(spark)
    h = scd.scd2_merge(None, target, ["k"], ["v"], T0)
    out = scd.scd2_merge(h, source, ["k"], ["v"], T1).collect()
    assert len(out) == 7 and sum(r.is_current for r in out) == 5
    by = {(r.k, r.valid_from): r for r in out}
    assert by[(2, T0)].valid_to == T1 and not by[(2, T0)].is_current and by[(2, T1)].v == "B"
    assert by[(3, T1)].v is None and by[(3, T1)].is_current
    assert by[(4, T0)].is_current and by[(1, T0)].is_current and by[(5, T1)].v == "C"
    again = scd.scd2_merge(scd.scd2_merge(h, source, ["k"], ["v"], T1), source, ["k"], ["v"], T1 + dt.timedelta(1))
    assert again.count() == 7
    dup = source.unionByName(spark.createDataFrame([(2, "Z")], "k int, v string"))
    with pytest.raises(merge.MergeConflictError):
        scd.scd2_merge(h, dup, ["k"], ["v"], T1)


def test_change_detection_joins(spark):
    target, source = _scd_inputs(spark)
    cur = target
    assert sorted(r.k for r in scd.changed_rows(cur, source, ["k"], ["v"]).collect()) == [2, 3]
    assert [r.k for r in scd.new_rows(cur, source, ["k"]).collect()] == [5]
    assert sorted(r.k for r in scd.rows_with_keys(cur, source.unionByName(source), ["k"]).collect()) == [1, 2, 3]
    upd = merge.update_where_in(merge.with_audit_columns(cur, T0), source.where("k in (2, 3)"), ["k"],
                                {"updated_at": T1})
    assert sorted((r.k, r.updated_at) for r in upd.collect())[1:3] == [(2, T1), (3, T1)]


def test_scd1_dimension_watermark(spark):
    schema = "k int, v string, updated_at timestamp_ntz"
    src = spark.createDataFrame([(1, "a", T0), (1, "b", T1), (2, "c", T0), (None, "n", T1)], schema)
    first = merge.scd1_dimension(None, src.where(F.col("updated_at") == F.lit(T0)), ["k"], ["v", "updated_at"], now=T0)
    assert first.count() == 2
    second = {r.k: r for r in merge.scd1_dimension(first, src, ["k"], ["v", "updated_at"], now=T1).collect()}
    assert second[1].v == "b" and second[1].dw_created_at == T0 and second[2].dw_updated_at == T0


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (None, "y"), (2, "y")], "a int, b string")
    parent = spark.createDataFrame([(1,)], "a int")
    tests = [quality.DataTest("not_null", "t", "a", df), quality.DataTest("not_null", "t", "b", df),
             quality.DataTest("unique", "t", "a", df), quality.DataTest("relationships", "t", "a", df, parent, "a")]
    got = {r.test_name: r.failures for r in quality.run_tests(tests).collect()}
    assert got == {"not_null_t_a": 1, "not_null_t_b": 1, "unique_t_a": 1, "relationships_t_a": 1}
    assert quality.failing_rows(tests[2]).count() == 2
    assert quality.violation_count(df, F.col("b") == "y").first()[0] == 2


def test_dirty_csv_rows(spark, tmp_path):
    from martkit.functions import parsing
    # made-up file for the test: a dirty CSV with one header line
    text = 'id,name,amount\n1, ann ,1.50\n2,NULL,null\n3,"a,""b",\n4,bo\n5,cy,2.00,extra\nx,di,1.00\n7,toolong,1.00\n8,ed,1234.50\n'
    p = tmp_path / "f.csv"
    p.write_text(text)
    raw = (spark.read.schema("id string, name string, amount string").option("header", True)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(str(p)))
    c = {k: parsing.clean(F.col(k)) for k in ("id", "name", "amount")}
    conv = raw.select(parsing.to_integer(c["id"]).alias("id"), c["name"].alias("name"),
                      parsing.to_decimal(c["amount"], 5, 2).alias("amount"),
                      F.coalesce((c["id"].isNotNull() & parsing.to_integer(c["id"]).isNull())
                                 | (F.char_length(c["name"]) > 5)
                                 | (c["amount"].isNotNull() & parsing.to_decimal(c["amount"], 5, 2).isNull()),
                                 F.lit(False)).alias("bad"))
    ok = sorted((r.id, r.name, r.amount) for r in conv.where("not bad").collect())
    assert ok == [(1, "ann", Decimal("1.50")), (2, None, None), (3, 'a,"b', None), (4, "bo", None),
                  (5, "cy", Decimal("2.00"))]
    assert conv.where("bad").count() == 3


def test_history_store_ignores_a_run_stopped_half_way(spark, tmp_path):
    from martkit.operators import history
    schema = "k int, v string, updated_at timestamp_ntz, _file string, _arrived_at timestamp_ntz"
    day = dt.datetime(2023, 1, 1, 3)
    rows = spark.createDataFrame([(1, "a", day, "f1", day), (2, "b", day, "f1", day),
                                  (1, "c", day + dt.timedelta(1), "f2", day + dt.timedelta(1))], schema)
    from martkit.plans.commerce import type2_history
    root = str(tmp_path / "h")
    first = rows.where(F.col("_file") == "f1")
    history.write_run(type2_history(first, "k", ["v"]), root)
    merged = type2_history(rows, "k", ["v"], existing=history.current_rows(spark, root))
    # a run that stops after its closed rows: they must not become visible
    merged.where("not is_current").withColumn("run", F.lit("99999999T999999999999-stopped")) \
        .write.mode("append").partitionBy("run").parquet(f"{root}/closed")
    assert history.read_history(spark, root).count() == 2
    history.write_run(type2_history(rows, "k", ["v"], existing=history.current_rows(spark, root)), root)
    out = sorted((r.k, r.v, r.is_current) for r in history.read_history(spark, root).collect())
    assert out == [(1, "a", False), (1, "c", True), (2, "b", True)]
