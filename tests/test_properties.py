"""Property tests: Type 2 history laws and load accounting on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.operators import scd
from martkit.plans import commerce as C
from martkit.sources import landed as L

DAY0 = dt.datetime(2023, 1, 1, 3)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 6),
              st.sampled_from(["x", "y", "", None]), st.integers(0, 3)),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_type2_laws(spark, rows):
    # generated versions: (key, arrival day, tracked value, update minute)
    data = [(k, v, DAY0 + dt.timedelta(days=d, minutes=u), f"f{d}", DAY0 + dt.timedelta(days=d, hours=u))
            for k, d, v, u in rows]
    df = spark.createDataFrame(data, "k string, v string, updated_at timestamp_ntz, _file string, "
                                     "_arrived_at timestamp_ntz")
    hist = C.type2_history(df, "k", ["v"])
    h = hist.collect()
    keys = {r[0] for r in data if r[0] is not None}
    assert {r.k for r in h} == keys
    for k in keys:
        versions = sorted((r for r in h if r.k == k), key=lambda r: r.valid_from)
        assert sum(r.is_current for r in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from and a.v != b.v
        assert versions[-1].valid_to == scd.OPEN_END
    # merging the same batches again on the stored history adds nothing
    again = C.type2_history(df, "k", ["v"], existing=spark.createDataFrame(h, hist.schema))
    assert again.count() == len(h)


text = st.one_of(st.none(), st.sampled_from(["", " ", "NULL", "null", "1", "-2", "1.5", "1,000", "t", "no",
                                             "2023-01-02", "01/02/2023", "2023-02-30", "2023-01-02 03:04:05",
                                             "x" * 60]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(text, text, text, text, text), min_size=1, max_size=20))
def test_accepted_plus_rejected_equals_rows_read(spark, rows):
    names = ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    for f in L.ENTITIES["order_items"]:
        if f.name not in names:
            df = df.withColumn(f.name, F.lit(None).cast("string"))
    df = df.withColumn("_file", F.lit("made-up.csv"))
    ok, bad = L.load(df, "order_items")
    assert ok.count() + bad.count() == len(rows)
    assert bad.where(F.col("reason").isin("length", "format")).count() == bad.count()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 6),
                          st.one_of(st.none(), st.integers(-500, 5000))), min_size=1, max_size=30))
def test_in_order_batches_equal_full_build(spark, rows):
    import tempfile
    from decimal import Decimal

    from martkit.plans import mart
    # generated weekly rows: (store, dept, week, amount); week w is loaded on day w, so nothing is late
    base = dt.date(2021, 1, 8)
    data = {}
    for store, dept, week, amount in rows:
        data[(store, dept, week)] = (store, dept, base + dt.timedelta(weeks=week),
                                     None if amount is None else Decimal(amount).scaleb(-2), week % 2 == 0,
                                     dt.datetime(2021, 1, 10) + dt.timedelta(weeks=week))
    sales = spark.createDataFrame(list(data.values()), "store bigint, dept bigint, date date, "
                                  "weekly_sales decimal(18,2), isholiday boolean, _loaded_at timestamp_ntz")
    ind = spark.createDataFrame([(1, base, None, None, None, None, None, None, None, None, None, False)],
                                "store bigint, date date, temperature decimal(5,2), fuel_price decimal(5,3), "
                                "markdown1 decimal(10,2), markdown2 decimal(10,2), markdown3 decimal(10,2), "
                                "markdown4 decimal(10,2), markdown5 decimal(10,2), cpi decimal(10,6), "
                                "unemployment decimal(5,3), isholiday boolean")
    replayed = mart.replay_sales_fact_batches(spark, sales, ind, tempfile.mkdtemp(prefix="replay-"))
    cols = [c for c in mart.FACT_COLUMNS if c != "created_at"]
    full = mart.build_sales_fact(sales, ind)
    assert sorted(map(tuple, replayed.select(*cols).collect()), key=str) == \
        sorted(map(tuple, full.select(*cols).collect()), key=str)
