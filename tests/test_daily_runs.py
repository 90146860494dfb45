"""Runs that load many days at once equal one run for each day, on small made-up rows."""

import datetime as dt
import glob
import random

import pytest
from pyspark.sql import functions as F

from martkit.jobs import commerce
from martkit.plans import commerce as C
from martkit.session import new_work_dir
from martkit.sources import landed as L

DAY = dt.datetime(2023, 1, 1, 5)


def made_up(spark, entity, rows):
    """Accepted rows of an entity from dicts; fields that a row lacks are NULL."""
    names = [f.name for f in L.typed_schema(entity)]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.typed_schema(entity))
    return spark.createDataFrame([tuple(r.get(n) for n in [*names, "_file", "_arrived_at"]) for r in rows],
                                 f"{columns}, _file string, _arrived_at timestamp_ntz")


def landed(day, name, **fields):
    return {"_file": f"{name}/{day:02d}.csv", "_arrived_at": DAY + dt.timedelta(days=day), **fields}


def order_rows(rng, days=6, orders=9):
    """Made-up orders, lines and customers: late, repeated, tied and missing versions, and dates in the future."""
    o, i, c = [], [], []
    for day in range(days):
        for _ in range(5):
            key = rng.choice([*range(orders), None])
            o.append(landed(day, "o", order_id=key and f"O{key}", customer_id=rng.choice(["C1", "C2", None]), store_id="1",
                            order_timestamp=rng.choice([None, DAY + dt.timedelta(days=rng.randint(-1, days), hours=rng.randint(-6, 6))]),
                            order_date=dt.date(2023, 1, 1), order_status=rng.choice("ab"),
                            updated_at=rng.choice([None, DAY + dt.timedelta(days=rng.randint(0, 3))])))
            line = rng.randint(0, 12)
            i.append(landed(day, "i", order_item_id=f"L{line}", order_id=f"O{rng.choice([line % orders, line % orders, 99])}", quantity=rng.randint(1, 2)))
        for key in ("C1", "C2"):
            if rng.random() < .6:
                c.append(landed(day, "c", customer_id=key, city=rng.choice("xyz"), updated_at=DAY))
    # of one file's equal versions any may win, so these rows have one version for each file and key
    o = list({(r["_file"], r.get("order_id")): r for r in o}.values())
    return o, list({(r["_file"], r["order_item_id"]): r for r in i}.values()), c


def test_order_fact_by_day_equals_a_build_after_every_day(spark):
    rng = random.Random(3)
    orders, items, customers = (made_up(spark, e, rows).cache() for e, rows in zip(("orders", "order_items", "customers"), order_rows(rng)))
    expected = {}
    for day in range(6):
        until = F.col("_arrived_at") < F.lit(DAY + dt.timedelta(days=day, hours=12)).cast("timestamp_ntz")
        o, i, c = (rows.where(until) for rows in (orders, items, customers))
        fact = C.build_order_fact(C.order_lines(i, require_time=False), C.upsert_orders(None, o), C.type2_history(c, "customer_id", C.CUSTOMER_TRACKED))
        today = (DAY + dt.timedelta(days=day)).date()
        for row in map(tuple, fact.collect()):
            old = expected.get(row[0])
            expected[row[0]] = (*row, old[-2] if old else today, old[-1] if old and old[:-2] == row else today)
    root, histories = new_work_dir(spark, "fact"), new_work_dir(spark, "history")
    for last in (1, 3, 3, 6):  # the third run finds nothing new
        until = F.col("_arrived_at") < F.lit(DAY + dt.timedelta(days=last)).cast("timestamp_ntz")
        versions = commerce.merge_history_run(spark, histories, customers.where(until), "customer_id", C.CUSTOMER_TRACKED)
        got = commerce.order_fact_run(spark, root, items.where(until), orders.where(until), versions)
    assert {r[0]: tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("split", [1, 2, 5])
def test_customers_by_watermark_equal_daily_merges(spark, split):
    rng, rows = random.Random(split), []
    for day in range(6):
        for key in rng.sample(range(8), 4):
            rows.append(landed(day, "c", customer_id=f"C{key}", city=rng.choice(["x", None, "z"]),
                               updated_at=rng.choice([None, DAY + dt.timedelta(days=day - rng.randint(0, 2))])))
    dim, low = {}, dt.datetime(1900, 1, 1)
    for day in range(6):
        now, mark = (DAY + dt.timedelta(days=day)).replace(hour=6), max([r["updated_at"] or low for r in dim.values()], default=low)
        seen = [r for r in rows if r["_arrived_at"] <= DAY + dt.timedelta(days=day)]
        taken = [r for r in seen if day == 0 or (r["updated_at"] and r["updated_at"] > mark)]
        for r in sorted(taken, key=lambda r: (r["updated_at"] or low, r["_file"])):
            first = dim[r["customer_id"]]["made"] if r["customer_id"] in dim else now
            dim[r["customer_id"]] = {**r, "made": first, "written": now}
    source, root = made_up(spark, "customers", rows), new_work_dir(spark, "customers")
    assert commerce.customers_watermark_run(spark, root, source.limit(0)) is None
    commerce.customers_watermark_run(spark, root, source.where(F.col("_arrived_at") < F.lit(DAY + dt.timedelta(days=split)).cast("timestamp_ntz")))
    got = commerce.customers_watermark_run(spark, root, source).collect()
    assert {r.customer_id: (r.city, r.updated_at, r.dw_created_at, r.dw_updated_at, r.run_id) for r in got} == {
        k: (r["city"], r["updated_at"], r["made"], r["written"], f"{r['written']:%Y-%m-%d}") for k, r in dim.items()}


def test_any_split_of_order_versions_into_runs_gives_the_same_table(spark):
    tie = dt.datetime(2023, 1, 2)
    # A from file 2, the same again from file 5, then B from file 3: the last file with A wins
    rows = [("O1", "A", tie, 2), ("O1", "A", tie, 5), ("O1", "B", tie, 3), ("O2", "A", None, 1), ("O2", "B", None, 4), ("O2", "A", None, 2)]
    rows = [{"order_id": k, "order_status": s, "updated_at": t, "order_date": dt.date(2023, 1, 1), **landed(f, "o")} for k, s, t, f in rows]
    whole = {tuple(r) for r in C.upsert_orders(None, made_up(spark, "orders", rows)).select(*C.ORDER_FIELDS).collect()}
    for seed in range(3):
        rng, root = random.Random(seed), new_work_dir(spark, "orders")
        order = rows if seed == 0 else rng.sample(rows, len(rows))
        for cut in range(0, len(order), 1 if seed < 2 else 2):
            merged = commerce.merge_orders_run(spark, root, made_up(spark, "orders", order[cut:cut + (1 if seed < 2 else 2)]))
        assert {tuple(r[:12]) for r in merged.collect()} == whole
        assert glob.glob(f"{root}/repeats/*.parquet") or seed


def test_stored_orders_are_not_shuffled_for_a_few_new_ones(spark, tmp_path):
    rows = [{"order_id": f"O{i}", "order_status": "x" * 200, **landed(1, "o")} for i in range(3000)]
    made_up(spark, "orders", rows).write.parquet(f"{tmp_path}/stored")
    made_up(spark, "orders", rows[:3]).write.parquet(f"{tmp_path}/fresh")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 12_000)  # the stored side is beyond it, the new one isn't
    try:
        changed, _ = C.changed_orders(spark.read.parquet(f"{tmp_path}/stored"), spark.read.parquet(f"{tmp_path}/fresh"))
        plan = changed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "LeftSemi, BuildRight" in plan and plan.index("LeftSemi") > 0 and "BroadcastHashJoin" in plan
