"""Market baskets, watched file feeds and counted changes on small made-up rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from martkit.operators import merge
from martkit.plans import commerce as C
from martkit.streaming import deliveries


def test_baskets_equal_a_plain_count_of_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["o1", "o2", "o3", "o4", "o5", None]), rng.choice(["B", "a", "é", "Z9", None])) for _ in range(40)] + [("o9", "a")]
    baskets = {o: {p for x, p in rows if x == o and p} for o, p in rows if o and p}
    each = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = C.products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()
    assert {tuple(r) for r in found} == {(a, b, n, each[a], each[b], n * len(baskets) / (each[a] * each[b])) for (a, b), n in pairs.items()}


def test_changes_are_counted_with_nulls_in_their_places(spark):
    kind = "id int, part string, a string, b string"
    old = spark.createDataFrame([(1, "x", None, "v"), (1, None, "s", "s"), (2, "x", "t", None)], kind)
    new = spark.createDataFrame([(1, "x", "v", None), (1, None, "s", "s"), (2, "x", "t", None), (3, None, None, None)], kind)
    before, after = (merge.row_digests(rows, ["id", "part"]) for rows in (old, new))
    assert tuple(merge.count_changes(before, after, ["id", "part"]).first()) == (4, 1, 1)
    assert tuple(merge.count_changes(None, after, ["id", "part"]).first()) == (4, 4, 0)


def test_overdue_files_are_reported_and_corrected_across_a_restart(spark, tmp_path):
    kind = "entity string, _file string, _arrived_at timestamp_ntz"
    span = ["a", "b"], dt.date(2023, 1, 1), dt.date(2023, 1, 4)

    def run(rows):
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{tmp_path}/files")
        deliveries.start_watch(spark.readStream.schema(kind).parquet(f"{tmp_path}/files"), *span, f"{tmp_path}/log", f"{tmp_path}/chk").awaitTermination()
        told = deliveries.read_batches(spark, f"{tmp_path}/log").collect()
        return {(r.entity, r.day.day, r.status) for r in told if r["_batch"] == max(x["_batch"] for x in told)}

    def row(entity, day, *arrived):
        return entity, f"landing/{entity}/2023/{day}/f.csv", dt.datetime(2023, 1, *arrived)

    first = [row("a", "01/01", 2, 5), row("a", "01/01", 2, 5), row("a", "01/02", 3, 4), row("b", "13/40", 3, 6), ("b", "nowhere", dt.datetime(2023, 1, 3, 1))]
    assert run(first) == {("a", 1, "on_time"), ("a", 2, "on_time"), ("b", 1, "missing"), ("b", 2, "missing")}
    second = [row("b", "01/01", 3, 7, 30, 59), row("a", "01/02", 5, 4), row("a", "01/03", 4, 5, 0, 1)]
    assert run(second) == {("b", 1, "late"), ("a", 3, "late"), ("b", 3, "missing")}
    report = {(r.entity, r.day.day): (r.status, r.minutes_late) for r in deliveries.delivery_report(spark, f"{tmp_path}/log", *span).collect()}
    assert report == {("a", 1): ("on_time", None), ("a", 2): ("on_time", None), ("a", 3): ("late", 0), ("a", 4): ("missing", None),
                      ("b", 1): ("late", 1590), ("b", 2): ("missing", None), ("b", 3): ("missing", None), ("b", 4): ("missing", None)}
