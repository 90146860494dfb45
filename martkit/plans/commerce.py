"""Orders, order lines, customers, products and suppliers after loading.

Loaded entity rows are append-only version logs: an order lands again when its
status moves on, a customer when an address changes. These plans turn the
logs into current state (latest version per key), Type 1 and Type 2
dimensions, an order-line fact, and the order analytics built on them.
Latest versions are picked with a partial aggregate (``max`` of a struct), so a key
with very many versions is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions import parsing
from martkit.functions.keys import change_hash, surrogate_key, timestamp_text
from martkit.operators.merge import high_water_mark, latest_per_key, scd1_merge, watermark_runs
from martkit.operators.scd import batch_versions, merged_until, scd2_history
from martkit.plans.mart import CALENDAR_END, CALENDAR_START, calendar_key
from martkit.sources.landed import ENTITIES

ORDER_FIELDS = [f.name for f in ENTITIES["orders"]]
CUSTOMER_FIELDS = [f.name for f in ENTITIES["customers"]]
PRODUCT_FIELDS = [f.name for f in ENTITIES["products"]]
CUSTOMER_TRACKED = ["first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "country"]
STORE_TRACKED = ["store_name", "store_type", "manager_name", "region", "district", "square_footage", "is_active"]
PRODUCT_TRACKED = ["unit_price", "cost", "is_active"]
# The stored order-line fact; lines lie by the month in which they were added.
ORDER_FACT_SCHEMA = ("order_item_id string, order_id string, customer_id string, store_id string, product_id string, order_date date, "
                     "date_key date, customer_valid_from timestamp_ntz, order_status string, quantity bigint, line_total decimal(18,2), "
                     "inserted_on date, changed_on date, inserted_month date")
# Order states that earn no revenue.
VOID_STATUSES = ["cancelled", "returned"]
# Store formats of the landed store records and the profile letter of each.
FORMAT_LETTERS = {"Supercenter": "A", "Standard": "B", "Neighborhood": "C"}


def _with_key(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def latest_versions(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per non-NULL key, the version with the greatest ``updated_at`` (NULL lowest), then ``_file``."""
    return latest_per_key(_with_key(rows, key).select(*fields, "_file"), [key], ["updated_at", "_file"])


# ---------------------------------------------------------------- orders

def upsert_orders(target: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Merge order versions into the orders table: each order's latest state.

    The stored table and the new versions are reduced together, so applying
    versions in any order or batch split gives the same table. The stored
    table keeps ``_file`` as its tie-breaker.
    """
    rows = versions.select(*ORDER_FIELDS, "_file")
    if target is not None:
        rows = target.select(*ORDER_FIELDS, "_file").unionByName(rows)
    return latest_versions(rows, "order_id", ORDER_FIELDS)


def order_month() -> Column:
    """First day of the order's month; NULL without an order date."""
    return F.trunc("order_date", "month").alias("order_month")


def changed_orders(stored: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the latest versions of a run (``fresh``, one row per order) do to the stored orders.

    First the orders that they add or change, as they are afterwards: ``old_month`` is the month that
    holds the order so far, and ``was_stored`` tells whether any does. Then ``(order_id, updated_at, later_file)`` for
    orders that a later file repeats unchanged: their rows stay, but the later file must win ties from now on.
    The stored orders are first cut down to those in ``fresh``, so they aren't shuffled if that side is small.
    """
    def ranked(rows, name):
        return rows.select(F.col("order_id").alias(f"{name}_id"), F.struct("updated_at", "_file", F.struct(*ORDER_FIELDS).alias("row")).alias(name))

    touched = stored.join(fresh.select("order_id"), "order_id", "left_semi")
    both = ranked(fresh, "new").join(ranked(touched, "old"), F.col("new_id") == F.col("old_id"), "left").withColumn(
        "last", F.greatest("new", "old"))
    same = F.col("last.row").eqNullSafe(F.col("old.row"))
    changed = both.where(F.col("old").isNull() | ~same)
    repeated = both.where(F.col("old").isNotNull() & same & (F.col("new") > F.col("old")))
    return changed.select("last.row.*", "last._file", F.col("old").isNotNull().alias("was_stored"),
                          F.trunc("old.row.order_date", "month").alias("old_month")).withColumn("order_month", order_month()), \
        repeated.select(F.col("new_id").alias("order_id"), "new.updated_at", F.col("new._file").alias("later_file"))


def with_later_files(stored: DataFrame, repeats: DataFrame) -> DataFrame:
    """Stored orders with the last file that delivered them: ``repeats`` lists files that changed nothing else."""
    last = repeats.groupBy("order_id", "updated_at").agg(F.max("later_file").alias("later_file"))
    joined = stored.join(last.withColumnsRenamed({"order_id": "_id", "updated_at": "_at"}),
                         (F.col("order_id") == F.col("_id")) & F.col("updated_at").eqNullSafe(F.col("_at")), "left")
    return joined.withColumn("_file", F.greatest("_file", "later_file")).select(*stored.columns)


def _status() -> Column:
    return F.lower(F.trim(F.col("order_status")))


def _void() -> Column:
    return F.coalesce(_status().isin(*VOID_STATUSES), F.lit(False))


def order_revenue_by_store_month(orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    return o.groupBy("store_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(_void()).alias("cancelled"),
        F.coalesce(F.sum(F.when(~_void(), F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per month and current status (trimmed, lower case)."""
    o = orders.where(F.col("order_date").isNotNull())
    total = F.sum("total_amount")
    return o.groupBy(F.trunc("order_date", "month").alias("month"), _status().alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), total.cast("decimal(28,2)").alias("revenue"),
        F.when(F.count("total_amount") > 0, total.cast("double") / F.count("total_amount")).alias("avg_order_value"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("customer_id").isNotNull() & ~_void())
    total = F.sum("total_amount")
    return o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), total.cast("decimal(28,2)").alias("revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.when(F.count("total_amount") > 0, total.cast("double") / F.count("total_amount")).alias("avg_order_value"))


def approx_distinct_customers(orders: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct customers per store and month with an HLL sketch of 2^lg_k buckets.

    Each partition keeps a fixed-size sketch per group and sketches merge
    after the shuffle, so a store with a huge share of orders costs no more
    memory than a small one. Small groups are counted in the sketch's exact
    coupon mode; large ones have a relative standard error of about
    1 / sqrt(2^lg_k) (0.8% for the default).
    """
    o = orders.where(F.col("store_id").isNotNull() & F.col("order_date").isNotNull())
    return o.groupBy("store_id", F.trunc("order_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("orders"))


def order_lines(items: DataFrame, require_time: bool = True) -> DataFrame:
    """One row per order line: the version in the greatest ``_file``."""
    rows = _with_key(items, "order_item_id")
    if require_time:
        rows = rows.where(F.col("created_at").isNotNull())
    fields = [f.name for f in ENTITIES["order_items"]]
    return latest_per_key(rows.select(*fields, "_file"), ["order_item_id"], ["_file"])


def category_revenue_by_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per category, subcategory and month.

    Lines are summed per (month, product) first; only that reduced table is
    joined to the product dimension.
    """
    per_product = lines.groupBy(F.trunc("created_at", "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    p = products.select("product_id", "category", "subcategory")
    j = per_product.join(p, "product_id", "left")
    return j.groupBy("month", "category", "subcategory").agg(
        F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders hold both and each, and how much more than by chance.

    Pairs arise inside an order, one product at a time, so no two orders and no two tables of products
    meet. What an order holds is bounded by what one customer buys at once.
    """
    sold = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    baskets = sold.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    firsts = baskets.where(F.size("basket") > 1).select("basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    each = sold.groupBy("product_id").agg(F.count("*").alias("orders"))
    n = baskets.agg(F.count("*").alias("n")).scalar()
    for side in "ab":
        together = together.join(each.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * n.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def gross_margin_by_month(lines: DataFrame, products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category and month, each line at the product cost valid when it was sold.

    Lines without quantity, amount or known cost are counted but left out of the sums.
    """
    costs = price_history.select("product_id", "valid_from", "valid_to", F.col("cost").alias("unit_cost"))
    costed = valid_version(lines.select("product_id", "created_at", "quantity", "line_total"), "product_id", "created_at", costs, ["unit_cost"])
    full = F.col("quantity").isNotNull() & F.col("line_total").isNotNull() & F.col("unit_cost").isNotNull()
    per_product = costed.groupBy(F.trunc("created_at", "month").alias("month"), "product_id").agg(
        F.count("*").alias("lines"), F.count_if(full).alias("costed_lines"), F.sum(F.when(full, F.col("line_total"))).alias("revenue"),
        F.sum(F.when(full, (F.col("quantity") * F.col("unit_cost")).cast("decimal(28,2)"))).alias("cost"))
    total = per_product.join(products.select("product_id", "category"), "product_id", "left").groupBy("month", "category").agg(
        F.sum("lines").alias("lines"), F.sum("costed_lines").alias("costed_lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("cost").cast("decimal(38,2)").alias("cost"))
    total = total.withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,2)"))
    return total.withColumn("margin_pct", F.when(F.col("revenue") != 0, 100 * F.col("margin").cast("double") / F.col("revenue").cast("double")))


def supplier_revenue(lines: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    j = per_product.join(products.select("product_id", "supplier_id"), "product_id", "left") \
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    return j.groupBy("supplier_id").agg(
        F.max("supplier_name").alias("supplier_name"), F.count("product_id").alias("products"),
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def order_total_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose total disagrees with lines less discount plus tax, or that have no lines."""
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("line_total").alias("items_total"))
    j = orders.join(per_order, "order_id", "left")
    expected = F.col("items_total") - F.col("discount_amount") + F.col("tax_amount")
    incomplete = (F.col("total_amount").isNull() | F.col("discount_amount").isNull()
                  | F.col("tax_amount").isNull() | F.col("items_total").isNull())
    reason = (F.when(F.col("_n").isNull(), "no_items").when(incomplete, "incomplete")
              .when(F.col("total_amount") != expected, "mismatch"))
    return j.select("order_id", "total_amount", F.col("items_total").cast("decimal(28,2)").alias("items_total"),
                    "discount_amount", "tax_amount",
                    F.when(~incomplete, F.col("total_amount") - expected).cast("decimal(38,2)").alias("difference"),
                    reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_version(rows: DataFrame, key: str, at: str, history: DataFrame, take: list[str]) -> DataFrame:
    """Each row with the ``take`` columns of the history version valid at ``rows[at]``.

    An equi-join on the key with the interval test ``valid_from <= at <
    valid_to`` as a join condition; a key has few versions. Adaptive execution splits a hot
    key on the row side if ``history`` is a stored table, whose rows are shuffled for this join
    alone. Rows without a key match nothing and are spread over all tasks.
    """
    h = history.select(F.col(key).alias("_hk"), F.col("valid_from").alias("_vf"),
                       F.col("valid_to").alias("_vt"), *[F.col(c).alias(f"_h_{c}") for c in take])
    spread = F.coalesce(F.col(key), F.concat(F.lit("no key "), F.xxhash64(*rows.columns).cast("string")))
    cond = ((spread == F.col("_hk")) & F.col(key).isNotNull()
            & (F.col("_vf") <= F.col(at)) & (F.col(at) < F.col("_vt")))
    j = rows.join(h, cond, "left")
    return j.select(*rows.columns, *[F.col(f"_h_{c}").alias(c) for c in take])


def order_line_price_check(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    priced = valid_version(lines.select("order_item_id", "product_id", "created_at", "unit_price"),
                           "product_id", "created_at",
                           price_history.select("product_id", "valid_from", "valid_to",
                                                F.col("unit_price").alias("list_price")), ["list_price"])
    return priced.select("order_item_id", "product_id", "created_at", "unit_price", "list_price",
                         (F.col("unit_price") - F.col("list_price")).cast("decimal(19,2)").alias("price_gap"))


def build_order_fact(lines: DataFrame, orders: DataFrame, customer_history: DataFrame,
                     start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Order-line fact: line, its order, calendar key and the customer version valid at order time."""
    o = orders.select("order_id", "customer_id", "store_id", "order_date", "order_timestamp", "order_status")
    j = lines.select("order_item_id", "order_id", "product_id", "quantity", "line_total").join(o, "order_id", "left")
    h = customer_history.select("customer_id", "valid_from", "valid_to",
                                F.col("valid_from").alias("customer_valid_from"))
    j = valid_version(j, "customer_id", "order_timestamp", h, ["customer_valid_from"])
    return j.select("order_item_id", "order_id", "customer_id", "store_id", "product_id", "order_date",
                    calendar_key(F.col("order_date"), start, end).alias("date_key"), "customer_valid_from",
                    "order_status", "quantity", "line_total")


def states_by_day(rows: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """The versions that were a key's latest at the end of some day: ``fields`` with the days ``since`` and ``until``.

    A version arrives on the day of its file and stays the latest until one with a greater ``order``
    arrives; ``until`` is that day, or NULL. Versions are thinned out to one for each day before the shuffle.
    """
    ranked = _with_key(rows, key).select(key, F.to_date("_arrived_at").alias("since"), F.struct(*order).alias("rank"), F.struct(*fields).alias("state"))
    daily = ranked.groupBy(key, "since").agg(F.max(F.struct("rank", "state")).alias("v"))
    by_day = Window.partitionBy(key).orderBy("since")
    best = F.max("v.rank").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    latest = daily.withColumn("best", best).where(F.col("best").isNull() | (F.col("v.rank") > F.col("best")))
    return latest.select(key, "v.state.*", "since", F.lead("since").over(by_day).alias("until"), F.col("best").isNull().alias("is_first"))


def order_fact_by_day(items: DataFrame, orders: DataFrame, customer_history: DataFrame,
                      start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The order-line fact with the day that added each line (``inserted_on``) and the last that changed it (``changed_on``).

    Equals building the fact after every day and comparing: each line's life is cut into spans in which
    neither the line nor its order has a new version, and neighbouring spans are compared. Within a
    span only the customer version can still change, for orders dated after their arrival.
    """
    lines = states_by_day(items, "order_item_id", ["_file"], ["order_id", "product_id", "quantity", "line_total"]).drop("is_first")
    fields = ["customer_id", "store_id", "order_date", "order_timestamp", "order_status"]
    heads = states_by_day(orders, "order_id", ["updated_at", "_file"], fields)
    known = F.struct(*fields, "since", "until")
    # an order's lines may come first: until its own first day they have no order
    unknown = F.struct(*[F.lit(None).cast(heads.schema[f].dataType).alias(f) for f in fields],
                       F.lit("0001-01-01").cast("date").alias("since"), F.col("since").alias("until"))
    heads = heads.select(F.col("order_id").alias("head_id"), F.inline(F.when(F.col("is_first"), F.array(unknown, known)).otherwise(F.array(known)))) \
        .withColumnsRenamed({"since": "head_since", "until": "head_until"})
    never = F.lit(dt.date(9999, 12, 31))
    spans = lines.join(heads, (F.col("order_id") == F.col("head_id")) & (F.col("head_since") < F.coalesce("until", never))
                       & (F.col("since") < F.coalesce("head_until", never)), "left").withColumns({
                           "since": F.greatest("since", "head_since"), "until": F.least("until", "head_until")})

    def known_by(day):
        """The order's time, or the end of the day if that comes first: later customer versions weren't there yet."""
        last = F.date_add(day, 1).cast("timestamp_ntz") - F.expr("interval '0.000001' second")
        return F.when(F.col("order_timestamp").isNotNull(), F.least("order_timestamp", last))

    spans = spans.withColumns({"first_at": known_by(F.col("since")), "last_at": known_by(F.date_sub("until", 1))})
    for at, name in (("first_at", "first_version"), ("last_at", "customer_valid_from")):
        versions = customer_history.select("customer_id", "valid_from", "valid_to", F.col("valid_from").alias(name))
        spans = valid_version(spans, "customer_id", at, versions, [name])
    plain = ["order_id", "customer_id", "store_id", "product_id", "order_date", "order_status", "quantity", "line_total"]
    before = F.lag(F.struct(*plain, "customer_valid_from")).over(Window.partitionBy("order_item_id").orderBy("since"))
    moved = ~F.col("first_version").eqNullSafe(F.col("customer_valid_from"))
    changed = F.when(moved, F.to_date("customer_valid_from")).when(
        before.isNull() | ~before.eqNullSafe(F.struct(*plain, F.col("first_version").alias("customer_valid_from"))), F.col("since"))
    last = spans.withColumn("changed", changed).groupBy("order_item_id").agg(
        F.max(F.struct("since", *plain, "customer_valid_from")).alias("v"), F.min("since").alias("inserted_on"), F.max("changed").alias("changed_on"))
    return last.select("order_item_id", "v.*", "inserted_on", "changed_on").select(
        "order_item_id", "order_id", "customer_id", "store_id", "product_id", "order_date", calendar_key(F.col("order_date"), start, end).alias("date_key"),
        "customer_valid_from", "order_status", "quantity", "line_total", "inserted_on", "changed_on")


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Loaded lines whose order or product is unknown (NULL ids are never missing)."""
    known_o = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("_o", F.lit(True))
    known_p = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_p", F.lit(True))
    j = items.select("order_item_id", "order_id", "product_id") \
        .join(known_o, "order_id", "left").join(known_p, "product_id", "left")
    missing_o = F.col("order_id").isNotNull() & F.col("_o").isNull()
    missing_p = F.col("product_id").isNotNull() & F.col("_p").isNull()
    return j.select("order_item_id", "order_id", "product_id", missing_o.alias("missing_order"),
                    missing_p.alias("missing_product")).where(F.col("missing_order") | F.col("missing_product"))


# ---------------------------------------------------------------- customers and other dimensions

def customer_row_hashes(customers: DataFrame) -> DataFrame:
    """Change hash of the customer attributes and the row key of every loaded customer row."""
    return customers.select(
        "customer_id", "updated_at", change_hash(*CUSTOMER_FIELDS[:10]).alias("change_hash"),
        surrogate_key("customer_id", timestamp_text("updated_at")).alias("row_key"))


def changed_keys(old: DataFrame, new: DataFrame, key: str, tracked: list[str], hash_cols: list[str]) -> DataFrame:
    """Keys in both snapshots whose change hash differs, naming the differing columns."""
    a = old.select(key, change_hash(*hash_cols).alias("old_hash"), F.struct(*tracked).alias("_a"))
    b = new.select(key, change_hash(*hash_cols).alias("new_hash"), F.struct(*tracked).alias("_b"))
    j = a.join(b, key).where(F.col("old_hash") != F.col("new_hash"))
    names = F.concat_ws(",", *[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in tracked])
    return j.select(key, "old_hash", "new_hash", names.alias("changed_columns"))


def new_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    return new.join(old.select(key), key, "left_anti").select(key, "created_at", "updated_at")


def type2_history(rows: DataFrame, key: str, tracked: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Type 2 history over daily batches of loaded versions (day of file arrival).

    Each day's versions are reduced to the latest per key; the batch time is
    the day's latest arrival. With an ``existing`` history only files that arrived
    since the day of its latest change are read; the filter reaches the scan.
    """
    r, done = _with_key(rows, key), merged_until(existing)
    if done is not None:
        r = r.where(F.col("_arrived_at") >= F.lit(f"{done:%Y-%m-%d} 00:00:00").cast(r.schema["_arrived_at"].dataType))
    v = batch_versions(r.select(key, *tracked, "updated_at", "_file", "_arrived_at"), [key],
                       F.to_date("_arrived_at"), F.col("_arrived_at"), ["updated_at", "_file"])
    return scd2_history(v, [key], tracked, existing, done)


def attribute_changes(history: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Per tracked column: versions in which it changed from the key's previous version, and keys affected.

    Each version is compared with the previous one of its key in a window
    partitioned by key (a key has few versions); the counts are then summed
    per column with one row per column.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    flags = [F.when(F.lag(F.struct(*tracked)).over(w).isNotNull()
                    & ~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(1)).otherwise(F.lit(0)).alias(c)
             for c in tracked]
    per_key = history.select(key, *flags).groupBy(key).agg(*[F.sum(c).alias(c) for c in tracked])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in tracked])
    rows = per_key.select(F.inline(stacked))
    return rows.groupBy("column_name").agg(F.sum("n").cast("bigint").alias("changes"),
                                           F.count_if(F.col("n") > 0).alias("keys_changed"))


def scd1_merge_dimension(target: DataFrame | None, source: DataFrame, key: str, fields: list[str], now) -> DataFrame:
    """Type 1 merge in which a match takes every source column; audit columns dw_created_at/dw_updated_at."""
    return scd1_merge(target, source.select(*fields), [key], update_columns=[c for c in fields if c != key],
                      now=now, created_col="dw_created_at", updated_col="dw_updated_at")


def customers_by_watermark(stored: DataFrame | None, rows: DataFrame, hour: int = 6) -> DataFrame:
    """The Type 1 customer dimension after daily runs over ``rows``, each of which took only rows above the stored mark.

    A run is dated by the day on which its files arrived and starts at ``hour``. A customer that is
    taken again gets all fields of its latest taken version and keeps ``dw_created_at``.
    """
    mark = None if stored is None else high_water_mark(stored, "updated_at", dt.datetime(1900, 1, 1))
    taken = watermark_runs(_with_key(rows, "customer_id").select(*CUSTOMER_FIELDS, "_file", "_arrived_at"), ["customer_id"],
                           F.to_date("_arrived_at"), ["updated_at", "_file"], mark)

    def started(day):
        return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))

    fresh = taken.select(*CUSTOMER_FIELDS, started("first_run").alias("dw_created_at"), started("last_run").alias("dw_updated_at"),
                         F.date_format("last_run", "yyyy-MM-dd").alias("run_id"))
    if stored is None:
        return fresh
    written = F.struct("dw_updated_at", "run_id", F.struct(*CUSTOMER_FIELDS).alias("row"))
    both = stored.select(*fresh.columns).unionByName(fresh).groupBy("customer_id").agg(
        F.max(written).alias("v"), F.min("dw_created_at").alias("dw_created_at"))
    return both.select("v.row.*", "dw_created_at", "v.dw_updated_at", "v.run_id")


def store_profile_mismatches(profiles: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores whose profile and current landed record disagree on format or size, or that one side lacks."""
    cur = latest_per_key(_with_key(stores, "store_id").select("store_id", "store_type", "square_footage",
                                                               "updated_at", "_arrived_at"),
                         ["store_id"], ["updated_at", "_arrived_at"])
    letter = F.lit(None).cast("string")
    for name, code in FORMAT_LETTERS.items():
        letter = F.when(F.col("store_type") == name, F.lit(code)).otherwise(letter)
    rec = cur.select(parsing.to_integer(F.col("store_id")).alias("store"), letter.alias("record_type"),
                     F.col("square_footage").alias("record_size"), F.lit(True).alias("_r")) \
        .where(F.col("store").isNotNull())
    prof = profiles.where(F.col("store").isNotNull()).select(
        "store", F.upper(F.trim(F.col("type"))).alias("profile_type"), F.col("size").alias("profile_size"),
        F.lit(True).alias("_p"))
    j = prof.join(rec, "store", "full_outer")
    reason = (F.when(F.col("_p").isNull(), "no_profile").when(F.col("_r").isNull(), "no_record")
              .when(~F.col("profile_type").eqNullSafe(F.col("record_type")), "type")
              .when(~F.col("profile_size").eqNullSafe(F.col("record_size")), "size"))
    return j.select("store", "profile_type", "record_type", "profile_size", "record_size",
                    reason.alias("reason")).where(F.col("reason").isNotNull())
