"""Jobs over the loaded order, customer, product, store and supplier files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.dates import ts_literal
from martkit.operators import history, merge, partitions, quality
from martkit.operators.tables import append_table, read_if_exists, write_table
from martkit.plans import commerce as C
from martkit.session import configure, new_work_dir
from martkit.sources import landed as L
from martkit.sources import tables

# Snapshot split: files that arrived before this time form the earlier snapshot.
SNAPSHOT_CUTOFF = dt.datetime(2023, 7, 1)
# Point in time of the as-of customer view.
AS_OF = dt.datetime(2023, 7, 1)
T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def accepted(spark: SparkSession, folder: str, entity: str, keep=("_arrived_at",)) -> DataFrame:
    """Accepted rows of one landed entity, converted to their types (not stored)."""
    configure(spark)
    return L.load(tables.landed(spark, folder, entity), entity, keep=keep)[0]


def _before(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return df.where(F.col("_arrived_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))


def _current_orders(spark, folder) -> DataFrame:
    return C.upsert_orders(None, accepted(spark, folder, "orders"))


def _latest_products(spark, folder) -> DataFrame:
    return C.latest_versions(accepted(spark, folder, "products"), "product_id", C.PRODUCT_FIELDS)


def _customer_history(spark, folder) -> DataFrame:
    return C.type2_history(accepted(spark, folder, "customers"), "customer_id", C.CUSTOMER_TRACKED)


# ---------------------------------------------------------------- orders

def merge_orders_run(spark: SparkSession, root: str, versions: DataFrame) -> DataFrame:
    """One run: merge order versions into the orders table below ``root``, stored by order month.

    Only the months in which an order is added, changed or moved are written again.
    ``month_rewritten`` marks their rows; the first run creates the table and marks none.
    """
    schema = T.StructType([*L.typed_schema("orders").fields, T.StructField("_file", T.StringType()),
                           T.StructField("order_month", T.DateType())])
    if read_if_exists(spark, f"{root}/replaced") is None:
        rows = C.upsert_orders(None, versions).withColumn("order_month", C.order_month())
        partitions.replace_partitions(rows, "order_month", None, root)
        run = None
    else:
        stored = partitions.read_partitions(spark, root, "order_month", schema).drop("run")
        repeats = read_if_exists(spark, f"{root}/repeats")
        # stored first, so that its size is known when the joins with the stored orders are planned
        fresh = write_table(C.latest_versions(versions, "order_id", C.ORDER_FIELDS), new_work_dir(spark, "new_orders"))
        changed, repeated = C.changed_orders(stored if repeats is None else C.with_later_files(stored, repeats), fresh)
        changed, repeated = write_table(changed, new_work_dir(spark, "changed_orders")), write_table(repeated, new_work_dir(spark, "repeated_orders"))
        if not repeated.isEmpty():
            append_table(repeated, f"{root}/repeats")
        months = [r[0] for r in changed.select("order_month").union(changed.where("was_stored").select("old_month")).distinct().collect()]
        kept = stored.where(partitions.is_one_of(F.col("order_month"), months)).join(changed.select("order_id"), "order_id", "left_anti")
        run = partitions.replace_partitions(kept.unionByName(changed.select(*schema.names)), "order_month", months, root)
    merged = partitions.read_partitions(spark, root, "order_month", schema)
    return merged.withColumn("month_rewritten", F.col("run").eqNullSafe(F.lit(run).cast("string"))).select(
        *C.ORDER_FIELDS, "order_month", "month_rewritten")


def orders_by_touched_month(spark: SparkSession, folder: str) -> DataFrame:
    """Merge loaded order versions into the orders table, rewriting only the months they touch.

    The first run merges the files that arrived before the cut-off, the second
    all later files into the stored table.
    """
    rows, root = accepted(spark, folder, "orders"), new_work_dir(spark, "orders")
    merge_orders_run(spark, root, _before(rows, SNAPSHOT_CUTOFF))
    out = merge_orders_run(spark, root, rows.where(F.col("_arrived_at") >= ts_literal(SNAPSHOT_CUTOFF)))
    out.select(*C.ORDER_FIELDS).createOrReplaceTempView("orders")
    return out


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge loaded order versions into the orders table in two runs: each order's latest state."""
    return orders_by_touched_month(spark, folder).select(*C.ORDER_FIELDS)


def order_revenue_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations and revenue per store and month from current orders."""
    return C.order_revenue_by_store_month(_current_orders(spark, folder))


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per month by each order's current status."""
    return C.order_status_by_month(_current_orders(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Kept orders, revenue, first and last order and average order value per customer."""
    return C.customer_lifetime_value(_current_orders(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers and exact orders per store and month."""
    return C.approx_distinct_customers(_current_orders(spark, folder))


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per product category, subcategory and month."""
    lines = C.order_lines(accepted(spark, folder, "order_items"))
    return C.category_revenue_by_month(lines, _latest_products(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are ordered together, how often, and how much more often than by chance."""
    return C.products_bought_together(C.order_lines(accepted(spark, folder, "order_items")))


def gross_margin_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per product category and month at the costs valid when each line was sold."""
    lines, products = C.order_lines(accepted(spark, folder, "order_items")), accepted(spark, folder, "products")
    costs = write_table(C.type2_history(products, "product_id", C.PRODUCT_TRACKED), new_work_dir(spark, "price_history"))
    return C.gross_margin_by_month(lines, C.latest_versions(products, "product_id", C.PRODUCT_FIELDS), costs)


def supplier_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Products, lines and revenue per supplier through order lines and products."""
    lines = C.order_lines(accepted(spark, folder, "order_items"))
    suppliers = C.latest_versions(accepted(spark, folder, "suppliers"), "supplier_id",
                                  [f.name for f in L.ENTITIES["suppliers"]])
    return C.supplier_revenue(lines, _latest_products(spark, folder), suppliers)


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total disagrees with their lines, or that have no lines."""
    lines = C.order_lines(accepted(spark, folder, "order_items"), require_time=False)
    return C.order_total_reconciliation(_current_orders(spark, folder), lines)


def order_line_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line priced against the list price valid at its time."""
    lines = C.order_lines(accepted(spark, folder, "order_items"))
    prices = C.type2_history(accepted(spark, folder, "products"), "product_id", C.PRODUCT_TRACKED)
    return C.order_line_price_check(lines, write_table(prices, new_work_dir(spark, "price_history")))


def build_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order-line fact with each line's customer version at order time."""
    lines = C.order_lines(accepted(spark, folder, "order_items"), require_time=False)
    versions = write_table(_customer_history(spark, folder), new_work_dir(spark, "customer_history"))
    fact = C.build_order_fact(lines, _current_orders(spark, folder), versions)
    return write_table(fact, new_work_dir(spark, "order_fact"), "order_fact")


def order_fact_run(spark: SparkSession, root: str, items: DataFrame, orders: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Bring the order-line fact below ``root`` up to date with all rows given, and return it.

    Only lines that newly arrived rows can change are worked out again: those with new versions, and
    those of orders that have new versions or are dated after the last loaded day. The fact
    is stored by the month that added a line; months without changes keep their files. The last loaded day is
    noted at the end, so a stopped run is simply repeated.
    """
    arrived = reduce(DataFrame.unionByName, [rows.select(F.to_date("_arrived_at").alias("day")) for rows in (items, orders)])
    newest, loaded = arrived.agg(F.max("day")).first()[0], read_if_exists(spark, f"{root}/loaded_days")
    done = None if loaded is None else loaded.agg(F.max("day")).first()[0]
    stored = None
    if done is not None:
        fact_schema = T.StructType.fromDDL(C.ORDER_FACT_SCHEMA)
        stored = partitions.read_partitions(spark, root, "inserted_month", fact_schema).drop("run")
        after = F.lit(done + dt.timedelta(days=1)).cast("timestamp_ntz")
        moved = orders.where((F.col("_arrived_at") >= after) | (F.col("order_timestamp") >= after)).select("order_id")
        lines = items.where(F.col("_arrived_at") >= after).select("order_item_id").union(
            items.join(moved, "order_id", "left_semi").select("order_item_id")).distinct()
        items = write_table(items.join(write_table(lines, new_work_dir(spark, "touched_lines")), "order_item_id", "left_semi"),
                            new_work_dir(spark, "touched_items"))
        orders = orders.join(items.select("order_id"), "order_id", "left_semi")
    rows = C.order_fact_by_day(items, orders, customer_history).withColumn("inserted_month", F.trunc("inserted_on", "month"))
    if stored is None:
        partitions.replace_partitions(rows, "inserted_month", None, root)
    else:
        changed = write_table(rows.where(F.col("changed_on") > F.lit(done)), new_work_dir(spark, "changed_lines"))
        months = [r[0] for r in changed.select("inserted_month").distinct().collect()]
        kept = stored.where(partitions.is_one_of(F.col("inserted_month"), months)).join(changed.select("order_item_id"), "order_item_id", "left_anti")
        if months:
            partitions.replace_partitions(kept.unionByName(changed.select(*stored.columns)), "inserted_month", months, root)
    if newest is not None:
        append_table(spark.createDataFrame([(newest,)], "day date"), f"{root}/loaded_days")
    return partitions.read_partitions(spark, root, "inserted_month", T.StructType.fromDDL(C.ORDER_FACT_SCHEMA)).drop("inserted_month", "run")


def order_fact_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line fact kept current by file arrival day: stored up to the cut-off, then resumed with all later days.

    Each line tells which day's load added it and which last changed it.
    """
    root, histories = new_work_dir(spark, "order_fact"), new_work_dir(spark, "customer_history")
    # both runs read the rows several times, so they are converted once and stored
    items, orders, customers = _side_by_side({e: lambda e=e: write_table(accepted(spark, folder, e), new_work_dir(spark, e))
                                              for e in ("order_items", "orders", "customers")}).values()
    for seen in (lambda rows: _before(rows, SNAPSHOT_CUTOFF), lambda rows: rows):
        versions = merge_history_run(spark, histories, seen(customers), "customer_id", C.CUSTOMER_TRACKED)
        fact = order_fact_run(spark, root, seen(items), seen(orders), versions)
    fact.createOrReplaceTempView("order_fact")
    return fact


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded order lines whose order or product is unknown."""
    return C.orphan_order_items(accepted(spark, folder, "order_items"), accepted(spark, folder, "orders"),
                                accepted(spark, folder, "products"))


# ---------------------------------------------------------------- customers

def _scd1_customers(rows: DataFrame) -> DataFrame:
    return C.latest_versions(rows, "customer_id", C.CUSTOMER_FIELDS)


def scd1_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Type 1 customer dimension: each customer's latest loaded version."""
    dim = _scd1_customers(accepted(spark, folder, "customers")).select(*C.CUSTOMER_FIELDS)
    return write_table(dim, new_work_dir(spark, "dim_customer"), "dim_customer")


def customers_watermark_run(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame | None:
    """Merge newly arrived customer rows into the dimension below ``root``; None while no rows have come.

    The greatest ``updated_at`` of the stored dimension decides what is new, so rows of days that
    are already merged may be given again.
    """
    stored = history.current_rows(spark, root)
    if stored is None and rows.isEmpty():
        return None
    merged = C.customers_by_watermark(stored, rows).withColumn(history.RUN, F.lit(history.new_run_id()))
    append_table(merged, f"{root}/current", [history.RUN])
    return history.current_rows(spark, root)


def customers_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 customer dimension fed by daily runs that take only rows newer than the dimension's greatest ``updated_at``.

    The days up to the cut-off are stored first; the later ones resume from the stored mark.
    """
    rows, root = accepted(spark, folder, "customers").where(F.col("customer_id").isNotNull()), new_work_dir(spark, "dim_customer")
    customers_watermark_run(spark, root, _before(rows, SNAPSHOT_CUTOFF))
    out = customers_watermark_run(spark, root, rows)
    if out is None:  # no customer has come yet
        out = C.customers_by_watermark(None, rows)
    out.createOrReplaceTempView("dim_customer")
    return out


def customer_row_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Change hash and row key of every loaded customer row."""
    return C.customer_row_hashes(accepted(spark, folder, "customers"))


def _snapshots(spark, folder):
    rows = accepted(spark, folder, "customers")
    return _scd1_customers(_before(rows, SNAPSHOT_CUTOFF)), _scd1_customers(rows)


def changed_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose tracked attributes changed between two snapshots, naming the columns."""
    a, b = _snapshots(spark, folder)
    return C.changed_keys(a, b, "customer_id", C.CUSTOMER_TRACKED, C.CUSTOMER_FIELDS[:10])


def new_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customers present in the later snapshot but not the earlier one."""
    a, b = _snapshots(spark, folder)
    return C.new_keys(a, b, "customer_id")


def merge_history_run(spark: SparkSession, root: str, rows: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """One run of a stored Type 2 history: merge the batches not yet merged, store, return the history.

    Only the current versions are read back; closed versions stay where they
    are, so the run costs the changed and current rows, not the whole history.
    """
    merged = C.type2_history(rows, key, tracked, existing=history.current_rows(spark, root))
    stored = history.read_history(spark, root, history.write_run(merged, root))
    return merged if stored is None else stored  # nothing is stored before the first row


def scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer history from the early files, then resume with all files."""
    rows = accepted(spark, folder, "customers")
    root = new_work_dir(spark, "customer_history")
    merge_history_run(spark, root, _before(rows, SNAPSHOT_CUTOFF), "customer_id", C.CUSTOMER_TRACKED)
    out = merge_history_run(spark, root, rows, "customer_id", C.CUSTOMER_TRACKED)
    out.createOrReplaceTempView("customer_history")
    return out


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each tracked customer attribute changed across the Type 2 history, and for how many customers."""
    return C.attribute_changes(_customer_history(spark, folder), "customer_id", C.CUSTOMER_TRACKED)


def current_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every customer from the Type 2 history."""
    h = _customer_history(spark, folder)
    return h.where("is_current").select("customer_id", *C.CUSTOMER_TRACKED, "valid_from")


def customers_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The customer version valid at ``as_of``: valid_from <= as_of < valid_to, at most one per customer."""
    h = _customer_history(spark, folder)
    t = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return h.where((F.col("valid_from") <= t) & (t < F.col("valid_to"))).select(
        "customer_id", *C.CUSTOMER_TRACKED, "valid_from", "valid_to")


def scd2_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store the Type 2 history of store records over all daily files."""
    out = merge_history_run(spark, new_work_dir(spark, "store_history"), accepted(spark, folder, "stores"),
                            "store_id", C.STORE_TRACKED)
    out.createOrReplaceTempView("store_history")
    return out


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the Type 2 history of product prices, cost and active flag over all daily files."""
    out = merge_history_run(spark, new_work_dir(spark, "product_price_history"), accepted(spark, folder, "products"),
                            "product_id", C.PRODUCT_TRACKED)
    out.createOrReplaceTempView("product_price_history")
    return out


def scd1_merge_products(spark: SparkSession, folder: str) -> DataFrame:
    """One Type 1 merge of the later product versions into the product dimension built earlier."""
    rows = accepted(spark, folder, "products")
    cut = F.lit(SNAPSHOT_CUTOFF.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    early = C.latest_versions(rows.where(F.col("_arrived_at") < cut), "product_id", C.PRODUCT_FIELDS)
    late = C.latest_versions(rows.where(F.col("_arrived_at") >= cut), "product_id", C.PRODUCT_FIELDS)
    target = write_table(early.select(*C.PRODUCT_FIELDS, ts_literal(T0).alias("dw_created_at"),
                                      ts_literal(T0).alias("dw_updated_at")), new_work_dir(spark, "dim_product"))
    merged = C.scd1_merge_dimension(target, late, "product_id", C.PRODUCT_FIELDS, T1)
    return write_table(merged, new_work_dir(spark, "dim_product"), "dim_product")


def store_profile_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Stores whose profile and current landed record disagree, or that one side lacks."""
    return C.store_profile_mismatches(tables.store_profiles(spark, folder), accepted(spark, folder, "stores"))


# The id of each table that the order run writes, and the ids that must occur in another table.
TABLE_IDS = {"raw_customers": "customer_id", "raw_products": "product_id", "raw_stores": "store_id", "raw_orders": "order_id",
             "raw_order_items": "order_item_id", "raw_suppliers": "supplier_id", "customer_history": "customer_id",
             "store_history": "store_id", "product_history": "product_id", "orders": "order_id", "order_fact": "order_item_id"}
TABLE_PARENTS = [("orders", "customer_id", "customer_history"), ("orders", "store_id", "store_history"),
                 ("order_fact", "order_id", "orders"), ("order_fact", "product_id", "product_history"),
                 ("raw_products", "supplier_id", "raw_suppliers")]


#: Entity, key and tracked fields of each stored history.
HISTORIES = {"customer_history": ("customers", "customer_id", C.CUSTOMER_TRACKED), "store_history": ("stores", "store_id", C.STORE_TRACKED),
             "product_history": ("products", "product_id", C.PRODUCT_TRACKED)}


def _key_report(made: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing, repeated and parentless ids of the tables of the order side."""
    report = [quality.key_counts(made[t], t, key, F.col("is_current") if t.endswith("_history") else None) for t, key in TABLE_IDS.items()]
    report += [quality.orphan_count(made[t], t, key, made[parent]) for t, key, parent in TABLE_PARENTS]
    return reduce(DataFrame.unionByName, report)


def _side_by_side(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run jobs that don't need each other at the same time, so that the last tasks of one leave no core idle."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return dict(zip(jobs, pool.map(lambda job: job(), jobs.values())))


def _histories_and_orders(spark: SparkSession, root: str, raw: dict[str, DataFrame], versions: DataFrame) -> dict[str, DataFrame]:
    """Merge the rows of ``raw`` into the three histories below ``root``, and order ``versions`` into the orders."""
    jobs = {name: lambda name=name, e=e, key=key, tracked=tracked: merge_history_run(spark, f"{root}/{name}", raw[e], key, tracked)
            for name, (e, key, tracked) in HISTORIES.items()}
    return _side_by_side(jobs | {"orders": lambda: merge_orders_run(spark, f"{root}/orders", versions).select(*C.ORDER_FIELDS)})


def order_mart_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole order side on empty targets; returns the report on its tables' keys.

    Loads the six landed entities (rejected rows go to quarantine), stores the three histories,
    the orders and the order-line fact, then counts rows, missing and repeated ids, and ids
    without a parent. Failed checks are reported, not raised.
    """
    configure(spark)
    raw, landed = new_work_dir(spark, "raw"), {e: tables.landed(spark, folder, e) for e in L.ENTITIES}
    # histories and orders need the arrival times: the raw tables keep them, so that no row is converted twice
    rows = _side_by_side({e: lambda e=e: L.write_load(landed[e], e, f"{raw}/raw_{e}", f"{raw}/rejected_{e}", keep=("_arrived_at",))[0]
                          for e in L.ENTITIES})
    made = {f"raw_{e}": r.drop("_arrived_at") for e, r in rows.items()} | _histories_and_orders(spark, new_work_dir(spark, "order_mart"), rows, rows["orders"])
    lines = C.order_lines(made["raw_order_items"], require_time=False)
    made["order_fact"] = write_table(C.build_order_fact(lines, made["orders"], made["customer_history"]), new_work_dir(spark, "order_fact"))
    for name, rows in made.items():
        rows.createOrReplaceTempView(name)
    return write_table(_key_report(made), new_work_dir(spark, "key_report"), "order_mart_report")


def _load_new_files(spark: SparkSession, root: str, entity: str, landed: DataFrame, load: str) -> DataFrame:
    """Append the files of ``landed`` that no earlier run loaded; returns all loaded rows with ``_arrived_at`` and ``load``.

    The list of loaded files is written last: rows of a load that it doesn't name were left by a stopped run and don't count.
    """
    listed = f"{root}/files_{entity}"
    done = read_if_exists(spark, listed)
    fresh = landed if done is None else landed.join(done.select("_file"), "_file", "left_anti")
    found = write_table(fresh.groupBy("_file").agg(F.min("_arrived_at").alias("_arrived_at")).withColumn("load", F.lit(load)),
                        new_work_dir(spark, "new_files"))
    if done is None or not found.isEmpty():
        L.write_load(fresh, entity, f"{root}/raw_{entity}/load={load}", f"{root}/rejected_{entity}/load={load}")
        append_table(found, listed)
    return spark.read.parquet(f"{root}/raw_{entity}").join(spark.read.parquet(listed), ["_file", "load"])


def order_mart_update(spark: SparkSession, root: str, run_id: str, landed: dict[str, DataFrame]) -> DataFrame:
    """One run of the stored order side below ``root``; returns its report.

    ``landed`` has all rows that have arrived so far, by entity. Only files that aren't loaded yet are converted; they go to the
    raw tables, and from there into histories, orders and order-line fact. Runs follow whole days of arrival.
    The report tells each table's rows, how many the run inserted and updated, and its failed key checks.
    """
    load = history.new_run_id()
    raw = _side_by_side({e: lambda e=e, rows=rows: _load_new_files(spark, root, e, rows, load) for e, rows in landed.items()})
    made = {f"raw_{e}": rows for e, rows in raw.items()}
    made |= _histories_and_orders(spark, root, {e: rows.drop("load") for e, rows in raw.items()}, raw["orders"].where(F.col("load") == load))
    made["order_fact"] = order_fact_run(spark, f"{root}/order_fact", raw["order_items"], raw["orders"], made["customer_history"]).drop(
        "inserted_on", "changed_on")
    runs = read_if_exists(spark, f"{root}/runs")
    last = None if runs is None else runs.agg(F.max("load")).first()[0]

    def changes(name: str, key: str) -> DataFrame:
        if name.startswith("raw_"):  # raw tables only grow
            count = made[name].agg(F.count("*").alias("total"), F.count_if(F.col("load") == load).alias("inserted"), F.lit(0).cast("bigint").alias("updated"))
        else:
            keys = [key, "valid_from"] if name in HISTORIES else [key]
            now = write_table(merge.row_digests(made[name], keys), f"{root}/digests/{load}/{name}")
            count = merge.count_changes(last and spark.read.parquet(f"{root}/digests/{last}/{name}"), now, keys)
        return count.select(F.lit(name).alias("table_name"), "*")

    counts = _side_by_side({name: lambda name=name, key=key: changes(name, key) for name, key in TABLE_IDS.items()}).values()
    failed = _key_report(made).where("measure <> 'total'").groupBy("table_name").agg(F.sum("rows").alias("failures"))
    report = reduce(DataFrame.unionByName, counts).join(failed, "table_name").unpivot(
        ["table_name"], ["total", "inserted", "updated", "failures"], "measure", "rows")
    out = write_table(report.select(F.lit(run_id).alias("run_id"), "*"), f"{root}/reports/{load}")
    append_table(spark.createDataFrame([(load,)], "load string"), f"{root}/runs")
    return out


def order_mart_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The order side on two days: built from the early files, then brought up to date with all later ones."""
    configure(spark)
    root = new_work_dir(spark, "order_mart")
    landed = {e: tables.landed(spark, folder, e) for e in L.ENTITIES}
    early = {e: _before(rows, SNAPSHOT_CUTOFF) for e, rows in landed.items()}
    return order_mart_update(spark, root, "run-1", early).unionByName(order_mart_update(spark, root, "run-2", landed))
