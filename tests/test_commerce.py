"""Order, customer and product jobs against independent references."""

import os

import duckdb
import pytest

from martkit.jobs import commerce as jobs
from martkit.plans import commerce as C
from martkit.sources import landed as L
from tests import bruteforce
from tests.compare import assert_same_rows

SCALES = ["sf0.01", "odd"]


def _ties(entity):
    """Remaining ties go to the greatest whole row (fields in file order, then _file), NULL lowest."""
    return ", ".join(f"{f.name} DESC NULLS LAST" for f in L.ENTITIES[entity]) + ", _file DESC"


def _con(folder):
    con = duckdb.connect()
    for e in ("orders", "order_items", "products", "customers", "suppliers", "stores"):
        frame = bruteforce.accepted_frame(folder, e)
        cols = []
        for f in L.ENTITIES[e]:
            if f.kind == "decimal":
                frame[f.name] = frame[f.name].map(lambda v: None if v is None else str(v)).astype(object)
                cols.append(f"CAST({f.name} AS DECIMAL({f.precision},{f.scale})) AS {f.name}")
            else:
                cols.append(f.name)
        con.register(f"acc_{e}_df", frame)
        con.execute(f"CREATE TABLE acc_{e} AS SELECT {', '.join(cols)}, _file, _arrived_at FROM acc_{e}_df")
    con.execute("CREATE TABLE store_profiles AS SELECT * FROM read_parquet(?)",
                [os.path.join(folder, "store_profiles.parquet")])
    con.execute(f"""CREATE VIEW cur_orders AS SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, _file DESC,
                                     {_ties("orders")}) rn
        FROM acc_orders WHERE order_id IS NOT NULL) WHERE rn = 1""")
    con.execute(f"""CREATE VIEW lines_all AS SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _file DESC, {_ties("order_items")}) rn
        FROM acc_order_items WHERE order_item_id IS NOT NULL) WHERE rn = 1""")
    con.execute(f"""CREATE VIEW lines AS SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY _file DESC, {_ties("order_items")}) rn
        FROM acc_order_items WHERE order_item_id IS NOT NULL AND created_at IS NOT NULL) WHERE rn = 1""")
    for e, k in (("products", "product_id"), ("suppliers", "supplier_id"), ("customers", "customer_id")):
        con.execute(f"""CREATE VIEW cur_{e} AS SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY updated_at DESC NULLS LAST, _file DESC,
                                         {_ties(e)}) rn
            FROM acc_{e} WHERE {k} IS NOT NULL) WHERE rn = 1""")
    return con


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _con(folder)


def _check(con, df, sql, drop=()):
    cur = con.execute(sql)
    assert_same_rows(df, [d[0] for d in cur.description], cur.fetchall(), drop=drop)


def test_upsert_orders(spark, case):
    folder, con = case
    _check(con, jobs.upsert_orders(spark, folder), f"SELECT {', '.join(C.ORDER_FIELDS)} FROM cur_orders")


def test_order_revenue(spark, case):
    folder, con = case
    _check(con, jobs.order_revenue_by_store_month(spark, folder), """
        SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
          count(*) FILTER (WHERE lower(trim(order_status)) IN ('cancelled','returned')) AS cancelled,
          CAST(coalesce(sum(total_amount) FILTER (WHERE lower(trim(order_status)) NOT IN ('cancelled','returned')
               OR order_status IS NULL), 0) AS DECIMAL(28,2)) AS revenue
        FROM cur_orders WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""")


def test_customer_lifetime_value(spark, case):
    folder, con = case
    _check(con, jobs.customer_lifetime_value(spark, folder), """
        SELECT customer_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
          min(order_date) AS first_order, max(order_date) AS last_order,
          avg(total_amount::DOUBLE) AS avg_order_value
        FROM cur_orders WHERE customer_id IS NOT NULL
          AND (order_status IS NULL OR lower(trim(order_status)) NOT IN ('cancelled','returned'))
        GROUP BY 1""")


def test_approx_distinct_customers_within_error(spark, case):
    folder, con = case
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute("""
        SELECT store_id, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id), count(*)
        FROM cur_orders WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r["store_id"], r["month"]): (r["customers"], r["orders"])
           for r in jobs.approx_distinct_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (c, n) in exact.items():
        assert got[k][1] == n
        assert abs(got[k][0] - c) <= 0.05 * c


def test_category_revenue(spark, case):
    folder, con = case
    _check(con, jobs.category_revenue_by_month(spark, folder), """
        SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS month, p.category, p.subcategory,
          count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS revenue
        FROM lines l LEFT JOIN cur_products p ON l.product_id = p.product_id GROUP BY 1, 2, 3""")


def test_supplier_revenue(spark, case):
    folder, con = case
    _check(con, jobs.supplier_revenue(spark, folder), """
        SELECT p.supplier_id, max(s.supplier_name) AS supplier_name, count(DISTINCT l.product_id) AS products,
          count(*) AS lines, CAST(sum(l.line_total) AS DECIMAL(28,2)) AS revenue
        FROM lines l LEFT JOIN cur_products p ON l.product_id = p.product_id
        LEFT JOIN cur_suppliers s ON p.supplier_id = s.supplier_id GROUP BY 1""")


def test_order_total_reconciliation(spark, case):
    folder, con = case
    _check(con, jobs.order_total_reconciliation(spark, folder), """
        WITH t AS (SELECT order_id, count(*) n, sum(line_total) items_total FROM lines_all GROUP BY 1),
        j AS (SELECT o.order_id, o.total_amount, CAST(t.items_total AS DECIMAL(28,2)) items_total, o.discount_amount,
                     o.tax_amount, t.n,
                     o.total_amount IS NULL OR o.discount_amount IS NULL OR o.tax_amount IS NULL
                       OR t.items_total IS NULL AS incomplete,
                     t.items_total - o.discount_amount + o.tax_amount AS expected
              FROM cur_orders o LEFT JOIN t USING (order_id))
        SELECT order_id, total_amount, items_total, discount_amount, tax_amount,
          CASE WHEN NOT incomplete THEN CAST(total_amount - expected AS DECIMAL(38,2)) END AS difference,
          CASE WHEN n IS NULL THEN 'no_items' WHEN incomplete THEN 'incomplete' ELSE 'mismatch' END AS reason
        FROM j WHERE n IS NULL OR incomplete OR total_amount <> expected""")


def test_orphan_order_items(spark, case):
    folder, con = case
    _check(con, jobs.orphan_order_items(spark, folder), """
        SELECT i.order_item_id, i.order_id, i.product_id,
          i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM acc_orders WHERE order_id IS NOT NULL) AS missing_order,
          i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM acc_products WHERE product_id IS NOT NULL) AS missing_product
        FROM acc_order_items i
        WHERE (i.order_id IS NOT NULL AND i.order_id NOT IN (SELECT order_id FROM acc_orders WHERE order_id IS NOT NULL))
           OR (i.product_id IS NOT NULL AND i.product_id NOT IN (SELECT product_id FROM acc_products WHERE product_id IS NOT NULL))""")


def test_scd1_customers(spark, case):
    folder, con = case
    _check(con, jobs.scd1_customers(spark, folder), f"SELECT {', '.join(C.CUSTOMER_FIELDS)} FROM cur_customers")


def test_new_customer_keys(spark, case):
    folder, con = case
    _check(con, jobs.new_customer_keys(spark, folder), """
        WITH a AS (SELECT customer_id FROM (SELECT customer_id FROM acc_customers
                   WHERE customer_id IS NOT NULL AND _arrived_at < TIMESTAMP '2023-07-01'))
        SELECT customer_id, created_at, updated_at FROM cur_customers WHERE customer_id NOT IN (SELECT customer_id FROM a)""")


def test_store_profile_mismatches(spark, case):
    folder, con = case
    _check(con, jobs.store_profile_mismatches(spark, folder), """
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC NULLS LAST, _arrived_at DESC) rn
            FROM acc_stores WHERE store_id IS NOT NULL) WHERE rn = 1),
        rec AS (SELECT TRY_CAST(store_id AS BIGINT) AS store,
                  CASE store_type WHEN 'Supercenter' THEN 'A' WHEN 'Standard' THEN 'B' WHEN 'Neighborhood' THEN 'C' END AS record_type,
                  square_footage AS record_size FROM cur WHERE regexp_full_match(store_id, '-?[0-9]+')),
        prof AS (SELECT store, upper(trim(type)) AS profile_type, size AS profile_size FROM store_profiles WHERE store IS NOT NULL),
        j AS (SELECT coalesce(p.store, r.store) AS store, p.profile_type, r.record_type, p.profile_size, r.record_size,
                 CASE WHEN p.store IS NULL THEN 'no_profile' WHEN r.store IS NULL THEN 'no_record'
                      WHEN p.profile_type IS DISTINCT FROM r.record_type THEN 'type'
                      WHEN p.profile_size IS DISTINCT FROM r.record_size THEN 'size' END AS reason
              FROM prof p FULL OUTER JOIN rec r ON p.store = r.store)
        SELECT * FROM j WHERE reason IS NOT NULL""")


@pytest.mark.parametrize("entity,key,tracked", [
    ("customers", "customer_id", C.CUSTOMER_TRACKED),
    ("stores", "store_id", C.STORE_TRACKED),
    ("products", "product_id", C.PRODUCT_TRACKED)])
def test_type2_history_equals_batch_by_batch_merges(spark, case, entity, key, tracked):
    folder, _ = case
    frame = bruteforce.accepted_frame(folder, entity)
    expected = bruteforce.scd2_sequential(frame, key, tracked)
    cols = [key, *tracked, "valid_from", "valid_to", "is_current", "created_at", "updated_at"]
    got = C.type2_history(jobs.accepted(spark, folder, entity), key, tracked)
    assert_same_rows(got.select(*cols), cols, [tuple(h[c] for c in cols) for h in expected])
    # laws: one current row per key, contiguous intervals
    assert got.groupBy(key).agg({"is_current": "count"}).count() == got.where("is_current").count()


def test_scd2_resume_equals_single_run(spark, case):
    folder, _ = case
    one = jobs._customer_history(spark, folder)
    resumed = jobs.scd2_customers(spark, folder)
    cols = one.columns
    assert_same_rows(resumed.select(*cols), cols, [tuple(r) for r in one.collect()])


def test_customer_row_hashes(spark, case):
    import hashlib
    folder, con = case
    rows = con.execute(f"SELECT {', '.join(C.CUSTOMER_FIELDS[:10])}, updated_at FROM acc_customers").fetchall()

    def md5(s):
        return hashlib.md5(s.encode("utf-8")).hexdigest()

    expected = []
    for r in rows:
        ch = md5("||".join("" if v is None else str(v) for v in r[:10]))
        ts = "_null_" if r[10] is None else r[10].strftime("%Y-%m-%d %H:%M:%S.%f")
        key = md5(("_null_" if r[0] is None else r[0]) + "-" + ts)
        expected.append((r[0], r[10], ch, key))
    assert_same_rows(jobs.customer_row_hashes(spark, folder), ["customer_id", "updated_at", "change_hash", "row_key"],
                     expected)


def test_changed_customer_keys(spark, case):
    folder, con = case
    hash_cols = " || '||' || ".join(f"coalesce({c}, '')" for c in C.CUSTOMER_FIELDS[:10])
    diff = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in C.CUSTOMER_TRACKED)
    _check(con, jobs.changed_customer_keys(spark, folder), f"""
        WITH a AS (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _file DESC,
                                         {_ties("customers")}) rn
            FROM acc_customers WHERE customer_id IS NOT NULL AND _arrived_at < TIMESTAMP '2023-07-01') WHERE rn = 1),
        b AS (SELECT * FROM cur_customers)
        SELECT customer_id, md5(a_h) AS old_hash, md5(b_h) AS new_hash, changed_columns FROM (
          SELECT a.customer_id, {hash_cols.replace('coalesce(', 'coalesce(a.')} AS a_h,
                 {hash_cols.replace('coalesce(', 'coalesce(b.')} AS b_h,
                 concat_ws(',', {diff}) AS changed_columns
          FROM a JOIN b USING (customer_id)) WHERE a_h <> b_h""")


def test_scd1_merge_products(spark, case):
    folder, con = case
    fields = ", ".join(C.PRODUCT_FIELDS)

    def latest(cond):
        return f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                   ORDER BY updated_at DESC NULLS LAST, _file DESC, {_ties("products")}) rn
                   FROM acc_products WHERE product_id IS NOT NULL AND {cond}) WHERE rn = 1"""
    sets = ", ".join(f"CASE WHEN s.product_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in C.PRODUCT_FIELDS[1:])
    _check(con, jobs.scd1_merge_products(spark, folder), f"""
        WITH t AS ({latest("_arrived_at < TIMESTAMP '2023-07-01'")}), s AS ({latest("_arrived_at >= TIMESTAMP '2023-07-01'")})
        SELECT coalesce(t.product_id, s.product_id) AS product_id, {sets},
          CASE WHEN t.product_id IS NOT NULL THEN TIMESTAMP '2024-01-01' ELSE TIMESTAMP '2024-02-01' END AS dw_created_at,
          CASE WHEN s.product_id IS NOT NULL THEN TIMESTAMP '2024-02-01' ELSE TIMESTAMP '2024-01-01' END AS dw_updated_at
        FROM t FULL OUTER JOIN s ON t.product_id = s.product_id""")


def _open(t):
    """The open end as NULL, since pandas cannot hold 9999-12-31."""
    return None if t.year == 9999 else t


def _history(folder, entity, key, tracked):
    frame = bruteforce.accepted_frame(folder, entity)
    return bruteforce.scd2_sequential(frame, key, tracked)


def test_customers_as_of_and_current(spark, case):
    import datetime as dt
    folder, _ = case
    h = _history(folder, "customers", "customer_id", C.CUSTOMER_TRACKED)
    t = dt.datetime(2023, 7, 1)
    cols = ["customer_id", *C.CUSTOMER_TRACKED, "valid_from", "valid_to"]
    assert_same_rows(jobs.customers_as_of(spark, folder), cols,
                     [tuple(v[c] for c in cols) for v in h if v["valid_from"] <= t < v["valid_to"]])
    cols = ["customer_id", *C.CUSTOMER_TRACKED, "valid_from"]
    assert_same_rows(jobs.current_customer_versions(spark, folder), cols,
                     [tuple(v[c] for c in cols) for v in h if v["is_current"]])


def test_order_line_price_check(spark, case):
    folder, con = case
    h = _history(folder, "products", "product_id", C.PRODUCT_TRACKED)
    import pandas as pd
    con.register("price_hist", pd.DataFrame([(v["product_id"], None if v["unit_price"] is None else str(v["unit_price"]), v["valid_from"], _open(v["valid_to"]))
                                              for v in h], columns=["product_id", "list_price", "vf", "vt"]))
    _check(con, jobs.order_line_price_check(spark, folder), """
        SELECT l.order_item_id, l.product_id, l.created_at, l.unit_price, CAST(h.list_price AS DECIMAL(18,2)) AS list_price,
               CAST(l.unit_price - CAST(h.list_price AS DECIMAL(18,2)) AS DECIMAL(19,2)) AS price_gap
        FROM lines l LEFT JOIN price_hist h ON l.product_id = h.product_id AND h.vf <= l.created_at AND (h.vt IS NULL OR l.created_at < h.vt)""")


def test_build_order_fact(spark, case):
    folder, con = case
    h = _history(folder, "customers", "customer_id", C.CUSTOMER_TRACKED)
    import pandas as pd
    con.register("cust_hist", pd.DataFrame([(v["customer_id"], v["valid_from"], _open(v["valid_to"])) for v in h],
                                           columns=["customer_id", "vf", "vt"]))
    _check(con, jobs.build_order_fact(spark, folder), """
        SELECT l.order_item_id, l.order_id, o.customer_id, o.store_id, l.product_id, o.order_date,
          CASE WHEN o.order_date >= DATE '2020-01-01' AND o.order_date < DATE '2030-12-31' THEN o.order_date END AS date_key,
          h.vf AS customer_valid_from, o.order_status, l.quantity, l.line_total
        FROM lines_all l LEFT JOIN cur_orders o ON l.order_id = o.order_id
        LEFT JOIN cust_hist h ON o.customer_id = h.customer_id AND h.vf <= o.order_timestamp AND (h.vt IS NULL OR o.order_timestamp < h.vt)""")


def test_ingest_status(spark, case):
    from martkit.jobs import ingest
    folder, _ = case
    counts = {}
    for e in L.ENTITIES:
        import pyarrow.parquet as pq
        for r in pq.read_table(f"{folder}/landed_{e}.parquet").to_pylist():
            vals, bad = bruteforce.convert_row(e, r)
            c = counts.setdefault(r["_file"], [e, r["_arrived_at"], 0, 0])
            c[2 if bad is None else 3] += 1
    import datetime as dt
    cut = dt.datetime(2023, 7, 1)
    expected = [(p, e, a, "loaded" if a <= cut else "pending", ok if a <= cut else 0, bad if a <= cut else 0)
                for p, (e, a, ok, bad) in counts.items()]
    assert_same_rows(ingest.ingest_status(spark, folder),
                     ["path", "entity", "arrived_at", "status", "rows_loaded", "rows_rejected"], expected)


def test_order_status_by_month(spark, case):
    folder, con = case
    _check(con, jobs.order_status_by_month(spark, folder), """
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, lower(trim(order_status)) AS status,
          count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
          avg(total_amount::DOUBLE) AS avg_order_value
        FROM cur_orders WHERE order_date IS NOT NULL GROUP BY 1, 2""")


def test_customer_attribute_changes(spark, case):
    folder, _ = case
    h = _history(folder, "customers", "customer_id", C.CUSTOMER_TRACKED)
    by_key = {}
    for v in sorted(h, key=lambda v: (v["customer_id"], v["valid_from"])):
        by_key.setdefault(v["customer_id"], []).append(v)
    expected = []
    for c in C.CUSTOMER_TRACKED:
        per_key = [sum(1 for a, b in zip(vs, vs[1:]) if a[c] != b[c]) for vs in by_key.values()]
        expected.append((c, sum(per_key), sum(1 for n in per_key if n > 0)))
    assert_same_rows(jobs.customer_attribute_changes(spark, folder), ["column_name", "changes", "keys_changed"],
                     expected)
