"""Compare a Spark result with rows from DuckDB, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["dept_sales_weekly", "store_profiles", "store_indicators", "landed_customers", "landed_products",
          "landed_stores", "landed_orders", "landed_order_items", "landed_suppliers"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "",
                  round(v, 4) if isinstance(v, float) else (float(v) if isinstance(v, Decimal) else v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def assert_same_rows(spark_df, names, expected, drop=()):
    got_names = [c for c in spark_df.columns if c not in drop]
    exp_names = [c for c in names if c not in drop]
    assert got_names == exp_names, (got_names, exp_names)
    gi = [spark_df.columns.index(c) for c in got_names]
    ei = [names.index(c) for c in exp_names]
    got = sorted([tuple(_norm(r[i]) for i in gi) for r in spark_df.collect()], key=_sort_key)
    exp = sorted([tuple(_norm(r[i]) for i in ei) for r in expected], key=_sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)
