"""Sales decomposition, markdown effect, margins, date order and the refreshed fact against plain versions."""

import datetime as dt
import os
import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from martkit.jobs import commerce, ingest, mart
from martkit.sources import tables
from tests.compare import assert_same_rows, sql_rows

FACT_SQL = """
SELECT s.store, s.dept, s.date, CASE WHEN s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31' THEN s.date END AS date_key,
       s.weekly_sales, s.isholiday, i.temperature, i.fuel_price, i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5,
       i.cpi, i.unemployment
FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
"""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_sales_split_into_trend_season_and_rest(spark, folder):
    series = defaultdict(dict)
    for r in mart.latest_sales_rows(tables.sales(spark, folder)).where("weekly_sales is not null").collect():
        series[r.store, r.dept][r.date] = float(r.weekly_sales)
    got = {(r.store, r.dept, r.date): r for r in mart.sales_decomposition(spark, folder).collect()}
    assert len(got) == sum(map(len, series.values()))
    for key in sorted(series)[::7]:
        sales, above, weeks = series[key], {}, defaultdict(list)
        for day in sales:
            weights = {d: 0.5 if abs((d - day).days) == 182 else 1 for d in sales if abs((d - day).days) <= 182}
            above[day] = sales[day] - sum(sales[d] * w for d, w in weights.items()) / sum(weights.values())
            weeks[day.isocalendar()[1]].append(above[day])
        rest = {d: v - statistics.fmean(weeks[d.isocalendar()[1]]) for d, v in above.items()}
        usual = statistics.pstdev(rest.values())
        for day, r in rest.items():
            row = got[*key, day]
            assert (row.rest, row.trend) == (pytest.approx(r, abs=1e-3), pytest.approx(sales[day] - above[day], abs=1e-3))
            assert row.is_outlier == (abs(r) > max(0.01, 3 * usual)) or abs(abs(r) - 3 * usual) < 1e-6


def test_markdown_effect_equals_least_squares_with_dummies(spark, folder):
    marked = {(r.store, r.date) for r in tables.indicators(spark, folder).collect() if any(r[f"markdown{i}"] is not None for i in range(1, 6))}
    weekly = defaultdict(float)
    for r in mart.latest_sales_rows(tables.sales(spark, folder)).where("weekly_sales is not null").collect():
        weekly[r.store, r.date] += float(r.weekly_sales)
    stores, dates = ({k: n for n, k in enumerate(sorted({key[i] for key in weekly}))} for i in (0, 1))
    design = np.zeros((len(weekly), 1 + len(stores) + len(dates)))
    for row, (store, date) in enumerate(weekly):
        design[row, [1 + stores[store], 1 + len(stores) + dates[date]]] = 1
        design[row, 0] = (store, date) in marked
    effect = np.linalg.lstsq(design, np.array(list(weekly.values())), rcond=None)[0][0]
    got = mart.markdown_effect_estimate(spark, folder).first()
    assert tuple(got) == (pytest.approx(effect, rel=1e-6), len(weekly), design[:, 0].sum())


def test_refreshed_fact_holds_all_rows(spark, folder):
    names, rows = sql_rows(folder, FACT_SQL)
    assert_same_rows(mart.full_refresh_sales_fact(spark, folder).drop("created_at"), names, rows)


def test_margin_uses_the_cost_at_the_time_of_sale(spark, folder):
    lines = commerce.C.order_lines(commerce.accepted(spark, folder, "order_items")).collect()
    latest = {r.product_id: r.category for r in commerce._latest_products(spark, folder).collect()}
    costs = defaultdict(list)
    for r in commerce.product_price_history(spark, folder).collect():
        costs[r.product_id].append(r)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in lines:
        cost = [v.cost for v in costs[r.product_id] if v.valid_from <= r.created_at < v.valid_to]
        total = expected[r.created_at.date().replace(day=1), latest.get(r.product_id)]
        total[0] += 1
        if None not in (r.quantity, r.line_total, *(cost or [None])):
            total[1:] = total[1] + 1, total[2] + r.line_total, total[3] + r.quantity * cost[0]
    got = {(r.month, r.category): [r.lines, r.costed_lines, r.revenue or 0, r.cost or 0] for r in commerce.gross_margin_by_month(spark, folder).collect()}
    assert got == dict(expected)


def test_date_order_of_landed_files(spark, folder):
    def real(a, b, year):
        try:
            return bool(dt.date(int(year), int(a), int(b)))
        except ValueError:
            return False

    expected = defaultdict(lambda: [0, 0, 0])
    for entity, fields in ingest.L.ENTITIES.items():
        names = [f.name for f in fields if f.kind in ("date", "timestamp")]
        for r in tables.landed(spark, folder, entity).select("_file", *names).collect():
            for name in names:
                found = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", (r[name] or "").strip(" ").split(" ")[0])
                if found:
                    a, b, year = found.groups()
                    expected[r._file, name] = np.add(expected[r._file, name], [1, real(a, b, year), real(b, a, year)]).tolist()
    got = {(r.path, r.field): [r.slashed, r.month_first, r.day_first] for r in ingest.landed_date_order(spark, folder).collect()}
    assert got == dict(expected)
