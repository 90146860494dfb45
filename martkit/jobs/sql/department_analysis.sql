-- Sales and share of all sales per department.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), d AS (
  SELECT dept, count(DISTINCT store) AS stores, sum(weekly_sales) AS t, avg(weekly_sales::DOUBLE) AS a
  FROM fact GROUP BY dept
)
SELECT dept, stores, CAST(t AS DECIMAL(28,2)) AS total_sales, a AS avg_weekly_sales,
       CASE WHEN sum(t) OVER () = 0 OR sum(t) OVER () IS NULL THEN 0.0
            ELSE 100.0 * t::DOUBLE / (sum(t) OVER ())::DOUBLE END AS share_pct
FROM d
