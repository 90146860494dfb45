-- Average weekly sales and share of all sales per calendar month.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), m AS (
  SELECT CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name_long,
         avg(weekly_sales::DOUBLE) AS avg_weekly_sales, sum(weekly_sales) AS t
  FROM fact WHERE date >= DATE '2020-01-01' AND date < DATE '2030-12-31' GROUP BY 1, 2
)
SELECT month, month_name_long, avg_weekly_sales, CAST(t AS DECIMAL(28,2)) AS total_sales,
       CASE WHEN sum(t) OVER () = 0 OR sum(t) OVER () IS NULL THEN 0.0
            ELSE 100.0 * t::DOUBLE / (sum(t) OVER ())::DOUBLE END AS share_pct
FROM m
