-- The fact after creating it from rows loaded before 2023-07-01 (at 2024-01-01) and one
-- incremental run over all rows (at 2024-02-01) that appends rows dated after the stored maximum.
WITH early AS (SELECT * FROM dept_sales_weekly WHERE _loaded_at < TIMESTAMP '2023-07-01 00:00:00'),
mark AS (SELECT coalesce(max(date), DATE '1900-01-01') AS m FROM early),
rows AS (
  SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS created_at FROM early
  UNION ALL
  SELECT d.*, TIMESTAMP '2024-02-01 00:00:00' FROM dept_sales_weekly d, mark WHERE d.date > mark.m
)
SELECT s.store, s.dept, s.date,
         CASE WHEN s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31' THEN s.date END AS date_key,
         s.weekly_sales, s.isholiday, i.temperature, i.fuel_price, i.markdown1, i.markdown2, i.markdown3,
         i.markdown4, i.markdown5, i.cpi, i.unemployment, s.created_at
FROM rows s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
