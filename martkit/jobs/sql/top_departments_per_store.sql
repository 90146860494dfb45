-- The three best-selling departments of each store.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), t AS (
  SELECT store, dept, sum(weekly_sales) AS total_sales FROM fact
  WHERE store IS NOT NULL AND dept IS NOT NULL GROUP BY store, dept
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY total_sales DESC NULLS LAST, dept) AS rank FROM t
)
SELECT store, CAST(rank AS INTEGER) AS rank, dept, CAST(total_sales AS DECIMAL(28,2)) AS total_sales
FROM r WHERE rank <= 3
