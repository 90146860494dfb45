-- Per store, the sales weeks without an indicator row.
WITH w AS (
  SELECT DISTINCT store, date FROM dept_sales_weekly WHERE store IS NOT NULL AND date IS NOT NULL
), g AS (
  SELECT w.store, w.date, NOT EXISTS (SELECT 1 FROM store_indicators i WHERE i.store = w.store AND i.date = w.date) AS gap
  FROM w
)
SELECT store, count(*) AS sales_weeks, count(*) FILTER (WHERE gap) AS gap_weeks,
       min(date) FILTER (WHERE gap) AS first_gap, max(date) FILTER (WHERE gap) AS last_gap
FROM g GROUP BY store HAVING count(*) FILTER (WHERE gap) > 0
