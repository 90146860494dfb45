-- Store-weeks with several indicator rows and the fact rows they add.
WITH g AS (
  SELECT store, date, count(*) AS rows,
         count(DISTINCT (temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
                         cpi, unemployment, isholiday)) = 1 AS identical
  FROM store_indicators WHERE store IS NOT NULL AND date IS NOT NULL
  GROUP BY store, date HAVING count(*) > 1
), s AS (
  SELECT store, date, count(*) AS n FROM dept_sales_weekly GROUP BY store, date
)
SELECT g.store, g.date, g.rows, g.identical, CAST((g.rows - 1) * coalesce(s.n, 0) AS BIGINT) AS extra_fact_rows
FROM g LEFT JOIN s ON g.store = s.store AND g.date = s.date
