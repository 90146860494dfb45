-- Store-week sales in weeks with and without markdowns.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), w AS (
  SELECT store, date, sum(weekly_sales) AS store_week_sales,
         bool_or(markdown1 IS NOT NULL OR markdown2 IS NOT NULL OR markdown3 IS NOT NULL
                 OR markdown4 IS NOT NULL OR markdown5 IS NOT NULL) AS has_markdown
  FROM fact WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY store, date
)
SELECT has_markdown, count(*) AS store_weeks, CAST(sum(store_week_sales) AS DECIMAL(38,2)) AS total_sales,
       avg(store_week_sales::DOUBLE) AS avg_store_week_sales
FROM w GROUP BY has_markdown
