-- Average and total weekly sales per holiday flag over the sales fact.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
)
SELECT isholiday, avg(weekly_sales::DOUBLE) AS avg_weekly_sales,
       CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales, count(*) AS rows
FROM fact GROUP BY isholiday
