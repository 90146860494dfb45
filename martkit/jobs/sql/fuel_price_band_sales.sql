-- Weekly sales by 25-cent fuel price band.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
)
SELECT CAST(floor(fuel_price * 4) / 4 AS DECIMAL(5,2)) AS fuel_band, count(*) AS rows,
       CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales, avg(weekly_sales::DOUBLE) AS avg_weekly_sales
FROM fact WHERE fuel_price IS NOT NULL GROUP BY 1
