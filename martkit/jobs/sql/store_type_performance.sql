-- Stores, total and average weekly sales per store type.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), dim_store AS (
  SELECT d.store AS store_id, d.dept AS dept_id, p.type AS store_type, p.size AS store_size
  FROM (SELECT DISTINCT store, dept FROM dept_sales_weekly) d LEFT JOIN store_profiles p ON d.store = p.store
)
SELECT d.store_type, count(DISTINCT d.store_id) AS stores,
       CAST(sum(f.weekly_sales) AS DECIMAL(28,2)) AS total_sales, avg(f.weekly_sales::DOUBLE) AS avg_weekly_sales
FROM fact f JOIN dim_store d ON f.store = d.store_id AND f.dept = d.dept_id
GROUP BY d.store_type
