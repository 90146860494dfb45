-- Sales and sales per square foot by store size band.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), dim_store AS (
  SELECT d.store AS store_id, d.dept AS dept_id, p.type AS store_type, p.size AS store_size
  FROM (SELECT DISTINCT store, dept FROM dept_sales_weekly) d LEFT JOIN store_profiles p ON d.store = p.store
), j AS (
  SELECT CASE WHEN d.store_size IS NULL THEN 'unknown' WHEN d.store_size < 60000 THEN 'small'
              WHEN d.store_size < 150000 THEN 'medium' ELSE 'large' END AS size_band,
         d.store_id, d.store_size, f.weekly_sales
  FROM fact f JOIN dim_store d ON f.store = d.store_id AND f.dept = d.dept_id
), sq AS (
  SELECT size_band, sum(store_size) AS total_sqft
  FROM (SELECT DISTINCT size_band, store_id, store_size FROM j) GROUP BY size_band
), agg AS (
  SELECT size_band, count(DISTINCT store_id) AS stores, CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales
  FROM j GROUP BY size_band
)
SELECT a.size_band, a.stores, a.total_sales, CAST(s.total_sqft AS BIGINT) AS total_sqft,
       CASE WHEN s.total_sqft IS NULL OR s.total_sqft = 0 THEN 0.0
            ELSE a.total_sales::DOUBLE / s.total_sqft::DOUBLE END AS sales_per_sqft
FROM agg a JOIN sq s USING (size_band)
