-- Offending values of every failing data test.
WITH pairs AS (SELECT DISTINCT store, dept FROM dept_sales_weekly),
dim_store AS (
  SELECT d.store AS store_id, d.dept AS dept_id FROM pairs d LEFT JOIN store_profiles p ON d.store = p.store
),
fact AS (SELECT s.store, s.dept, s.date FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date),
nn AS (
  SELECT p || 'dept_sales_weekly' AS t, 'store' AS c, (SELECT count(*) FROM dept_sales_weekly WHERE store IS NULL) AS f FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'dept_sales_weekly', 'dept', (SELECT count(*) FROM dept_sales_weekly WHERE dept IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'dept_sales_weekly', 'date', (SELECT count(*) FROM dept_sales_weekly WHERE date IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_profiles', 'store', (SELECT count(*) FROM store_profiles WHERE store IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_indicators', 'store', (SELECT count(*) FROM store_indicators WHERE store IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_indicators', 'date', (SELECT count(*) FROM store_indicators WHERE date IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT 'dim_store', 'store_id', (SELECT count(*) FROM dim_store WHERE store_id IS NULL)
  UNION ALL SELECT 'dim_store', 'dept_id', (SELECT count(*) FROM dim_store WHERE dept_id IS NULL)
  UNION ALL SELECT 'sales_fact', 'store', (SELECT count(*) FROM fact WHERE store IS NULL)
  UNION ALL SELECT 'sales_fact', 'dept', (SELECT count(*) FROM fact WHERE dept IS NULL)
  UNION ALL SELECT 'sales_fact', 'date', (SELECT count(*) FROM fact WHERE date IS NULL)
)
SELECT 'not_null_' || t || '_' || c AS test_name, CAST(NULL AS VARCHAR) AS value, CAST(f AS BIGINT) AS rows FROM nn WHERE f > 0
UNION ALL
SELECT 'unique_' || p || 'store_profiles_store', CAST(store AS VARCHAR), count(*)
FROM store_profiles, (VALUES (''), ('stg_')) v(p) WHERE store IS NOT NULL GROUP BY p, store HAVING count(*) > 1
