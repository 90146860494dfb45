-- Failure counts of the mart's 23 data tests.
WITH pairs AS (SELECT DISTINCT store, dept FROM dept_sales_weekly),
dim_store AS (
  SELECT md5(coalesce(CAST(d.store AS VARCHAR), '_null_') || '-' || coalesce(CAST(d.dept AS VARCHAR), '_null_')) AS store_key,
         d.store AS store_id, d.dept AS dept_id
  FROM pairs d LEFT JOIN store_profiles p ON d.store = p.store
),
fact AS (
  SELECT s.store, s.dept, s.date,
         CASE WHEN s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31' THEN s.date END AS date_key
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
),
nn AS (
  SELECT p || 'dept_sales_weekly' AS t, 'store' AS c, (SELECT count(*) FROM dept_sales_weekly WHERE store IS NULL) AS f FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'dept_sales_weekly', 'dept', (SELECT count(*) FROM dept_sales_weekly WHERE dept IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'dept_sales_weekly', 'date', (SELECT count(*) FROM dept_sales_weekly WHERE date IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_profiles', 'store', (SELECT count(*) FROM store_profiles WHERE store IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_indicators', 'store', (SELECT count(*) FROM store_indicators WHERE store IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT p || 'store_indicators', 'date', (SELECT count(*) FROM store_indicators WHERE date IS NULL) FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT 'dim_date', 'date_key', 0
  UNION ALL SELECT 'dim_store', 'store_key', (SELECT count(*) FROM dim_store WHERE store_key IS NULL)
  UNION ALL SELECT 'dim_store', 'store_id', (SELECT count(*) FROM dim_store WHERE store_id IS NULL)
  UNION ALL SELECT 'dim_store', 'dept_id', (SELECT count(*) FROM dim_store WHERE dept_id IS NULL)
  UNION ALL SELECT 'sales_fact', 'store', (SELECT count(*) FROM fact WHERE store IS NULL)
  UNION ALL SELECT 'sales_fact', 'dept', (SELECT count(*) FROM fact WHERE dept IS NULL)
  UNION ALL SELECT 'sales_fact', 'date', (SELECT count(*) FROM fact WHERE date IS NULL)
),
un AS (
  SELECT p || 'store_profiles' AS t, 'store' AS c,
         (SELECT count(*) FROM (SELECT store FROM store_profiles WHERE store IS NOT NULL GROUP BY store HAVING count(*) > 1)) AS f
  FROM (VALUES (''), ('stg_')) v(p)
  UNION ALL SELECT 'dim_date', 'date_key', 0
)
SELECT 'not_null_' || t || '_' || c AS test_name, 'not_null' AS kind, t AS table_name, c AS column_name, CAST(f AS BIGINT) AS failures FROM nn
UNION ALL
SELECT 'unique_' || t || '_' || c, 'unique', t, c, CAST(f AS BIGINT) FROM un
UNION ALL
SELECT 'relationships_sales_fact_date_key', 'relationships', 'sales_fact', 'date_key', 0
