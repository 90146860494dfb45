-- Store dimension keys that the merge source repeats.
WITH src AS (
  SELECT md5(coalesce(CAST(d.store AS VARCHAR), '_null_') || '-' || coalesce(CAST(d.dept AS VARCHAR), '_null_')) AS store_key,
         d.store AS store_id, d.dept AS dept_id
  FROM (SELECT DISTINCT store, dept FROM dept_sales_weekly) d LEFT JOIN store_profiles p ON d.store = p.store
), tgt AS (
  SELECT DISTINCT md5(coalesce(CAST(store AS VARCHAR), '_null_') || '-' || coalesce(CAST(dept AS VARCHAR), '_null_')) AS store_key
  FROM dept_sales_weekly WHERE _loaded_at < TIMESTAMP '2023-07-01 00:00:00'
)
SELECT s.store_key, any_value(s.store_id) AS store_id, any_value(s.dept_id) AS dept_id, count(*) AS source_rows,
       bool_or(t.store_key IS NOT NULL) AS in_target
FROM src s LEFT JOIN tgt t ON s.store_key = t.store_key
GROUP BY s.store_key HAVING count(*) > 1
