-- Type 1 merge of the store dimension built from all rows (at 2024-02-01) into the one built
-- from rows loaded before 2023-07-01 (at 2024-01-01). Of a key that a side repeats, the row with
-- the greatest size, then type, counts. Both sides read the same profiles, so matched
-- rows differ in their update time only.
WITH pairs AS (
  SELECT store, dept, bool_or(_loaded_at < TIMESTAMP '2023-07-01 00:00:00') AS early
  FROM dept_sales_weekly GROUP BY store, dept
),
ranked AS (
  SELECT d.*, p.type, p.size,
         row_number() OVER (PARTITION BY d.store, d.dept ORDER BY p.size DESC NULLS LAST, p.type DESC NULLS LAST) AS place
  FROM pairs d LEFT JOIN store_profiles p ON d.store = p.store
)
SELECT md5(coalesce(CAST(store AS VARCHAR), '_null_') || '-' || coalesce(CAST(dept AS VARCHAR), '_null_')) AS store_key,
       store AS store_id, dept AS dept_id, type AS store_type, size AS store_size,
       CASE WHEN early THEN TIMESTAMP '2024-01-01 00:00:00' ELSE TIMESTAMP '2024-02-01 00:00:00' END AS created_at,
       TIMESTAMP '2024-02-01 00:00:00' AS updated_at
FROM ranked WHERE place = 1
