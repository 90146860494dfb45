-- One row per landed file.
WITH f AS (
  SELECT _file, _arrived_at, 'customers' AS entity FROM landed_customers
  UNION ALL SELECT _file, _arrived_at, 'products' FROM landed_products
  UNION ALL SELECT _file, _arrived_at, 'stores' FROM landed_stores
  UNION ALL SELECT _file, _arrived_at, 'orders' FROM landed_orders
  UNION ALL SELECT _file, _arrived_at, 'order_items' FROM landed_order_items
  UNION ALL SELECT _file, _arrived_at, 'suppliers' FROM landed_suppliers
)
SELECT _file AS path, min(entity) AS entity, min(_arrived_at) AS arrived_at, count(*) AS data_rows,
       _file LIKE '%\_resend.csv' ESCAPE '\' AS is_resend
FROM f GROUP BY _file
