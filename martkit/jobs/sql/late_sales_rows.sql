-- Sales rows skipped by the daily incremental load.
WITH d AS (
  SELECT CAST(_loaded_at AS DATE) AS day, max(date) AS day_max FROM dept_sales_weekly GROUP BY 1
), m AS (
  SELECT day, max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
         row_number() OVER (ORDER BY day) = 1 AS first
  FROM d
)
SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, s._loaded_at, m.high_water,
       CAST(floor(datediff('day', s.date, m.high_water) / 7) AS BIGINT) AS weeks_late
FROM dept_sales_weekly s JOIN m ON CAST(s._loaded_at AS DATE) = m.day
WHERE NOT m.first AND (s.date IS NULL OR s.date <= coalesce(m.high_water, DATE '1900-01-01'))
