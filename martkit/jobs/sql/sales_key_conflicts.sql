-- Store-department-weeks sent more than once.
SELECT store, dept, date, count(*) AS rows, count(DISTINCT weekly_sales) AS distinct_amounts,
       min(_loaded_at) AS first_loaded, max(_loaded_at) AS last_loaded,
       count(DISTINCT weekly_sales) > 1 AS is_correction
FROM dept_sales_weekly
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
GROUP BY store, dept, date HAVING count(*) > 1
