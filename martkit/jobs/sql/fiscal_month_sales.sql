-- Sales per fiscal year and month; the fiscal year starts in February.
WITH fact AS (
  SELECT s.date, s.weekly_sales
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
  WHERE s.date >= DATE '2020-01-01' AND s.date < DATE '2030-12-31'
)
SELECT CAST(CASE WHEN month(date) >= 2 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS fiscal_year,
       CAST(CASE WHEN month(date) >= 2 THEN month(date) - 1 ELSE month(date) + 11 END AS INTEGER) AS fiscal_month,
       CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales, count(*) AS rows, count(DISTINCT date) AS weeks,
       avg(weekly_sales::DOUBLE) AS avg_weekly_sales
FROM fact GROUP BY 1, 2
