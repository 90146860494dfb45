-- Monthly sales against the same month a year before.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), trend AS (
  SELECT strftime(date, '%Y-%m') AS year_month, year(date) AS year, month(date) AS month,
         CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales
  FROM fact WHERE date >= DATE '2020-01-01' AND date < DATE '2030-12-31' GROUP BY 1, 2, 3
)
SELECT t.year_month, t.total_sales, p.total_sales AS prior_year_sales,
       CASE WHEN p.total_sales IS NULL OR p.total_sales = 0 THEN 0.0
            ELSE 100.0 * (t.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE END AS yoy_pct
FROM trend t LEFT JOIN trend p ON p.year = t.year - 1 AND p.month = t.month
