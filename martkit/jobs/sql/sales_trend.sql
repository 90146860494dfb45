-- Sales per calendar month of the default calendar.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
)
SELECT strftime(date, '%Y-%m') AS year_month, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(sum(weekly_sales) AS DECIMAL(28,2)) AS total_sales,
       count(*) AS rows, count(DISTINCT date) AS weeks
FROM fact WHERE date >= DATE '2020-01-01' AND date < DATE '2030-12-31'
GROUP BY 1, 2, 3
