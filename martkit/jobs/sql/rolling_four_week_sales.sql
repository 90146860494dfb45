-- Four-week rolling sales over the latest version of each weekly row.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY store, dept, date
                               ORDER BY _loaded_at DESC, weekly_sales DESC NULLS LAST) AS rn
  FROM dept_sales_weekly WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
), l AS (SELECT store, dept, date, weekly_sales FROM r WHERE rn = 1)
SELECT store, dept, date, weekly_sales,
       CAST(sum(weekly_sales) OVER w AS DECIMAL(28,2)) AS rolling_4wk_sales, count(*) OVER w AS weeks_present
FROM l
WINDOW w AS (PARTITION BY store, dept ORDER BY date RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
