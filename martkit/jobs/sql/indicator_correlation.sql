-- Pearson correlation of weekly sales with each indicator.
WITH fact AS (
  SELECT s.store, s.dept, s.date, s.weekly_sales, s.isholiday, i.temperature, i.fuel_price,
         i.markdown1, i.markdown2, i.markdown3, i.markdown4, i.markdown5, i.cpi, i.unemployment
  FROM dept_sales_weekly s LEFT JOIN store_indicators i ON s.store = i.store AND s.date = i.date
), p AS (
  SELECT 'cpi' AS indicator, weekly_sales::DOUBLE AS y, cpi::DOUBLE AS x FROM fact
  UNION ALL SELECT 'unemployment', weekly_sales::DOUBLE, unemployment::DOUBLE FROM fact
  UNION ALL SELECT 'fuel_price', weekly_sales::DOUBLE, fuel_price::DOUBLE FROM fact
  UNION ALL SELECT 'temperature', weekly_sales::DOUBLE, temperature::DOUBLE FROM fact
)
SELECT indicator, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
             AND var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN corr(y, x) END AS correlation
FROM p GROUP BY indicator
