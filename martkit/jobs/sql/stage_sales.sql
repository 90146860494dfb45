-- Sales staging view.
SELECT store, dept, date, weekly_sales, isholiday FROM dept_sales_weekly
