-- Sales a fixed number of rows earlier.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT store, dept, ds, weekly_sales,
       lag(weekly_sales, 1) OVER series AS lag_1,
       lag(weekly_sales, 2) OVER series AS lag_2,
       lag(weekly_sales, 3) OVER series AS lag_3,
       lag(weekly_sales, 4) OVER series AS lag_4,
       lag(weekly_sales, 8) OVER series AS lag_8,
       lag(weekly_sales, 13) OVER series AS lag_13,
       lag(weekly_sales, 26) OVER series AS lag_26,
       lag(weekly_sales, 52) OVER series AS lag_52
FROM history
WINDOW series AS (PARTITION BY store, dept ORDER BY ds)
