-- Each value minus the one 52 rows earlier.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT store, dept, ds, lag(ds, 52) OVER series AS base_ds,
       weekly_sales - lag(weekly_sales, 52) OVER series AS sales_diff
FROM history
WINDOW series AS (PARTITION BY store, dept ORDER BY ds)
QUALIFY sales_diff IS NOT NULL
