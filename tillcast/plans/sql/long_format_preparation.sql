-- Long-format rows of the series with at least 52 values.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
)
SELECT store || '_' || dept AS unique_id, ds, weekly_sales AS y, is_holiday, n >= 91 AS for_evaluation
FROM numbered
WHERE n >= 52
