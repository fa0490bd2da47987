-- The 52 model inputs of each series, for serving and for the holdout.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
used AS (
    SELECT 'serve' AS usage, * FROM numbered WHERE n >= 52 AND age <= 52
    UNION ALL
    SELECT 'holdout', * FROM numbered WHERE n >= 91 AND age BETWEEN 40 AND 91
)
SELECT store, dept, usage, min(ds) AS first_ds, max(ds) AS last_ds, list(weekly_sales ORDER BY ds) AS context
FROM used
GROUP BY store, dept, usage
