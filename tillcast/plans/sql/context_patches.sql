-- Five overlapping patches of each latest context.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
contexts AS (SELECT *, CAST(53 - age AS INTEGER) AS pos FROM numbered WHERE n >= 52 AND age <= 52)
SELECT store, dept, patch_no, min(ds) AS first_ds, max(ds) AS last_ds, list(weekly_sales ORDER BY ds) AS patch,
       avg(weekly_sales) AS patch_mean, stddev_pop(weekly_sales) AS patch_std
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS patch_no FROM contexts)
WHERE pos - (8 * patch_no - 3) BETWEEN 0 AND 15
GROUP BY store, dept, patch_no
