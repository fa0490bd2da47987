-- A centred 25-point moving average of each latest context, and what remains.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
contexts AS (SELECT *, CAST(53 - age AS INTEGER) AS pos FROM numbered WHERE n >= 52 AND age <= 52),
with_lists AS (
    SELECT *, list(weekly_sales) OVER whole AS context
    FROM contexts
    WINDOW whole AS (PARTITION BY store, dept ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT store, dept, ds, pos, weekly_sales,
       list_avg([context[least(greatest(pos + shift, 1), 52)] FOR shift IN range(-12, 13)]) AS trend,
       weekly_sales - trend AS remainder
FROM with_lists
