-- The last eight values of every series that has more.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
)
SELECT store, dept, held.ds, CAST(9 - held.age AS INTEGER) AS step, earlier.ds AS cutoff, held.n - 8 AS train_rows,
       held.weekly_sales, held.is_holiday
FROM numbered held JOIN numbered earlier USING (store, dept)
WHERE held.age <= 8 AND earlier.age = 9
