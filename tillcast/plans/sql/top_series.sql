-- The five series with the largest total sales.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
totals AS (
    SELECT store, dept, round(sum(weekly_sales), 2) AS total_sales, count(*) AS n_rows FROM observed GROUP BY ALL
)
SELECT store, dept, CAST(row_number() OVER (ORDER BY total_sales DESC, store, dept) AS INTEGER) AS sales_rank,
       total_sales, n_rows
FROM totals
QUALIFY sales_rank <= 5
