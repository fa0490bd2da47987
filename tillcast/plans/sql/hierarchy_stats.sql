-- Mean and exact median of sales at the four levels.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
members AS (
    SELECT unnest(['series', 'store', 'dept', 'global']) AS level,
           unnest([store || '_' || dept, store::VARCHAR, dept::VARCHAR, 'all']) AS group_key,
           weekly_sales
    FROM observed
)
SELECT level, group_key, count(*) AS value_count, avg(weekly_sales) AS mean_sales, median(weekly_sales) AS median_sales
FROM members
GROUP BY level, group_key
