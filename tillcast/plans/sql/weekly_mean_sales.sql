-- Mean sales per date.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT ds, count(*) AS row_count, count(weekly_sales) AS value_count, avg(weekly_sales) AS mean_sales
FROM history
GROUP BY ds
