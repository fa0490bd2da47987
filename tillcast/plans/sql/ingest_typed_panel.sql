WITH versions AS (
    SELECT *, count(*) AS copies
    FROM (
        SELECT store, dept, ds, weekly_sales, is_holiday FROM sales_history
        UNION ALL
        SELECT store, dept, ds, weekly_sales, is_holiday FROM sales_feed
    )
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN store IS NULL OR dept IS NULL OR ds IS NULL THEN 'null_key'
           WHEN count(*) OVER (PARTITION BY store, dept, ds) > 1 THEN 'conflict'
           ELSE 'ok'
       END AS status
FROM versions
