-- The history with the winning report of every key merged in.
WITH history AS (SELECT DISTINCT * FROM sales_history),
winners AS (
    SELECT *
    FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT store, dept, ds,
       if(report_id IS NULL, history.weekly_sales, winners.weekly_sales) AS weekly_sales,
       coalesce(winners.is_holiday, history.is_holiday) AS is_holiday,
       report_id,
       CASE
           WHEN history.store IS NULL THEN 'inserted'
           WHEN report_id IS NULL THEN 'unchanged'
           WHEN winners.weekly_sales IS DISTINCT FROM history.weekly_sales THEN 'updated'
           WHEN winners.is_holiday <> history.is_holiday THEN 'updated'
           ELSE 'unchanged'
       END AS change_type
FROM history FULL JOIN winners USING (store, dept, ds)
