-- The winning report of every key.
WITH winners AS (
    SELECT *
    FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT store, dept, ds, weekly_sales, is_holiday, report_id FROM winners
