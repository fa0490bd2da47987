-- The mean of the winning reports per week.
WITH winners AS (
    SELECT *
    FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT ds, count(*) AS series_count, count(weekly_sales) AS value_count, avg(weekly_sales) AS mean_sales
FROM winners
GROUP BY ds
