-- The newest figure and rolling statistics of every series once all reports are merged in.
WITH history AS (SELECT DISTINCT * FROM sales_history),
winners AS (
    SELECT *
    FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY reported_at DESC, report_id DESC) = 1
),
merged AS (
    SELECT store, dept, ds, weekly_sales FROM winners
    UNION ALL
    SELECT store, dept, ds, weekly_sales FROM history ANTI JOIN winners USING (store, dept, ds)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age FROM merged)
SELECT store, dept, max(ds) AS last_ds, max(weekly_sales) FILTER (age = 1) AS last_sales,
       avg(weekly_sales) FILTER (age <= 4) AS rolling_mean_4,
       stddev_samp(weekly_sales) FILTER (age <= 4) AS rolling_std_4,
       avg(weekly_sales) FILTER (age <= 8) AS rolling_mean_8,
       stddev_samp(weekly_sales) FILTER (age <= 8) AS rolling_std_8,
       avg(weekly_sales) FILTER (age <= 13) AS rolling_mean_13,
       stddev_samp(weekly_sales) FILTER (age <= 13) AS rolling_std_13,
       avg(weekly_sales) FILTER (age <= 26) AS rolling_mean_26,
       stddev_samp(weekly_sales) FILTER (age <= 26) AS rolling_std_26
FROM numbered
GROUP BY store, dept
