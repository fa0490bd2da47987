-- Mean and spread of the newest history rows before each request.
WITH history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
earlier AS (
    SELECT r.store, r.dept, r.ds, h.weekly_sales,
           row_number() OVER (PARTITION BY r.store, r.dept, r.ds ORDER BY h.ds DESC) AS age
    FROM requests r
    LEFT JOIN history h ON h.store = r.store AND h.dept = r.dept AND h.ds < r.ds
)
SELECT store, dept, ds,
       avg(weekly_sales) FILTER (age <= 4) AS rolling_mean_4,
       stddev_samp(weekly_sales) FILTER (age <= 4) AS rolling_std_4,
       avg(weekly_sales) FILTER (age <= 8) AS rolling_mean_8,
       stddev_samp(weekly_sales) FILTER (age <= 8) AS rolling_std_8,
       avg(weekly_sales) FILTER (age <= 13) AS rolling_mean_13,
       stddev_samp(weekly_sales) FILTER (age <= 13) AS rolling_std_13,
       avg(weekly_sales) FILTER (age <= 26) AS rolling_mean_26,
       stddev_samp(weekly_sales) FILTER (age <= 26) AS rolling_std_26
FROM earlier
GROUP BY store, dept, ds
