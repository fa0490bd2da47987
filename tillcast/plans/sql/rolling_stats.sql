-- Mean and spread of the rows just before each history row.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT store, dept, ds,
       avg(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
       stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_std_4,
       avg(weekly_sales) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_mean_8,
       stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_std_8,
       avg(weekly_sales) OVER (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_mean_13,
       stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_std_13,
       avg(weekly_sales) OVER (series ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS rolling_mean_26,
       stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS rolling_std_26
FROM history
WINDOW series AS (PARTITION BY store, dept ORDER BY ds)
