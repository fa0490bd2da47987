-- Count, mean, spread, extremes and exact quartiles of the numeric columns, over the rows as stored.
WITH cells AS (
    SELECT 'sales_history' AS table_name, *
    FROM (SELECT store::DOUBLE AS store, dept::DOUBLE AS dept, weekly_sales FROM sales_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'store_features', *
    FROM (SELECT * EXCLUDE (store, ds, is_holiday) FROM store_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(cell) AS value_count, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
       min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50,
       quantile_cont(cell, 0.75) AS p75, max(cell) AS max_value
FROM cells
GROUP BY table_name, column_name
