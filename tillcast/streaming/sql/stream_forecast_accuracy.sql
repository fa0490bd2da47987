-- Errors of the logged forecasts against the winning reports.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
winners AS (
    SELECT *
    FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND ds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY reported_at DESC, report_id DESC) = 1
),
pairs AS (
    SELECT *, abs(weekly_sales - yhat) AS miss, if(is_holiday, 5, 1) AS weight
    FROM forecasts JOIN winners USING (store, dept, ds)
)
SELECT model_name, cutoff, ds, count(*) AS scored_rows, CAST(sum(weight) AS BIGINT) AS weight_sum,
       sum(weight * miss) / sum(weight) AS wmae, avg(miss) AS mae
FROM pairs
WHERE miss IS NOT NULL
GROUP BY ALL
