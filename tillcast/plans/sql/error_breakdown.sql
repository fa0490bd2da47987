-- Each model's errors along four dimensions.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
pairs AS (
    SELECT *, abs(weekly_sales - yhat) AS miss, if(is_holiday, 5, 1) AS weight
    FROM forecasts JOIN observed USING (store, dept, ds)
),
labelled AS (
    SELECT model_name, weight, miss,
           unnest(['store', 'dept', 'store_type', 'weeks_ahead']) AS dimension,
           unnest([
               store::VARCHAR,
               dept::VARCHAR,
               if(store_type IN ('A', 'B', 'C'), store_type, 'other'),
               floor((ds - cutoff) / 7)::BIGINT::VARCHAR
           ]) AS group_key
    FROM pairs LEFT JOIN stores USING (store)
    WHERE yhat IS NOT NULL
)
SELECT model_name, dimension, group_key, count(*) AS scored_rows, sum(weight * miss) / sum(weight) AS wmae,
       avg(miss) AS mae
FROM labelled
GROUP BY ALL
