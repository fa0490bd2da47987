-- The plain mean of each model's per-series errors.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
pairs AS (
    SELECT *, abs(weekly_sales - yhat) AS miss, if(is_holiday, 5, 1) AS weight
    FROM forecasts JOIN observed USING (store, dept, ds)
),
scores AS (
    SELECT model_name, store, dept, bool_or(yhat IS NULL) AS failed, sum(weight * miss) / sum(weight) AS wmae
    FROM pairs
    GROUP BY ALL
)
SELECT model_name, count(*) FILTER (NOT failed) AS series_ok, count(*) FILTER (failed) AS series_failed,
       count(*) FILTER (failed IS NULL) AS series_skipped, avg(wmae) FILTER (NOT failed) AS mean_series_wmae
FROM (SELECT DISTINCT model_name, store, dept FROM forecasts) LEFT JOIN scores USING (model_name, store, dept)
GROUP BY model_name
