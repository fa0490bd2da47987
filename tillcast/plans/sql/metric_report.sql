-- Errors of the logged forecasts per model and cutoff.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
pairs AS (
    SELECT *, abs(weekly_sales - yhat) AS miss, if(is_holiday, 5, 1) AS weight
    FROM forecasts JOIN observed USING (store, dept, ds)
)
SELECT model_name, cutoff, count(*) AS scored_rows, count(*) - count(yhat) AS missing_forecasts,
       if(missing_forecasts = 0, sum(weight * miss) / sum(weight), NULL) AS wmae,
       if(missing_forecasts = 0, avg(miss), NULL) AS mae,
       if(count(*) FILTER (is_holiday AND yhat IS NULL) = 0, avg(miss) FILTER (is_holiday), NULL) AS holiday_wmae_part,
       sum(weight * coalesce(miss, 0)) / sum(weight) AS lenient_wmae
FROM pairs
GROUP BY model_name, cutoff
