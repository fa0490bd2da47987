-- Count, range and mean of each batch of forecasts.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log)
SELECT model_name, cutoff, count(*) AS rows_predicted, count(*) - count(yhat) AS null_forecasts,
       count(*) FILTER (yhat < 0) AS negative_forecasts, min(ds) AS first_ds, max(ds) AS last_ds,
       min(yhat) AS prediction_min, max(yhat) AS prediction_max, avg(yhat) AS prediction_mean,
       avg(if(yhat < 0, 0, yhat)) AS floored_mean
FROM forecasts
GROUP BY model_name, cutoff
