-- The history, extended by the latest floored forecast of every key that it lacks.
WITH history AS (SELECT DISTINCT * FROM sales_history),
forecasts AS (SELECT DISTINCT * FROM forecast_log)
SELECT store, dept, ds, 'actual' AS source, NULL AS model_name, weekly_sales FROM history
UNION ALL
SELECT store, dept, ds, 'forecast', model_name, greatest(yhat, 0)
FROM forecasts ANTI JOIN history USING (store, dept, ds)
WHERE yhat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY cutoff DESC, model_name) = 1
