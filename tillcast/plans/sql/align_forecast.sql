-- Each model's latest forecast for every request, with the template's line number.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
requests AS (SELECT DISTINCT * FROM forecast_requests),
wanted AS (SELECT unnest((SELECT list(DISTINCT model_name) FROM forecasts)) AS model_name, * FROM requests),
latest AS (
    SELECT * FROM forecasts QUALIFY cutoff = max(cutoff) OVER (PARTITION BY model_name, store, dept, ds)
)
SELECT model_name, store, dept, ds, line_no, cutoff, yhat
FROM wanted
LEFT JOIN latest USING (model_name, store, dept, ds)
LEFT JOIN submission_template ON id = concat_ws('_', store, dept, ds)
