-- Whether each model's newest forecasts fit the template.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
newest AS (
    SELECT *, concat_ws('_', store, dept, ds) IN (SELECT id FROM submission_template) AS listed
    FROM forecasts
    QUALIFY cutoff = max(cutoff) OVER (PARTITION BY model_name)
)
SELECT model_name, cutoff, count(*) AS submission_rows, (SELECT count(*) FROM submission_template) AS template_rows,
       (SELECT count(*) FROM submission_template) - count(*) FILTER (listed) AS missing_ids,
       count(*) FILTER (NOT listed) AS extra_ids, count(*) - count(yhat) AS null_forecasts,
       count(*) = (SELECT count(*) FROM submission_template) AND extra_ids = 0 AND null_forecasts = 0 AS is_valid
FROM newest
GROUP BY model_name, cutoff
