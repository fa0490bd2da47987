-- Mean and spread of each run's fold scores.
WITH holding AS (
    SELECT *
    FROM run_metrics
    WHERE job_type = 'cross_validation'
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, entry_id DESC) = 1
),
scores AS (
    SELECT run_id,
           if(regexp_full_match(metric, 'fold_[0-9]+_wmae'), metric_value, NULL) AS wmae,
           if(regexp_full_match(metric, 'fold_[0-9]+_mae'), metric_value, NULL) AS mae
    FROM holding
)
SELECT run_id, count(wmae) AS fold_count, avg(wmae) AS cv_wmae_mean, stddev_pop(wmae) AS cv_wmae_std,
       avg(mae) AS cv_mae_mean
FROM scores
GROUP BY run_id
HAVING count(wmae) > 0
