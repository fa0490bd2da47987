-- Runs ranked within their validation protocol.
WITH holding AS (
    SELECT *
    FROM run_metrics
    WHERE job_type = 'cross_validation'
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, entry_id DESC) = 1
),
scores AS (
    SELECT 'folds' AS protocol, run_id, sum(metric_value ORDER BY metric) / 3 AS wmae
    FROM holding
    WHERE metric IN ('fold_1_wmae', 'fold_2_wmae', 'fold_3_wmae', 'fold_4_wmae')
    GROUP BY run_id
    HAVING count(metric_value) = 3 AND max(metric) = 'fold_3_wmae'
    UNION ALL
    SELECT 'holdout', run_id, metric_value FROM holding WHERE metric = 'val_wmae' AND metric_value IS NOT NULL
),
newest AS (
    SELECT run_id, first(artifact_id ORDER BY logged_at DESC, artifact_id DESC) AS artifact_id
    FROM model_artifacts
    GROUP BY run_id
),
ranked AS (
    SELECT scores.*, CAST(rank() OVER (PARTITION BY protocol ORDER BY round(wmae, 6)) AS INTEGER) AS model_rank,
           artifact_id
    FROM scores LEFT JOIN newest USING (run_id)
)
SELECT *,
       artifact_id IS NOT NULL
           AND row_number() OVER (PARTITION BY protocol, artifact_id IS NULL ORDER BY model_rank, run_id) = 1
           AS promoted
FROM ranked
