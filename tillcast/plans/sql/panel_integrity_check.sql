-- Repeated keys, dates off the weekly grid and keys without covariates or a known store.
WITH covariates AS (SELECT DISTINCT * FROM store_features),
keys AS (
    SELECT 'train' AS dataset, store, dept, ds, is_holiday AS flag, count(*) AS copies FROM sales_history GROUP BY ALL
    UNION ALL
    SELECT 'test', store, dept, ds, is_holiday, count(*) FROM forecast_requests GROUP BY ALL
)
SELECT dataset, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(DISTINCT (keys.store, dept)) AS series_count,
       count(*) FILTER (isodow(keys.ds) <> 5) AS non_friday,
       count(*) FILTER (covariates.store IS NULL) AS no_covariates,
       count(*) FILTER (covariates.is_holiday <> flag) AS flag_conflicts,
       count(*) FILTER (stores.store IS NULL) AS no_store,
       count(*) FILTER (stores.store IS NOT NULL AND coalesce(store_type, '') NOT IN ('A', 'B', 'C')) AS unknown_type
FROM keys
LEFT JOIN covariates ON covariates.store = keys.store AND covariates.ds = keys.ds
LEFT JOIN stores ON stores.store = keys.store
GROUP BY dataset
