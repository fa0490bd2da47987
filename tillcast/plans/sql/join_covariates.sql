-- The history with its covariates and store attributes, nothing filled.
WITH history AS (SELECT DISTINCT * FROM sales_history),
covariates AS (SELECT DISTINCT * FROM store_features),
joined AS (
    SELECT *
    FROM history
    LEFT JOIN (SELECT * EXCLUDE (is_holiday) FROM covariates) USING (store, ds)
    LEFT JOIN stores USING (store)
)
SELECT * FROM joined
