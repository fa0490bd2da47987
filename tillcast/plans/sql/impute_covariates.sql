-- Covariates and store attributes per history row, with gaps flagged and filled.
WITH history AS (SELECT DISTINCT * FROM sales_history),
covariates AS (SELECT DISTINCT * FROM store_features),
joined AS (
    SELECT *
    FROM history
    LEFT JOIN (SELECT * EXCLUDE (is_holiday) FROM covariates) USING (store, ds)
    LEFT JOIN stores USING (store)
)
SELECT store, dept, ds,
       coalesce(temperature, median(temperature) OVER own_store, median(temperature) OVER ()) AS temperature,
       coalesce(fuel_price, median(fuel_price) OVER own_store, median(fuel_price) OVER ()) AS fuel_price,
       coalesce(markdown1, 0) AS markdown1,
       coalesce(markdown2, 0) AS markdown2,
       coalesce(markdown3, 0) AS markdown3,
       coalesce(markdown4, 0) AS markdown4,
       coalesce(markdown5, 0) AS markdown5,
       coalesce(cpi, median(cpi) OVER own_store, median(cpi) OVER ()) AS cpi,
       coalesce(unemployment, median(unemployment) OVER own_store, median(unemployment) OVER ()) AS unemployment,
       coalesce(store_size::DOUBLE, median(store_size) OVER own_store, median(store_size) OVER ()) AS store_size,
       CAST(markdown1 IS NULL AS INTEGER) AS markdown1_missing,
       CAST(markdown2 IS NULL AS INTEGER) AS markdown2_missing,
       CAST(markdown3 IS NULL AS INTEGER) AS markdown3_missing,
       CAST(markdown4 IS NULL AS INTEGER) AS markdown4_missing,
       CAST(markdown5 IS NULL AS INTEGER) AS markdown5_missing,
       CASE store_type WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 ELSE -1 END AS type_ordinal
FROM joined
WINDOW own_store AS (PARTITION BY store)
