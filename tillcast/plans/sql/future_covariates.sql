-- Each series' next 39 Fridays with their covariates.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
covariates AS (SELECT DISTINCT * FROM store_features),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
grid AS (
    SELECT store, dept, step, ds + CAST((12 - isodow(ds)) % 7 AS INTEGER) + 7 * step AS ds
    FROM (SELECT *, CAST(unnest(range(1, 40)) AS INTEGER) AS step FROM numbered WHERE n >= 52 AND age = 1)
)
SELECT store, dept, ds, step, is_holiday, temperature, fuel_price,
       coalesce(markdown1, 0) AS markdown1,
       coalesce(markdown2, 0) AS markdown2,
       coalesce(markdown3, 0) AS markdown3,
       coalesce(markdown4, 0) AS markdown4,
       coalesce(markdown5, 0) AS markdown5,
       coalesce(cpi, median(cpi) OVER ()) AS cpi,
       coalesce(unemployment, median(unemployment) OVER ()) AS unemployment,
       store_type, store_size
FROM grid
LEFT JOIN covariates USING (store, ds)
LEFT JOIN stores USING (store)
