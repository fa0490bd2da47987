-- The frozen network's forecasts, with the seasonal baseline wherever it gives none.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
requests AS (SELECT DISTINCT * FROM forecast_requests),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
contexts AS (SELECT *, CAST(53 - age AS INTEGER) AS pos FROM numbered WHERE n >= 52 AND age <= 52),
levels AS (
    SELECT store, dept, avg(weekly_sales) AS m, min(weekly_sales) AS lowest,
           if(lowest = max(weekly_sales), 1, stddev_pop(weekly_sales)) AS s
    FROM contexts
    GROUP BY store, dept
),
inputs AS (
    SELECT store, dept, pos AS input_no, (weekly_sales - m) / s AS plain, -plain AS flipped
    FROM contexts JOIN levels USING (store, dept)
    UNION ALL
    SELECT store, dept, 0, 1, 1 FROM levels
),
hidden AS (
    SELECT store, dept, unit_no AS input_no,
           greatest(sum(weight * plain), 0) - greatest(sum(weight * flipped), 0) AS contrast
    FROM inputs JOIN frozen_weights USING (input_no)
    WHERE layer_no = 1
    GROUP BY store, dept, unit_no
),
-- The second layer's bias is the same for a context and its mirror image, and cancels.
outputs AS (
    SELECT store, dept, unit_no AS step, m + s * sum(weight * contrast) / 2 AS signed,
           if(lowest >= 0, greatest(signed, 0), signed) AS yhat
    FROM hidden JOIN frozen_weights USING (input_no) JOIN levels USING (store, dept)
    WHERE layer_no = 2
    GROUP BY store, dept, unit_no, m, s, lowest
),
grid AS (
    SELECT store, dept, step, ds + CAST((12 - isodow(ds)) % 7 AS INTEGER) + 7 * step AS ds
    FROM (SELECT *, CAST(unnest(range(1, 40)) AS INTEGER) AS step FROM numbered WHERE n >= 52 AND age = 1)
),
answers AS (
    SELECT store, dept, ds, step, yhat
    FROM requests LEFT JOIN (SELECT * FROM grid JOIN outputs USING (store, dept, step)) USING (store, dept, ds)
),
candidates AS (
    SELECT r.*, past.weekly_sales AS last_year, own.sales AS series_median, by_dept.sales AS dept_median,
           by_store.sales AS store_median, (SELECT median(weekly_sales) FROM observed) AS global_median
    FROM answers r
    LEFT JOIN observed past
        ON past.store = r.store AND past.dept = r.dept AND past.ds = r.ds - 364
    LEFT JOIN (SELECT store, dept, median(weekly_sales) AS sales FROM observed GROUP BY ALL) own
        ON own.store = r.store AND own.dept = r.dept
    LEFT JOIN (SELECT dept, median(weekly_sales) AS sales FROM observed GROUP BY ALL) by_dept
        ON by_dept.dept = r.dept
    LEFT JOIN (SELECT store, median(weekly_sales) AS sales FROM observed GROUP BY ALL) by_store
        ON by_store.store = r.store
),
scored AS (
    SELECT *,
           coalesce(last_year, series_median, dept_median, store_median, global_median) AS unfloored,
           if(unfloored < 0, 0, unfloored) AS baseline
    FROM candidates
)
SELECT store, dept, ds, coalesce(if(yhat < 0, 0, yhat), baseline) AS yhat,
       CASE
           WHEN scored.yhat IS NOT NULL THEN 'model'
           WHEN last_year IS NOT NULL THEN 'last_year'
           WHEN series_median IS NOT NULL THEN 'series_median'
           WHEN dept_median IS NOT NULL THEN 'dept_median'
           WHEN store_median IS NOT NULL THEN 'store_median'
           WHEN global_median IS NOT NULL THEN 'global_median'
       END AS source
FROM scored
