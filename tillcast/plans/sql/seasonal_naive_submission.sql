-- The template filled with the seasonal baseline's forecasts.
WITH history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
candidates AS (
    SELECT r.*, past.weekly_sales AS last_year, own.sales AS series_median, by_dept.sales AS dept_median,
           by_store.sales AS store_median, (SELECT median(weekly_sales) FROM history) AS global_median
    FROM requests r
    LEFT JOIN history past
        ON past.store = r.store AND past.dept = r.dept AND past.ds = r.ds - 364
    LEFT JOIN (SELECT store, dept, median(weekly_sales) AS sales FROM history GROUP BY ALL) own
        ON own.store = r.store AND own.dept = r.dept
    LEFT JOIN (SELECT dept, median(weekly_sales) AS sales FROM history GROUP BY ALL) by_dept
        ON by_dept.dept = r.dept
    LEFT JOIN (SELECT store, median(weekly_sales) AS sales FROM history GROUP BY ALL) by_store
        ON by_store.store = r.store
),
scored AS (
    SELECT *,
           coalesce(last_year, series_median, dept_median, store_median, global_median) AS unfloored,
           if(unfloored < 0, 0, unfloored) AS yhat
    FROM candidates
)
SELECT id, line_no, yhat AS weekly_sales
FROM submission_template LEFT JOIN scored ON id = concat_ws('_', store, dept, ds)
